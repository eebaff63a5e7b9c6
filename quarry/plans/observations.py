"""Jobs over the weighted labelled vectors (``observations``) and the mixed
column-type records (``mixed_records``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import int32_or_null
from quarry.operators import stats as S
from quarry.operators.metrics import metrics_by_label as label_metrics
from quarry.operators.metrics import weighted_metrics
from quarry.operators.models import class_one_probability, params_table, persisted
from quarry.operators.sampling import keyed_split_part, stratified_sample
from quarry.session import work_dir
from quarry.sources.records import clean_observations, observation_problems, usable_features
from quarry.sources.tables import read_table

SEED = 1234
HASH_WIDTH = 262144


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return usable_features(_observations(spark, folder))


def feature_correlation_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman correlation between the four feature slots."""
    return S.correlation_long(spark, _usable(spark, folder).select("features"))


def chi_square_feature_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence test of categorical slots 1 and 2 against the label."""
    rows = _usable(spark, folder).where(F.col("label").isNotNull())
    return S.chi_square_tests(rows, [1, 2])


def weighted_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: unweighted and weighted mean and variance."""
    return S.weighted_slot_summary(_usable(spark, folder))


def class_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per class label (null its own group) and slot: count, mean, stddev, min, max."""
    return S.group_slot_profile(_usable(spark, folder), "label")


def observation_class_sample(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Keyed stratified sample: 10% of class 0, 20% of class 1, 50% of class 2."""
    obs = _observations(spark, folder)
    return stratified_sample(obs, "label", {0.0: 0.1, 1.0: 0.2, 2.0: 0.5}, seed, "obs_id").select(
        "obs_id", "label", "features", "weight"
    )


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report: one row per (observation, problem)."""
    return observation_problems(_observations(spark, folder))


def write_validated(spark: SparkSession, folder: str, output: str) -> None:
    """Write clean observations and the problem report as two new tables."""
    obs = _observations(spark, folder)
    clean_observations(obs).write.parquet(f"{output}/clean")
    observation_problems(obs).write.parquet(f"{output}/quarantine")


def keyed_train_test_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """60/40 train/test assignment per observation, a function of seed and id only."""
    obs = _observations(spark, folder)
    return obs.select("obs_id", keyed_split_part([0.6, 0.4], ["train", "test"], seed, "obs_id").alias("part"))


def categorical_slot_index(spark: SparkSession, folder: str) -> DataFrame:
    """Slots with at most 4 distinct values and the index of each value.

    ``VectorIndexer`` finds the categorical slots and their value maps; the
    fitted maps (small by construction) become rows.
    """
    usable = _usable(spark, folder).select(array_to_vector("features").alias("features"))
    model = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4).fit(usable)
    rows = [
        (int(slot), float(value), int(index))
        for slot, mapping in model.categoryMaps.items()
        for value, index in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, value double, category_index int")


def indexed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable observations with vectors carrying the category mapping for trees."""
    usable = _usable(spark, folder).withColumn("features", array_to_vector("features"))
    model = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4).fit(usable)
    return model.transform(usable)


def rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled usable observations with the rule-based prediction on slot 0."""
    rows = _usable(spark, folder).where(F.col("label").isNotNull())
    x0 = F.get(F.col("features"), 0)
    pred = F.when(x0 < 0.75, 0.0).when(x0 < 2.25, 1.0).otherwise(2.0)
    return rows.select("obs_id", "label", pred.alias("prediction"))


def metrics_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label rates, precision, recall and F1 of the rule-based prediction."""
    return label_metrics(rule_predictions(spark, folder)).select(
        "label", "tp_rate", "fp_rate", "precision", "recall", "f1"
    )


def weighted_label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, error and frequency-weighted metrics of the rule-based prediction."""
    return weighted_metrics(rule_predictions(spark, folder))


@dataclass
class Refit:
    """Two logistic models of the same rows, the unlabelled rows, and the settings each fit used."""

    first: LogisticRegressionModel
    second: LogisticRegressionModel
    unlabelled: DataFrame
    params: DataFrame


def param_map_fits(spark: SparkSession, folder: str) -> Refit:
    """Fit logistic regression, then refit with merged parameter maps, later values winning."""
    usable = _usable(spark, folder).withColumn("vec", array_to_vector("features"))
    train = usable.where(F.col("label").isin(0.0, 1.0))
    lr = LogisticRegression(maxIter=10, regParam=0.01, featuresCol="vec")
    merged = {lr.maxIter: 20} | {
        lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55, lr.probabilityCol: "my_probability"
    }
    with persisted(train):
        first, second = lr.fit(train), lr.fit(train, merged)
    params = params_table(spark, lr, "first").unionByName(params_table(spark, lr, "second", merged))
    return Refit(first, second, usable.where(F.col("label").isNull()), params)


def logistic_param_map_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score unlabelled observations with the refitted (merged-parameter) model."""
    fits = param_map_fits(spark, folder)
    return fits.second.transform(fits.unlabelled).select(
        "obs_id", "features", class_one_probability("my_probability").alias("my_probability"), "prediction"
    )


def logistic_refit_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every unlabelled observation scored by the first model and by its refit."""
    fits = param_map_fits(spark, folder)
    rows = fits.first.transform(fits.unlabelled).select(
        "obs_id", "features", "vec", class_one_probability().alias("first_probability"), F.col("prediction").alias("first_prediction")
    )
    return fits.second.transform(rows).select(
        "obs_id", "features", "first_probability", "first_prediction",
        class_one_probability("my_probability").alias("second_probability"), F.col("prediction").alias("second_prediction"),
    )


def mixed_record_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """Hash amount, active, count_text and category into a 262,144-slot sparse vector.

    The sparse layout is read with ``unwrap_udt`` (indices and values only),
    never expanded to the full width.
    """
    recs = read_table(spark, folder, "mixed_records")
    hasher = FeatureHasher(inputCols=["amount", "active", "count_text", "category"], outputCol="v",
                           numFeatures=HASH_WIDTH)
    sparse = F.unwrap_udt(F.col("v"))
    return hasher.transform(recs).select(
        "record_id", sparse["indices"].alias("indices"), sparse["values"].alias("values")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/25/50/75/99% quantiles of amount (nulls and NaN skipped)."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    recs = read_table(spark, folder, "mixed_records").where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = recs.agg(F.percentile_approx("amount", probs, accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "amount")
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"), "amount")


def mixed_record_count_values(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Each mixed record's textual count as a strict 32-bit integer.

    ``status`` is missing, valid or rejected; rejected texts are also written to
    the new table ``rejects``.
    """
    value = int32_or_null(F.col("count_text"))
    status = F.when(F.col("count_text").isNull(), "missing").when(value.isNotNull(), "valid").otherwise("rejected")
    values = read_table(spark, folder, "mixed_records").select(
        "record_id", "count_text", value.alias("count_value"), status.alias("status")
    )
    write_rejected_counts(values, rejects or work_dir(spark, "rejected_counts"))
    return values


def write_rejected_counts(values: DataFrame, target: str) -> None:
    """Write the texts that are no integers, with their record_id, to a reject table."""
    values.where("status = 'rejected'").select("record_id", "count_text").write.parquet(target)


# --- Reference SQL (DuckDB) ------------------------------------------------------------

USABLE_CTE = """
WITH usable AS (
  SELECT * FROM observations
  WHERE features IS NOT NULL AND len(features) = 4 AND len(list_filter(features, lambda x: x IS NULL)) = 0
),
slots AS (
  SELECT obs_id, label, weight, generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS x FROM usable
)
"""

CLASS_FEATURE_SUMMARY_SQL = USABLE_CTE + """
SELECT label, slot::INTEGER AS slot, count(*)::BIGINT AS rows, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM slots GROUP BY label, slot
"""

WEIGHTED_FEATURE_SUMMARY_SQL = USABLE_CTE + """
, plain AS (
  SELECT slot, count(*)::BIGINT AS rows, avg(x) AS mean,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp(x) END AS variance
  FROM slots GROUP BY slot
),
w AS (SELECT * FROM slots WHERE weight IS NOT NULL),
first_pass AS (
  SELECT slot, sum(weight) AS weight_sum, sum(weight * x) / sum(weight) AS weighted_mean,
         sum(weight * weight) AS w2, count_if(weight <> 0) AS weighted_rows
  FROM w GROUP BY slot
),
second_pass AS (
  SELECT w.slot, sum(w.weight * (w.x - f.weighted_mean) ** 2) AS dev
  FROM w JOIN first_pass f USING (slot) GROUP BY w.slot
)
SELECT p.slot::INTEGER AS slot, p.rows, p.mean, p.variance, f.weight_sum, f.weighted_mean,
       CASE WHEN f.weighted_rows = 0 THEN NULL
            WHEN f.weighted_rows = 1 THEN 0.0
            ELSE s.dev / (f.weight_sum - f.w2 / f.weight_sum) END AS weighted_variance
FROM plain p LEFT JOIN first_pass f USING (slot) LEFT JOIN second_pass s USING (slot)
"""

VALIDATE_OBSERVATIONS_SQL = """
SELECT obs_id, problem FROM (
  SELECT obs_id, 'features_null' AS problem FROM observations WHERE features IS NULL
  UNION ALL SELECT obs_id, 'features_length' FROM observations WHERE features IS NOT NULL AND len(features) <> 4
  UNION ALL SELECT obs_id, 'features_element_null' FROM observations
    WHERE features IS NOT NULL AND len(list_filter(features, lambda x: x IS NULL)) > 0
  UNION ALL SELECT obs_id, 'label_null' FROM observations WHERE label IS NULL
  UNION ALL SELECT obs_id, 'label_unknown' FROM observations WHERE label IS NOT NULL AND label NOT IN (0.0, 1.0, 2.0)
  UNION ALL SELECT obs_id, 'weight_null' FROM observations WHERE weight IS NULL
  UNION ALL SELECT obs_id, 'weight_not_positive' FROM observations WHERE weight <= 0
)
"""

_KEYED_UNIFORM = "CAST(('0x' || substr(md5('1234:' || CAST(obs_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0"

KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT obs_id, CASE WHEN {_KEYED_UNIFORM} < 0.6 THEN 'train' ELSE 'test' END AS part FROM observations
"""

OBSERVATION_CLASS_SAMPLE_SQL = f"""
SELECT obs_id, label, features, weight FROM observations
WHERE {_KEYED_UNIFORM} < CASE label WHEN 0.0 THEN 0.1 WHEN 1.0 THEN 0.2 WHEN 2.0 THEN 0.5 ELSE 0.0 END
"""

CATEGORICAL_SLOT_INDEX_SQL = USABLE_CTE + """
, distinct_values AS (SELECT DISTINCT slot, x AS value FROM slots),
categorical AS (SELECT slot FROM distinct_values GROUP BY slot HAVING count(*) <= 4)
SELECT slot::INTEGER AS slot, value,
       (row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1)::INTEGER AS category_index
FROM distinct_values WHERE slot IN (SELECT slot FROM categorical)
"""

RULE_PREDICTIONS_CTE = USABLE_CTE + """
, pred AS (
  SELECT label, CASE WHEN features[1] < 0.75 THEN 0.0 WHEN features[1] < 2.25 THEN 1.0 ELSE 2.0 END AS prediction
  FROM usable WHERE label IS NOT NULL
),
vals AS (SELECT label AS v FROM pred UNION SELECT prediction FROM pred),
per AS (
  SELECT v,
         (SELECT count(*) FROM pred) AS n,
         (SELECT count(*) FROM pred WHERE label = v) AS actual,
         (SELECT count(*) FROM pred WHERE prediction = v) AS predicted,
         (SELECT count(*) FROM pred WHERE label = v AND prediction = v) AS tp
  FROM vals
),
m AS (
  SELECT v AS label, actual, n, tp,
         CASE WHEN actual = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / actual END AS recall,
         CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
         CASE WHEN n - actual = 0 THEN 0.0 ELSE CAST(predicted - tp AS DOUBLE) / (n - actual) END AS fp_rate
  FROM per
),
mf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM m
)
"""

METRICS_BY_LABEL_SQL = RULE_PREDICTIONS_CTE + """
SELECT label, recall AS tp_rate, fp_rate, precision, recall, f1 FROM mf
"""

WEIGHTED_LABEL_METRICS_SQL = RULE_PREDICTIONS_CTE + """
SELECT sum(tp) / max(n) AS accuracy, 1 - sum(tp) / max(n) AS error,
       sum(actual / n * precision) AS weighted_precision, sum(actual / n * recall) AS weighted_recall,
       sum(actual / n * f1) AS weighted_f1, sum(actual / n * recall) AS weighted_tp_rate,
       sum(actual / n * fp_rate) AS weighted_fp_rate
FROM mf
"""

FEATURE_CORRELATION_MATRICES_SQL = USABLE_CTE + """
, ranked AS (
  SELECT obs_id, slot, x,
         (rank() OVER (PARTITION BY slot ORDER BY x) + (count(*) OVER (PARTITION BY slot, x) - 1) / 2.0) AS r
  FROM slots
),
pairs AS (
  SELECT a.slot AS i, b.slot AS j, a.x AS xa, b.x AS xb, a.r AS ra, b.r AS rb
  FROM ranked a JOIN ranked b USING (obs_id)
)
SELECT method, i::INTEGER AS i, j::INTEGER AS j,
       CASE WHEN i = j THEN 1.0 WHEN c IS NULL OR isnan(c) THEN 'NaN'::DOUBLE ELSE c END AS corr
FROM (
  SELECT 'pearson' AS method, i, j, corr(xa, xb) AS c FROM pairs GROUP BY i, j
  UNION ALL
  SELECT 'spearman', i, j, corr(ra, rb) FROM pairs GROUP BY i, j
)
"""
