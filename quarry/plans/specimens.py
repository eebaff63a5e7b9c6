"""Jobs over the specimen and reading CSV lines (``measurement_lines``)."""

from __future__ import annotations

import math

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import curves
from quarry.operators.landing import append_new
from quarry.operators.models import class_one_probability, loss_history, persisted
from quarry.operators.ranking import numbered
from quarry.operators.sampling import keyed_split
from quarry.session import stored, work_dir
from quarry.sources import measurements as M
from quarry.sources.tables import landed_lines

TABLE = "measurement_lines"
SPLIT_SEED = 1234


def _specimen_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed_lines(spark, folder, TABLE, prefix="specimens/")


def specimen_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid specimen lines as four features, the class name and a 0/1 label."""
    return M.specimens(_specimen_lines(spark, folder)).select(
        "path", "line_no", "features", "class_name", "label"
    )


def land_specimens(lines: DataFrame, target: str) -> None:
    """Land specimen lines in ``target/specimens``, and those that are not valid with a
    reason in ``target/quarantine``.  Landing the same lines again changes nothing."""
    spark = lines.sparkSession
    append_new(spark, M.specimens(lines), f"{target}/specimens", ["path", "line_no"])
    append_new(spark, M.specimen_quarantine(lines), f"{target}/quarantine", ["path", "line_no"])


def load_specimen_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the specimen files and return the valid specimens."""
    target = target or work_dir(spark, "specimens")
    land_specimens(_specimen_lines(spark, folder), target)
    return spark.read.parquet(f"{target}/specimens").select("path", "line_no", "features", "class_name", "label")


def specimen_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid non-empty specimen lines with a reason."""
    return M.specimen_quarantine(_specimen_lines(spark, folder))


def label_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Class names numbered by falling frequency (ties by name), with counts.

    The numbers come from the sorted counts, so names never gather on the
    driver, however many there are.
    """
    counts = specimen_rows(spark, folder).groupBy("class_name").agg(F.count(F.lit(1)).alias("records"))
    index = numbered(counts, [F.desc("records"), F.asc("class_name")], "label_index")
    return index.withColumn("label_index", F.col("label_index").cast("double"))


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    """The inverse mapping: label index back to class name."""
    return label_frequency_index(spark, folder).select("label_index", "class_name")


@dataclass
class Completion:
    """Specimens with a class name each, and how well names are predicted: accuracy on
    held-out named specimens beside the share of the most frequent class."""

    specimens: DataFrame
    accuracy: float | None
    majority_share: float | None


def complete_classes(spark: SparkSession, folder: str, target: str | None = None) -> Completion:
    """Clean the class names of the specimens and name those without one from their measurements.

    Lines that are neither empty nor usable go to ``target/quarantine``.  The model's
    quality is measured on a keyed 30% of the named specimens; the names filled in
    come from a tree fitted on all of them, and are null if none is named.
    """
    target = target or work_dir(spark, "named_specimens")
    rows = M.cleaned_specimens(_specimen_lines(spark, folder))
    with persisted(rows):
        rows.where("features is null").select("path", "line_no", "line").write.parquet(f"{target}/quarantine")
        usable = rows.where("features is not null").withColumn("vector", array_to_vector("features"))
        named = usable.where("class_name is not null")
        accuracy = majority = None
        filled = usable.where("class_name is null").select("path", "line_no", "class_name", F.lit(True).alias("filled"))
        if not named.isEmpty():
            index = StringIndexer(inputCol="class_name", outputCol="label").fit(named)
            tree = DecisionTreeClassifier(featuresCol="vector", maxDepth=8, seed=SPLIT_SEED)
            train, test = (index.transform(part) for part in keyed_split(named, [0.7, 0.3], SPLIT_SEED, "path", "line_no"))
            if not train.isEmpty() and not test.isEmpty():
                right = tree.fit(train).transform(test).groupBy("label").agg(
                    F.count("*").alias("rows"), F.count_if(F.col("label") == F.col("prediction")).alias("right"))
                accuracy, majority = right.agg(F.sum("right") / F.sum("rows"), F.max("rows") / F.sum("rows")).first()
            names = IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)
            guessed = names.transform(tree.fit(index.transform(named)).transform(usable.where("class_name is null")))
            filled = guessed.select("path", "line_no", F.col("predicted").alias("class_name"), F.lit(True).alias("filled"))
        known = named.select("path", "line_no", "class_name", F.lit(False).alias("filled"))
        specimens = stored(known.unionByName(filled), f"{target}/specimens")
    return Completion(specimens, accuracy, majority)


def specimen_class_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable specimen with its cleaned or predicted class name."""
    return complete_classes(spark, folder).specimens


def specimen_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The rule-based score of each valid specimen against its 0/1 label."""
    return M.score_and_label(M.specimens(_specimen_lines(spark, folder)))


def exact_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC of the specimen score, every distinct score a threshold."""
    return curves.roc_curve(specimen_scores(spark, folder))


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the specimen ROC, ties counting half."""
    return curves.area_under_roc(specimen_scores(spark, folder))


def f1_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the specimen score at every distinct score."""
    return curves.f1_by_threshold(specimen_scores(spark, folder))


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold with the highest F1 (ties: highest) and rows at or above it."""
    scored = specimen_scores(spark, folder)
    best = curves.best_threshold(curves.f1_by_threshold(scored)).select("threshold", "f1")
    predicted = scored.where(F.col("score") >= best.select("threshold").scalar())
    return best.select(
        "threshold", "f1", predicted.select(F.count(F.lit(1))).scalar().cast("bigint").alias("predicted_positive")
    )


def specimen_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scored specimens with ``prediction = score >= best threshold``."""
    scored = specimen_scores(spark, folder)
    best = curves.best_threshold(curves.f1_by_threshold(scored)).select("threshold")
    return scored.withColumn("prediction", (F.col("score") >= best.scalar()).cast("double"))


def specimen_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per class name and measure: rows, mean, sample stddev, min, max."""
    from quarry.operators.stats import group_slot_profile

    prof = group_slot_profile(specimen_rows(spark, folder), "class_name")
    return prof.select("class_name", F.col("slot").alias("measure"), "rows", "mean", "stddev", "min", "max")


def measurement_csv_to_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rewritten as LIBSVM text lines, the label (last field) first."""
    lines = landed_lines(spark, folder, TABLE, prefix="readings/")
    return lines.where(F.col("line") != "").select("path", "line_no", M.libsvm_text(F.col("line")).alias("libsvm_line"))


def write_libsvm_lines(lines: DataFrame, output: str) -> None:
    """Write LIBSVM lines as text files into the new folder ``output``, one record per line."""
    lines.select("libsvm_line").write.text(output)


@dataclass
class LogisticReport:
    """A fitted binary logistic model with its training scores."""

    model: object
    summary: DataFrame
    history: DataFrame
    scored: DataFrame

    def roc(self) -> DataFrame:
        """Exact training ROC of the class-1 probability."""
        return curves.roc_curve(self.scored)

    def f1(self) -> DataFrame:
        """Training precision, recall and F1 at every probability threshold."""
        return curves.f1_by_threshold(self.scored)


def binary_logistic_report(
    spark: SparkSession,
    rows: DataFrame,
    max_iter: int = 10,
    reg_param: float = 0.3,
    elastic_net: float = 0.8,
) -> LogisticReport:
    """Fit an elastic-net logistic model on ``label, features`` and report
    coefficients, training AUC and the F1-best probability threshold.

    The model's threshold is set to the best threshold found.
    """
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                            family="binomial")
    with persisted(rows):
        model = lr.fit(rows)
        scored = model.transform(rows).select("label", class_one_probability().alias("score"))
        with persisted(scored):
            auc = curves.area_under_roc(scored).first()["auc"]
            f1 = curves.f1_by_threshold(scored)
            best = curves.best_threshold(f1).first()
    # The model predicts 1 above its threshold; rows scored at the best threshold belong there too.
    model.setThreshold(math.nextafter(float(best["threshold"]), 0.0))
    summary = spark.createDataFrame(
        [(
            [float(c) for c in model.coefficients.toArray()],
            float(model.intercept),
            int(model.summary.totalIterations),
            float(auc) if auc is not None else None,
            float(best["threshold"]),
            float(best["f1"]),
        )],
        "coefficients array<double>, intercept double, iterations int, auc double, "
        "best_threshold double, best_f1 double",
    )
    return LogisticReport(model, summary, loss_history(spark, model.summary.objectiveHistory), scored)


def _specimen_training(spark: SparkSession, folder: str) -> DataFrame:
    return specimen_rows(spark, folder).select("label", array_to_vector("features").alias("features"))


def specimen_binary_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net logistic model of one specimen class against the rest."""
    return binary_logistic_report(spark, _specimen_training(spark, folder)).summary


def logistic_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised objective per iteration of the specimen logistic fit."""
    rows = _specimen_training(spark, folder)
    with persisted(rows):
        model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="binomial").fit(rows)
    return loss_history(spark, model.summary.objectiveHistory)


# --- Reference SQL (DuckDB) ------------------------------------------------------------

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

SPECIMENS_CTE = f"""
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM measurement_lines
  WHERE starts_with(path, 'specimens/') AND line <> ''
),
parts AS (SELECT path, line_no, string_split(line, ',') AS f FROM lines),
specimens AS (
  SELECT path, line_no,
         list_transform(f[1:4], lambda x: CAST(x AS DOUBLE)) AS features,
         f[5] AS class_name,
         CASE WHEN f[5] = 'Velora-minor' THEN 1.0 ELSE 0.0 END AS label
  FROM parts
  WHERE len(f) = 5 AND len(list_filter(f[1:4], lambda x: NOT regexp_full_match(x, '{_DECIMAL}'))) = 0
)
"""

LOAD_SPECIMEN_TABLE_SQL = SPECIMENS_CTE + "SELECT path, line_no, features, class_name, label FROM specimens"

LABEL_FREQUENCY_INDEX_SQL = SPECIMENS_CTE + """
SELECT class_name, records,
       CAST(row_number() OVER (ORDER BY records DESC, class_name) - 1 AS DOUBLE) AS label_index
FROM (SELECT class_name, count(*)::BIGINT AS records FROM specimens GROUP BY class_name)
"""

SPECIMEN_CLASS_PROFILE_SQL = SPECIMENS_CTE + """
SELECT class_name, (m - 1)::INTEGER AS measure, count(*)::BIGINT AS rows, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM (SELECT class_name, generate_subscripts(features, 1) AS m, unnest(features) AS x FROM specimens)
GROUP BY class_name, m
"""

MEASUREMENT_CSV_TO_LIBSVM_SQL = """
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM measurement_lines
  WHERE starts_with(path, 'readings/') AND line <> ''
),
parts AS (SELECT path, line_no, string_split(line, ',') AS f FROM lines)
SELECT path, line_no,
       CASE WHEN len(f) > 1
            THEN f[len(f)] || ' ' || array_to_string(list_transform(f[1:len(f) - 1], lambda x, i: i || ':' || x), ' ')
            ELSE f[len(f)] END AS libsvm_line
FROM parts
"""

SCORED_CTE = SPECIMENS_CTE + """,
scored AS (SELECT label, 1.0 / (1.0 + features[3]) AS score FROM specimens),
counts AS (
  SELECT score, sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1.0 THEN 0 ELSE 1 END) AS neg
  FROM scored GROUP BY score
),
totals AS (SELECT sum(pos) AS P, sum(neg) AS N FROM counts),
running AS (
  SELECT score, pos, neg,
         row_number() OVER (ORDER BY score DESC) AS rk,
         sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM counts
),
f1 AS (
  SELECT score AS threshold, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM (
    SELECT score, CAST(tp AS DOUBLE) / (tp + fp) AS precision, CAST(tp AS DOUBLE) / P AS recall
    FROM running, totals
  )
)
"""

EXACT_ROC_CURVE_SQL = SCORED_CTE + """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT rk::INTEGER, score, CAST(fp AS DOUBLE) / N, CAST(tp AS DOUBLE) / P FROM running, totals
UNION ALL
SELECT ((SELECT count(*) FROM counts) + 1)::INTEGER, NULL::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE
"""

F1_BY_THRESHOLD_SQL = SCORED_CTE + "SELECT threshold, precision, recall, f1 FROM f1"

AREA_UNDER_ROC_SQL = SCORED_CTE + """
SELECT sum(neg * ((tp - pos) + pos / 2.0)) / (CAST(max(P) AS DOUBLE) * max(N)) AS auc,
       max(P)::BIGINT AS positives, max(N)::BIGINT AS negatives
FROM running, totals
"""

BEST_F1_THRESHOLD_SQL = SCORED_CTE + """,
best AS (SELECT threshold, f1 FROM f1 ORDER BY f1 DESC, threshold DESC LIMIT 1)
SELECT threshold, f1, (SELECT count(*) FROM scored WHERE score >= (SELECT threshold FROM best))::BIGINT
       AS predicted_positive
FROM best
"""
