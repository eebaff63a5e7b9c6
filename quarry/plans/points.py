"""Jobs over the LIBSVM point sets (``point_lines``): ingestion, profiles,
classification, regression, clustering and topic models.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans, LDAModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clusters as C
from quarry.operators.landing import append_new
from quarry.operators.metrics import accuracy, metrics_by_label, regression_metrics, weighted_metrics
from quarry.operators.models import forest_nodes, loss_history, persisted, require_two_classes, tree_nodes
from quarry.operators.sampling import keyed_split
from quarry.plans.specimens import binary_logistic_report
from quarry.session import stored, work_dir
from quarry.sources.libsvm import largest_index_width, load_points, parse_points, sparse_points, valid_points
from quarry.sources.tables import LINE_KEY, landed_lines

TABLE = "point_lines"
POINTS_PER_TASK = 50_000
SPLIT_SEED = 1234


def _points(spark: SparkSession, folder: str, dataset: str, width: int | None = None):
    return load_points(spark, folder, dataset, width)


@contextmanager
def vectors(parsed: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """``(points, width)`` of parsed lines, built once and cached while a job uses them.

    Width discovery, label checks, fitting and evaluation read the cache instead
    of the lines.  DataFrames derived from the points stay valid after the block
    (they recompute from the source).
    """
    with persisted(parsed):
        width = largest_index_width(parsed)
        points = sparse_points(parsed, width)
        with persisted(points):
            yield points, width


def point_set(spark: SparkSession, folder: str, dataset: str, unlabelled: bool = False):
    """The ``vectors`` of one point data set."""
    return vectors(valid_points(spark, folder, dataset, unlabelled))


# --- Ingestion and profile ----------------------------------------------------------


def parsed_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank point line parsed, with ``reason`` null for valid ones."""
    return parse_points(landed_lines(spark, folder, TABLE, prefix="points/"))


def valid_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid LIBSVM lines of all point folders as label, 0-based indices and values."""
    return parsed_point_lines(spark, folder).where(F.col("reason").isNull()).select(
        "path", "line_no", "dataset", "label", "indices", "values"
    )


def land_points(lines: DataFrame, target: str) -> None:
    """Land point lines as one table per data set under ``target/points``, invalid ones
    with the rule they broke in ``target/quarantine``.  Landing them again changes nothing."""
    parsed = parse_points(lines)
    with persisted(parsed):
        valid = parsed.where("reason is null").select("path", "line_no", "dataset", "label", "indices", "values")
        append_new(lines.sparkSession, valid, f"{target}/points", ["path", "line_no"], ["dataset"])
        broken = parsed.where("reason is not null").select("path", "line_no", "dataset", "line", "reason")
        append_new(lines.sparkSession, broken, f"{target}/quarantine", ["path", "line_no"])


def ingest_libsvm_points(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the LIBSVM lines of all point folders and return the valid ones."""
    target = target or work_dir(spark, "points")
    land_points(landed_lines(spark, folder, TABLE, prefix="points/"), target)
    columns = "path string, line_no int, dataset string, label double, indices array<int>, values array<double>"
    landed = spark.read.schema(columns).parquet(f"{target}/points")
    return landed.select("path", "line_no", "dataset", "label", "indices", "values")


def point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid point lines with the rule they broke."""
    return parsed_point_lines(spark, folder).where(F.col("reason").isNotNull()).select(
        "path", "line_no", "dataset", "line", "reason"
    )


def dataset_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Feature width per data set: the largest 1-based index found."""
    return valid_point_lines(spark, folder).groupBy("dataset").agg(
        (F.max(F.array_max("indices")) + 1).cast("int").alias("width")
    )


def libsvm_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per data set: lines, distinct labels, width, mean items, explicit zeros,
    label range."""
    pts = parsed_point_lines(spark, folder).where(F.col("reason").isNull())
    return pts.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("label").alias("distinct_labels"),
        (F.max(F.array_max("indices")) + 1).cast("int").alias("width"),
        F.avg("items").alias("mean_items"),
        F.sum(F.size(F.filter("values", lambda v: v == 0.0))).cast("bigint").alias("explicit_zeros"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )


# --- Binary and multiclass logistic models ----------------------------------------------


def point_binary_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net logistic model on the binary points: coefficients, training
    AUC and F1-best threshold."""
    with point_set(spark, folder, "binary", unlabelled=True) as (pts, _):
        rows = pts.select("label", "features")
        require_two_classes(rows)
        return binary_logistic_report(spark, rows).summary.select(
            "coefficients", "intercept", "auc", "best_threshold", "best_f1"
        )


@dataclass
class MulticlassReport:
    per_label: DataFrame
    weighted: DataFrame
    coefficients: list
    intercepts: list
    history: DataFrame


def multiclass_logistic_report(spark: SparkSession, folder: str) -> MulticlassReport:
    """Softmax logistic model (maxIter 10, regParam 0.3, elasticNet 0.8) on the
    three-class points, with per-label and weighted training metrics."""
    with point_set(spark, folder, "multiclass") as (pts, _):
        model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial").fit(pts)
    pred = model.transform(pts).select("label", "prediction")
    return MulticlassReport(
        metrics_by_label(pred),
        weighted_metrics(pred),
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
        loss_history(spark, model.summary.objectiveHistory),
    )


def point_multiclass_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label training metrics of the softmax logistic model."""
    return multiclass_logistic_report(spark, folder).per_label.select(
        "label", "tp_rate", "fp_rate", "precision", "recall", "f1"
    )


# --- Trees and forests ------------------------------------------------------------------


@dataclass
class TreeReport:
    predictions: DataFrame
    test_error: float
    model: object


def _indexed_tree_fit(spark: SparkSession, folder: str, classifier, weights) -> TreeReport:
    """Index labels and features on all rows, split by key, fit, restore labels."""
    with point_set(spark, folder, "multiclass") as (pts, _):
        pts = pts.select("path", "line_no", "label", "features")
        label_idx = StringIndexer(inputCol="label", outputCol="indexed_label").fit(pts)
        feature_idx = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4).fit(pts)
        train, test = keyed_split(pts, weights, SPLIT_SEED, "path", "line_no")
        restore = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=label_idx.labels)
        model = Pipeline(stages=[label_idx, feature_idx, classifier, restore]).fit(train)
        pred = stored(model.transform(test).select(
            "path", "line_no", "label", F.col("predicted_text").cast("double").alias("predicted_label")
        ), work_dir(spark, "predictions"))
        err = accuracy(pred, "label", "predicted_label").first()["error"]
    return TreeReport(pred, err, model.stages[2])


def decision_tree_report(spark: SparkSession, folder: str) -> TreeReport:
    tree = DecisionTreeClassifier(labelCol="indexed_label", featuresCol="indexed_features",
                                  maxDepth=5, maxBins=32, impurity="gini")
    return _indexed_tree_fit(spark, folder, tree, [0.7, 0.3])


def decision_tree_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Decision tree on the three-class points; held-out predictions as labels."""
    return decision_tree_report(spark, folder).predictions


def tree_node_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted decision tree's nodes: splits, leaves, predictions, impurity."""
    report = decision_tree_report(spark, folder)
    return tree_nodes(spark, report.model, work_dir(spark, "tree"))


def random_forest_report(spark: SparkSession, folder: str) -> TreeReport:
    forest = RandomForestClassifier(labelCol="indexed_label", featuresCol="indexed_features", numTrees=20,
                                    maxDepth=5, maxBins=32, impurity="gini", seed=SPLIT_SEED)
    return _indexed_tree_fit(spark, folder, forest, [0.7, 0.3])


def forest_node_table(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of all 20 trees of the three-class forest, with ``tree_id``."""
    report = random_forest_report(spark, folder)
    return forest_nodes(spark, report.model, work_dir(spark, "forest"))


def random_forest_classification(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree forest on the three-class points; held-out predictions as labels."""
    return random_forest_report(spark, folder).predictions


# --- Perceptron and naive Bayes ------------------------------------------------------


def perceptron_report(spark: SparkSession, folder: str) -> tuple[DataFrame, float]:
    pts, width = _points(spark, folder, "multiclass", 4)
    pts = pts.select("path", "line_no", "label", "features")
    train, test = keyed_split(pts, [0.6, 0.4], SPLIT_SEED, "path", "line_no")
    mlp = MultilayerPerceptronClassifier(layers=[width, 5, 4, 3], blockSize=128, seed=SPLIT_SEED, maxIter=100)
    with persisted(pts):
        model = mlp.fit(train)
        pred = stored(model.transform(test).select("path", "line_no", "label", "prediction"), work_dir(spark, "predictions"))
        acc = accuracy(pred).first()["accuracy"]
    return pred, acc


def perceptron_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-forward network 4-5-4-3 on the three-class points; held-out predictions."""
    return perceptron_report(spark, folder)[0]


@dataclass
class NaiveBayesReport:
    predictions: DataFrame
    accuracy: float
    log_priors: list
    log_theta: list


def naive_bayes_report(spark: SparkSession, folder: str) -> NaiveBayesReport:
    with point_set(spark, folder, "binary") as (pts, _):
        train, test = keyed_split(pts, [0.6, 0.4], SPLIT_SEED, "path", "line_no")
        model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
        pred = stored(model.transform(test).select("path", "line_no", "label", "prediction"), work_dir(spark, "predictions"))
        acc = accuracy(pred).first()["accuracy"]
    return NaiveBayesReport(pred, acc, model.pi.toArray().tolist(), model.theta.toArray().tolist())


def naive_bayes_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on 60% of the binary points; the rest predicted."""
    return naive_bayes_report(spark, folder).predictions


# --- Regression ----------------------------------------------------------------------


def _regression_points(spark: SparkSession, folder: str) -> DataFrame:
    pts, _ = _points(spark, folder, "regression", 10)
    return pts


@dataclass
class LinearReport:
    summary: DataFrame
    residuals: DataFrame
    history: DataFrame


def linear_regression_fit(spark: SparkSession, folder: str) -> LinearReport:
    pts = _regression_points(spark, folder)
    with persisted(pts):
        model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(pts)
        pred = model.transform(pts).select("path", "line_no", "label", "prediction")
        m = regression_metrics(pred).first()
    summary = spark.createDataFrame(
        [([float(c) for c in model.coefficients.toArray()], float(model.intercept),
          int(model.summary.totalIterations), float(m["rmse"]), float(m["r2"]))],
        "coefficients array<double>, intercept double, iterations int, rmse double, r2 double",
    )
    residuals = pred.select("path", "line_no", "label", "prediction",
                            (F.col("label") - F.col("prediction")).alias("residual"))
    return LinearReport(summary, residuals, loss_history(spark, model.summary.objectiveHistory))


def linear_regression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net least squares: coefficients, iterations, training RMSE and R^2."""
    return linear_regression_fit(spark, folder).summary


def linear_regression_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per training point: label, prediction and residual, keyed by line."""
    return linear_regression_fit(spark, folder).residuals


def glm_fit(spark: SparkSession, folder: str):
    pts = _regression_points(spark, folder)
    glr = GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=10, regParam=0.3)
    return glr.fit(pts), pts


def glm_gaussian_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised Gaussian GLM: coefficient, standard error, t and p per term."""
    model, pts = glm_fit(spark, folder)
    with persisted(pts):
        s = model.summary
        coefs = [float(c) for c in model.coefficients.toArray()] + [float(model.intercept)]
        terms = [f"x{i}" for i in range(len(coefs) - 1)] + ["intercept"]
        rows = list(zip(terms, coefs, [float(v) for v in s.coefficientStandardErrors],
                        [float(v) for v in s.tValues], [float(v) for v in s.pValues]))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, p_value double")


def glm_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Deviance, null deviance, degrees of freedom, dispersion and AIC of the GLM."""
    model, pts = glm_fit(spark, folder)
    with persisted(pts):
        s = model.summary
        row = (float(s.deviance), float(s.nullDeviance), int(s.residualDegreeOfFreedom),
               int(s.residualDegreeOfFreedomNull), float(s.dispersion), float(s.aic))
    return spark.createDataFrame(
        [row],
        "deviance double, null_deviance double, residual_df bigint, null_df bigint, dispersion double, aic double",
    )


def glm_deviance_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Deviance residual of every regression line under the GLM, keyed by line.

    For the Gaussian family it is the difference of label and prediction.
    """
    model, pts = glm_fit(spark, folder)
    return model.transform(pts).select(
        "path", "line_no", "label", "prediction", (F.col("label") - F.col("prediction")).alias("deviance_residual")
    )


@dataclass
class ForestRegressionReport:
    predictions: DataFrame
    rmse: float
    model: object


def random_forest_regression_report(spark: SparkSession, folder: str) -> ForestRegressionReport:
    pts = _regression_points(spark, folder).select("path", "line_no", "label", "features")
    train, test = keyed_split(pts, [0.7, 0.3], SPLIT_SEED, "path", "line_no")
    forest = RandomForestRegressor(featuresCol="indexed_features", numTrees=20, maxDepth=5, maxBins=32,
                                   impurity="variance", seed=SPLIT_SEED)
    with persisted(pts):
        indexer = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4).fit(pts)
        model = Pipeline(stages=[indexer, forest]).fit(train)
        pred = stored(model.transform(test).select("path", "line_no", "label", "prediction"), work_dir(spark, "predictions"))
        rmse = regression_metrics(pred).first()["rmse"]
    return ForestRegressionReport(pred, rmse, model.stages[1])


def random_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """20-tree regression forest; predictions for the held-out 30% of lines."""
    return random_forest_regression_report(spark, folder).predictions


def regression_forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of all 20 trees of the regression forest, with ``tree_id``."""
    return forest_nodes(spark, random_forest_regression_report(spark, folder).model, work_dir(spark, "regression_forest"))


def held_out_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each fitted model does on its held-out lines, next to the best constant answer.

    Classifiers have ``accuracy`` and ``test_error``, the regression forest
    ``rmse``; ``baseline`` is the metric of the most frequent label or the mean.
    The three models of the three-class points share the cached lines and vectors.
    """

    def classified(name: str, predictions: DataFrame, predicted: str = "prediction") -> DataFrame:
        hits = predictions.groupBy("label").agg(
            F.count("*").alias("rows"), F.count_if(F.col("label") == F.col(predicted)).alias("right")
        )
        shares = hits.agg(
            F.sum("rows").alias("test_rows"), (F.sum("right") / F.sum("rows")).alias("a"), (F.max("rows") / F.sum("rows")).alias("b")
        )
        metrics = F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("a").alias("value"), F.col("b").alias("baseline")),
            F.struct(F.lit("test_error").alias("metric"), (1 - F.col("a")).alias("value"), (1 - F.col("b")).alias("baseline")),
        )
        return shares.select(F.lit(name).alias("model"), "test_rows", F.inline(metrics))

    forest = random_forest_regression(spark, folder).agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("value"),
        F.stddev_pop("label").alias("baseline"),
    )
    with point_set(spark, folder, "multiclass"):
        three_class = [
            classified("decision_tree_classification", decision_tree_classification(spark, folder), "predicted_label"),
            classified("random_forest_classification", random_forest_classification(spark, folder), "predicted_label"),
            classified("perceptron_classification", perceptron_classification(spark, folder)),
        ]
    reports = [
        *three_class,
        classified("naive_bayes_classification", naive_bayes_classification(spark, folder)),
        forest.select(F.lit("random_forest_regression").alias("model"), "test_rows", F.lit("rmse").alias("metric"), "value", "baseline"),
    ]
    return reduce(DataFrame.unionByName, reports).select("model", "metric", "test_rows", "value", "baseline")


def regression_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MSE, MAE and R^2 of the rule ``prediction = sum of features``."""
    pts = _regression_points(spark, folder)
    pred = pts.select("label", F.aggregate("x", F.lit(0.0), lambda a, v: a + v).alias("prediction"))
    return regression_metrics(pred)


# --- Clustering -----------------------------------------------------------------------


def _cluster_points(spark: SparkSession, folder: str) -> DataFrame:
    pts, _ = _points(spark, folder, "clusters", 3)
    return pts.select("path", "line_no", "x", "features")


def _renumbered(assigned: DataFrame, raw: str, dims: int = 3) -> tuple[DataFrame, list[dict]]:
    """Renumber clusters by ascending mean (element by element)."""
    stats = C.cluster_stats(assigned, "x", raw, dims)
    mapping = C.renumber_by_centre({s["id"]: s["centre"] for s in stats})
    out = assigned.withColumn("cluster", C.remap(F.col(raw), mapping).cast("int"))
    for s in stats:
        s["cluster"] = mapping[s["id"]]
    return out, sorted(stats, key=lambda s: s["cluster"])


def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every point (k = 2, seed 1), numbered by ascending centre."""
    pts = _cluster_points(spark, folder)
    model = KMeans(k=2, seed=1, featuresCol="features", predictionCol="raw").fit(pts)
    assigned, _ = _renumbered(model.transform(pts), "raw")
    return assigned.select("path", "line_no", "cluster")


def kmeans_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k = 2): centre, size and overall silhouette per cluster."""
    pts = _cluster_points(spark, folder)
    with persisted(pts):
        model = KMeans(k=2, seed=1, featuresCol="features", predictionCol="raw").fit(pts)
        assigned = model.transform(pts)
        centres = {i: [float(v) for v in c] for i, c in enumerate(model.clusterCenters())}
        mapping = C.renumber_by_centre(centres)
        sizes = {r["raw"]: r["n"] for r in assigned.groupBy("raw").agg(F.count(F.lit(1)).alias("n")).collect()}
        sil = C.silhouette(assigned, "x", "raw", 3).first()["silhouette"]
    rows = [(mapping[i], centres[i], int(sizes.get(i, 0)), sil) for i in centres]
    return spark.createDataFrame(sorted(rows), "cluster int, center array<double>, size bigint, silhouette double")


def bisecting_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Top-down bisection into 2 clusters: mean centre, size and total cost."""
    pts = _cluster_points(spark, folder)
    with persisted(pts):
        model = BisectingKMeans(k=2, seed=1, featuresCol="features", predictionCol="raw").fit(pts)
        assigned, stats = _renumbered(model.transform(pts), "raw")
        centres = {s["cluster"]: s["centre"] for s in stats}
        cost = assigned.agg(F.sum(C.assigned_cost(F.col("x"), F.col("cluster"), centres, 3))).first()[0]
    rows = [(s["cluster"], s["centre"], s["n"], float(cost)) for s in stats]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double")


@dataclass
class MixtureReport:
    components: DataFrame
    probabilities: DataFrame
    log_likelihood: float


def gaussian_mixture_report(spark: SparkSession, folder: str, seeds: tuple[int, ...] = (1, 2, 3)) -> MixtureReport:
    """The likeliest of the mixtures found from several starts.

    MLlib draws its start partition by partition.  The points are therefore dealt
    by their keys into as many partitions as their number asks for, and sorted:
    the same points and seeds then give the same mixture on any cluster.
    """
    with persisted(_cluster_points(spark, folder)) as (pts,):
        dealt = pts.repartition(pts.count() // POINTS_PER_TASK + 1, *LINE_KEY).sortWithinPartitions(*LINE_KEY)
        with persisted(dealt):
            fits = [GaussianMixture(k=2, seed=s, maxIter=100, tol=0.01, featuresCol="features").fit(dealt) for s in seeds]
            model = max(fits, key=lambda fit: fit.summary.logLikelihood)
            raw = stored(model.transform(dealt).select(*LINE_KEY, vector_to_array("probability").alias("raw")), work_dir(spark, "mixture"))
    means = [[float(v) for v in g.mean.toArray()] for g in model.gaussians]
    order = sorted(range(len(means)), key=means.__getitem__)
    rows = [(new, float(model.weights[old]), means[old], [float(v) for v in model.gaussians[old].cov.toArray().reshape(-1)])
            for new, old in enumerate(order)]
    components = spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<double>")
    probabilities = raw.select(*LINE_KEY, F.array(*[F.get("raw", F.lit(old)) for old in order]).alias("probabilities"))
    return MixtureReport(components, probabilities, float(model.summary.logLikelihood))


def gaussian_mixture_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Two-component Gaussian mixture: weight, mean and covariance per component."""
    return gaussian_mixture_report(spark, folder).components


def cluster_count_search(spark: SparkSession, folder: str, most: int = 8) -> DataFrame:
    """k-means for k = 2 to ``most``: centres, cost and silhouette of each, the best silhouette marked.

    A silhouette is null when all points fall in one cluster.
    """
    pts = _cluster_points(spark, folder)
    rows = []
    with persisted(pts):
        for k in range(2, most + 1):
            model = KMeans(k=k, seed=1, featuresCol="features", predictionCol="raw").fit(pts)
            centres = sorted([float(v) for v in c] for c in model.clusterCenters())
            cost = C.nearest_centre_cost(pts, "x", centres, 3).first()["cost"]
            rows.append((k, centres, cost, C.silhouette(model.transform(pts), "x", "raw", 3).first()["silhouette"]))
    best = max(rows, key=lambda r: (r[3] is not None, r[3] or 0.0, -r[0]))[0]
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows], "k int, centers array<array<double>>, cost double, silhouette double, chosen boolean"
    )


def _groups(spark: SparkSession, folder: str) -> DataFrame:
    pts = _cluster_points(spark, folder)
    return pts.withColumn("group", F.when(F.get(F.col("x"), 0) < 0, 0).otherwise(1))


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the sign-of-first-feature grouping (squared Euclidean)."""
    return C.silhouette(_groups(spark, folder), "x", "group", 3)


def within_cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared distances from each point to the nearest group mean."""
    grouped = _groups(spark, folder)
    centres = [s["centre"] for s in C.cluster_stats(grouped, "x", "group", 3)]
    return C.nearest_centre_cost(grouped, "x", centres, 3)


# --- Topics ---------------------------------------------------------------------------


@contextmanager
def topic_model(spark: SparkSession, folder: str, seed: int = 1) -> Iterator[tuple[LDAModel, DataFrame]]:
    """A model of 10 topics (maxIter 10) of the term-count documents, and these,
    cached for whatever else is asked of them."""
    with point_set(spark, folder, "term_counts") as (docs, _):
        yield LDA(k=10, maxIter=10, seed=seed, featuresCol="features").fit(docs), docs


def lda_topic_report(spark: SparkSession, folder: str) -> DataFrame:
    """10 topics over the term-count documents; the 3 heaviest terms of each."""
    with topic_model(spark, folder) as (model, _):
        topics = model.describeTopics(3)
    heaviest = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"))
    return heaviest.select(
        F.col("topic").cast("int").alias("topic"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.termIndices").cast("int").alias("term_index"),
        F.col("t.termWeights").alias("weight"),
    )


def lda_document_topics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each term-count document's mixture over the 10 fitted topics, as a stored table."""
    output = output or work_dir(spark, "document_topics")
    with topic_model(spark, folder) as (model, docs):
        mixtures = model.transform(docs).select("path", "line_no", vector_to_array("topicDistribution").alias("topics"))
        mixtures.write.parquet(output)
    return spark.read.parquet(output)


def lda_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Lower bound on the corpus log-likelihood and upper bound on log-perplexity
    of the 10-topic model of the term-count documents."""
    with topic_model(spark, folder) as (model, docs):
        bounds = float(model.logLikelihood(docs)), float(model.logPerplexity(docs))
    return spark.createDataFrame([bounds], "log_likelihood double, log_perplexity double")


# --- Reference SQL (DuckDB) ------------------------------------------------------------

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ITEM = r"[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

POINTS_CTE = f"""
WITH lines AS (
  SELECT DISTINCT path, line_no, line FROM point_lines WHERE starts_with(path, 'points/') AND trim(line) <> ''
),
parts AS (
  SELECT path, line_no, regexp_extract(path, '^points/([^/]+)/', 1) AS dataset,
         regexp_split_to_array(trim(line), ' +') AS p
  FROM lines
),
items AS (
  SELECT path, line_no, dataset, p[1] AS label_text, p[2:] AS it,
         list_transform(p[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx
  FROM parts
),
valid AS (
  SELECT path, line_no, dataset, CAST(label_text AS DOUBLE) AS label,
         list_transform(idx, lambda i: i - 1) AS indices,
         list_transform(it, lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values",
         len(it) AS items
  FROM items
  WHERE regexp_full_match(label_text, '{_NUMBER}')
    AND len(list_filter(it, lambda x: NOT regexp_full_match(x, '{_ITEM}'))) = 0
    AND len(list_filter(idx, lambda i: i IS NULL OR i < 1)) = 0
    AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)
)
"""

INGEST_LIBSVM_POINTS_SQL = POINTS_CTE + 'SELECT path, line_no, dataset, label, indices, "values" FROM valid'

LIBSVM_DATASET_PROFILE_SQL = POINTS_CTE + """
SELECT dataset, count(*)::BIGINT AS lines, count(DISTINCT label)::BIGINT AS distinct_labels,
       (max(list_max(indices)) + 1)::INTEGER AS width, avg(items) AS mean_items,
       sum(len(list_filter("values", lambda v: v = 0.0)))::BIGINT AS explicit_zeros,
       min(label) AS min_label, max(label) AS max_label
FROM valid GROUP BY dataset
"""

REGRESSION_ERROR_METRICS_SQL = POINTS_CTE + """
, pred AS (
  SELECT label, COALESCE(list_sum(list_transform(list_filter(list_zip(indices, "values"), lambda z: z[1] < 10),
                                                 lambda z: z[2])), 0.0) AS p
  FROM valid WHERE dataset = 'regression'
)
SELECT count(*)::BIGINT AS rows, avg((label - p) * (label - p)) AS mse, sqrt(avg((label - p) * (label - p))) AS rmse,
       avg(abs(label - p)) AS mae,
       1 - sum((label - p) * (label - p)) / (var_pop(label) * count(*)) AS r2
FROM pred
"""

CLUSTER_POINTS_CTE = POINTS_CTE + """
, pts AS (
  SELECT path, line_no,
         COALESCE("values"[list_position(indices, 0)], 0.0) AS x0,
         COALESCE("values"[list_position(indices, 1)], 0.0) AS x1,
         COALESCE("values"[list_position(indices, 2)], 0.0) AS x2
  FROM valid WHERE dataset = 'clusters'
),
grouped AS (SELECT *, CASE WHEN x0 < 0 THEN 0 ELSE 1 END AS g FROM pts)
"""

CLUSTER_SILHOUETTE_SQL = CLUSTER_POINTS_CTE + """
, sizes AS (SELECT g, count(*) AS n FROM grouped GROUP BY g),
pair_means AS (
  SELECT a.path, a.line_no, a.g AS own, b.g AS other,
         sum((a.x0 - b.x0) ** 2 + (a.x1 - b.x1) ** 2 + (a.x2 - b.x2) ** 2) AS d
  FROM grouped a JOIN grouped b ON NOT (a.path = b.path AND a.line_no = b.line_no)
  GROUP BY a.path, a.line_no, a.g, b.g
),
per_point AS (
  SELECT p.path, p.line_no, p.g,
         (SELECT n FROM sizes WHERE sizes.g = p.g) AS n_own,
         (SELECT d FROM pair_means m WHERE m.path = p.path AND m.line_no = p.line_no AND m.other = p.g) AS d_own,
         (SELECT min(m.d / s.n) FROM pair_means m JOIN sizes s ON s.g = m.other
           WHERE m.path = p.path AND m.line_no = p.line_no AND m.other <> p.g) AS b
  FROM grouped p
),
scores AS (
  SELECT CASE WHEN n_own <= 1 THEN 0.0
              ELSE (b - d_own / (n_own - 1)) / greatest(b, d_own / (n_own - 1)) END AS s
  FROM per_point
)
SELECT avg(s) AS silhouette, (SELECT count(*) FROM sizes)::INTEGER AS groups FROM scores
"""

WITHIN_CLUSTER_COST_SQL = CLUSTER_POINTS_CTE + """
, centres AS (SELECT g, avg(x0) AS c0, avg(x1) AS c1, avg(x2) AS c2 FROM grouped GROUP BY g)
SELECT sum(d) AS cost, count(*)::BIGINT AS rows FROM (
  SELECT p.path, p.line_no, min((p.x0 - c.c0) ** 2 + (p.x1 - c.c1) ** 2 + (p.x2 - c.c2) ** 2) AS d
  FROM grouped p, centres c GROUP BY p.path, p.line_no
)
"""
