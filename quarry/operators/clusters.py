"""Cluster quality measures computed exactly from per-cluster sufficient statistics.

For squared Euclidean distance the mean distance from a point ``x`` to the
members of cluster ``C`` is ``|x|^2 - 2 x . mu_C + Y_C / n_C`` with ``mu_C`` the
centre and ``Y_C`` the sum of squared norms.  One aggregation gives those
statistics (one row per cluster, so ``k`` rows); they are collected as model
values and every point's silhouette becomes a plain column expression.  No
pairs of points are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dot(x: Column, centre: list[float]) -> Column:
    return sum((F.get(x, i) * F.lit(float(c)) for i, c in enumerate(centre)), F.lit(0.0))


def _sq_norm(x: Column, dims: int) -> Column:
    return sum((F.get(x, i) * F.get(x, i) for i in range(dims)), F.lit(0.0))


def cluster_stats(df: DataFrame, x: str, cluster: str, dims: int) -> list[dict]:
    """Per cluster: size, centre (mean), and sum of squared norms; sorted by id."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(_sq_norm(F.col(x), dims)).alias("sq")]
    aggs += [F.avg(F.get(F.col(x), i)).alias(f"m{i}") for i in range(dims)]
    rows = df.groupBy(cluster).agg(*aggs).orderBy(cluster).collect()
    return [
        {"id": r[cluster], "n": int(r["n"]), "sq": float(r["sq"]), "centre": [float(r[f"m{i}"]) for i in range(dims)]}
        for r in rows
    ]


def mean_sq_distance(x: Column, stat: dict, dims: int) -> Column:
    """Mean squared distance from ``x`` to all members of one cluster."""
    return _sq_norm(x, dims) - 2.0 * _dot(x, stat["centre"]) + F.lit(stat["sq"] / stat["n"])


def silhouette(df: DataFrame, x: str, cluster: str, dims: int) -> DataFrame:
    """One row: mean silhouette under squared Euclidean distance and ``groups``.

    ``a`` excludes the point itself (``n / (n - 1)`` times the mean over the
    whole cluster, whose self term is 0); a point alone in its cluster scores 0.
    With a single non-empty cluster the silhouette is null.
    """
    stats = cluster_stats(df, x, cluster, dims)
    groups = len(stats)
    if groups < 2:
        return df.sparkSession.range(1).select(
            F.lit(None).cast("double").alias("silhouette"), F.lit(groups).alias("groups")
        )
    xc = F.col(x)
    dist = {s["id"]: mean_sq_distance(xc, s, dims) for s in stats}
    size = {s["id"]: s["n"] for s in stats}
    a_expr = None
    b_expr = None
    n_expr = None
    for s in stats:
        own = F.col(cluster) == F.lit(s["id"])
        a_val = dist[s["id"]] * F.lit(size[s["id"]] / max(size[s["id"]] - 1, 1))
        others = [dist[o["id"]] for o in stats if o["id"] != s["id"]]
        b_val = others[0] if len(others) == 1 else F.least(*others)
        a_expr = F.when(own, a_val) if a_expr is None else a_expr.when(own, a_val)
        b_expr = F.when(own, b_val) if b_expr is None else b_expr.when(own, b_val)
        n_expr = F.when(own, F.lit(size[s["id"]])) if n_expr is None else n_expr.when(own, F.lit(size[s["id"]]))
    # Squared-distance means can come out a hair below zero from rounding.
    a = F.greatest(a_expr, F.lit(0.0))
    b = F.greatest(b_expr, F.lit(0.0))
    s_expr = F.when(n_expr <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
    )
    return df.agg(F.avg(s_expr).alias("silhouette")).select("silhouette", F.lit(groups).alias("groups"))


def nearest_centre_cost(df: DataFrame, x: str, centres: list[list[float]], dims: int) -> DataFrame:
    """One row: ``cost`` (sum of squared distances to the nearest centre) and ``rows``."""
    xc = F.col(x)
    d = [
        sum(((F.get(xc, i) - F.lit(float(c[i]))) ** 2 for i in range(dims)), F.lit(0.0))
        for c in centres
    ]
    nearest = d[0] if len(d) == 1 else F.least(*d)
    return df.agg(F.sum(nearest).alias("cost"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def assigned_cost(x: Column, cluster: Column, centres: dict, dims: int) -> Column:
    """Squared distance from ``x`` to the centre of its assigned cluster."""
    expr = None
    for cid, c in centres.items():
        d = sum(((F.get(x, i) - F.lit(float(c[i]))) ** 2 for i in range(dims)), F.lit(0.0))
        expr = F.when(cluster == F.lit(cid), d) if expr is None else expr.when(cluster == F.lit(cid), d)
    return expr


def renumber_by_centre(centres: dict) -> dict:
    """Map old cluster ids to new ones ordered by ascending centre (element by element)."""
    ordered = sorted(centres.items(), key=lambda kv: tuple(kv[1]))
    return {old: new for new, (old, _) in enumerate(ordered)}


def remap(col: Column, mapping: dict) -> Column:
    """Replace values of ``col`` through a small dict, as a CASE expression."""
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == F.lit(old), F.lit(new)) if expr is None else expr.when(col == F.lit(old), F.lit(new))
    return expr
