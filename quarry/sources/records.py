"""Typed tables: ``observations`` (weighted labelled vectors), ``mixed_records``
and the ``sentences`` feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_SLOTS = 4
KNOWN_LABELS = (0.0, 1.0, 2.0)


def usable_features(df: DataFrame, features: str = "features", slots: int = FEATURE_SLOTS) -> DataFrame:
    """Rows whose features are non-null, exactly ``slots`` long, without nulls."""
    f = F.col(features)
    return df.where(f.isNotNull() & (F.size(f) == slots) & F.forall(f, lambda x: x.isNotNull()))


def observation_problems(obs: DataFrame) -> DataFrame:
    """One row per ``(obs_id, problem)`` found; clean rows do not appear."""
    f = F.col("features")
    checks = [
        ("features_null", f.isNull()),
        ("features_length", f.isNotNull() & (F.size(f) != FEATURE_SLOTS)),
        ("features_element_null", f.isNotNull() & F.exists(f, lambda x: x.isNull())),
        ("label_null", F.col("label").isNull()),
        ("label_unknown", F.col("label").isNotNull() & ~F.col("label").isin(*KNOWN_LABELS)),
        ("weight_null", F.col("weight").isNull()),
        ("weight_not_positive", F.col("weight") <= 0),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    return obs.select("obs_id", F.explode(found).alias("problem"))


def clean_observations(obs: DataFrame) -> DataFrame:
    """Observations with no problem at all (the complement of the quarantine)."""
    f = F.col("features")
    ok = (
        f.isNotNull()
        & (F.size(f) == FEATURE_SLOTS)
        & F.forall(f, lambda x: x.isNotNull())
        & F.col("label").isin(*KNOWN_LABELS)
        & F.col("weight").isNotNull()
        & (F.col("weight") > 0)
    )
    return obs.where(F.coalesce(ok, F.lit(False)))


def distinct_sentences(sentences: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``sentence_id``; redelivered copies are identical.

    Because copies are identical, ``distinct`` over the needed columns (which
    must include ``sentence_id``) equals de-duplicating on the id; it reads
    only those columns and runs as a hash aggregate.
    """
    if columns is not None:
        sentences = sentences.select(*columns)
    return sentences.distinct()
