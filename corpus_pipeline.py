"""Corpus pipeline: from raw documents to a mixed, tokenised training set.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result to the session's shared checkpoint folder and hands what it reads
back to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.byte_bpe import encode_documents, read_ranks
from quarry.llm.line_quality import clean_documents
from quarry.llm.near_duplicates import without_near_duplicates
from quarry.llm.personal_data import mask_personal_data
from quarry.llm.source_mixing import mixed_documents
from quarry.llm.staging import staged, table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their host repeats."""
    return clean_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its word shingles or more."""
    return without_near_duplicates(docs, percent=80)


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights: some documents twice, some not at all."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their count and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, read_ranks(path), text=True)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_distinct),
    ("personal data", mask_private),
    ("source mixing", mix_sources),
    ("byte-level tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
