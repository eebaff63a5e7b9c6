"""The stages one after another on the smallest documents."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline


def test_pipeline(spark, small_folder):
    docs = spark.read.parquet(os.path.join(small_folder, "documents.parquet"))
    columns, held = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_folder)
        assert docs.columns == columns and docs.schema["text"].dataType.typeName() == "string", name
        docs = docs.persist()
        assert 0 < docs.count() <= held
        assert docs.select("doc_id").distinct().count() == docs.count()
        held = docs.count()
    done = corpus_pipeline.run(spark, small_folder)
    assert done.where("n_tokens * 4 = length(ids)").count() == done.count() > 0


def test_stages_on_odd_rows(spark, small_folder):
    """Made-up documents with repeated rows, missing ids, texts and sources; then none at all."""
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, text(i), "one" if i % 2 else None) for i in range(12)]
    rows += [rows[3], rows[3], (None, text(50), "one"), (None, None, None), (20, None, "two"), (21, "", "two"), (22, " \n", None)]
    schema = "doc_id long, text string, source string"
    clean = {i: text(i) for i in range(12)}
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, spark.createDataFrame(rows, schema), small_folder)
        found = {r.doc_id: r.text for r in docs.collect()}
        assert clean.items() <= found.items()
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, schema), small_folder).collect()
    taken = Counter(r.doc_id for r in mixed)
    assert None not in taken and max(taken.values()) <= 2 and all(r.text == clean[r.doc_id] for r in mixed if r.doc_id in clean)
    docs = spark.createDataFrame([], schema)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_folder)
        assert docs.count() == 0, name
