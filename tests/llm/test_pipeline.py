"""The corpus pipeline on the shared documents."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from zonescore.llm.tables import documents


def test_stages_keep_columns_and_narrow_documents(spark):
    docs = documents(spark, data_dir("sf0.001"))
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir("sf0.001"))
        ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert ids and ids <= before, name
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        before = ids


def test_documents_without_an_own_id_stay(spark):
    prose = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, prose("a")), (None, prose("b")), (3, prose("c")), (3, prose("d")), (4, prose("a") + " end"), (5, prose("b") + " end"), (6, prose("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == [prose(x) for x in "abcd"]
