"""The whole corpus pipeline on a small table, and stages on columns that clash with their own."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_the_pipeline_runs_to_token_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    ids = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    assert rows and {r["doc_id"] for r in rows} <= ids
    assert all(r["ids"][-1] == 2 for r in rows)  # the end id


def test_stages_keep_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(i, text, "s", "own", "own") for i in (1, 2)] + [(3, "other words here", "s", "own", "own")],
                                 "doc_id long, text string, source string, __row string, __times string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.select("doc_id", "__row", "__times").collect())) == [(1, "own", "own"), (3, "own", "own")]
    mixed = corpus_pipeline.mixed(spark, kept, "")
    assert mixed.columns == docs.columns and {r["__times"] for r in mixed.collect()} == {"own"}


def test_documents_are_selected_without_moving_their_texts(spark):
    text = lambda i: " ".join(f"w{i}-{j}" for j in range(20 + i))
    docs = spark.createDataFrame([(i, text(i % 30), f"s{i % 2}") for i in range(40)], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lists of chosen documents were large
    try:
        for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.mixed):
            docs = stage(spark, docs, "")
            assert "SortMergeJoin" not in docs._jdf.queryExecution().executedPlan().toString()
            assert {r["text"] for r in docs.collect()} <= {text(i) for i in range(30)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_every_document_comes_as_often_as_the_mix_takes_it(spark, monkeypatch):
    copies = [0, 1, 2, 3, 1, 0, 3]
    docs = spark.createDataFrame([(n, f"text {i}", "s") for i, n in enumerate(copies)], "doc_id long, text string, source string").coalesce(1)
    monkeypatch.setattr(corpus_pipeline.mixing, "document_copies", lambda sizes: sizes.withColumn("copies", F.element_at(
        F.array(*map(F.lit, copies)), (F.col(sizes.columns[0]) + 1).cast("int")).cast("long")))
    taken = Counter(r["text"] for r in corpus_pipeline.mixed(spark, docs, "").collect())
    assert taken == {f"text {i}": n for i, n in enumerate(copies) if n}
