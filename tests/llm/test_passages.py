"""Repeated passages: copies that overlap themselves, and tables whose columns clash with the operator's."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.llm import line_dedup, mixing


def test_a_passage_that_overlaps_its_copy_stays_whole(spark):
    line = " ".join(f"w{i}" for i in range(30))  # a made-up line of 30 words
    docs = spark.createDataFrame([(1, "\n".join([line] * 4)), (2, f"{line}\n{line}\nown words")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: (f"{line}\n{line}", 2), 2: ("own words", 2)}


def test_clashing_column_names(spark):
    text = " ".join(f"w{i}" for i in range(60))
    names = "doc_id long, text string, gone string, removed_lines string, __row string, __gone string, line string"
    docs = spark.createDataFrame([(i, text, "own", "own", "own", "own", "own") for i in (2, 1)], names)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "gone", "__row", "__gone", "line", "removed_lines"]
    assert sorted(map(tuple, found.collect())) == [(1, text, "own", "own", "own", "own", 0), (2, "", "own", "own", "own", "own", 1)]
    rows = spark.createDataFrame([("a", 5, "own", "own")], "source string, size long, target string, n string")
    mixed = mixing.document_copies(rows)
    assert mixed.columns == ["source", "size", "n", "copies", "source_size", "target"] and mixed.first()["n"] == "own"


def test_rows_are_told_apart_without_moving_texts(spark):
    wanted = {0, 7, 8, 32768, 32769, (1 << 33) + 15, (5 << 33) + 40000}
    rows = spark.createDataFrame([(i + d, "text") for i in wanted for d in (0, 1, 2) if i + d == i or i + d not in wanted],
                                 "__row long, text string").distinct()
    gone = spark.createDataFrame([(i, [0]) for i in wanted], "__row long, gone array<int>")
    marked = line_dedup._has_lines_to_remove(rows, "__row", gone, "touched")
    assert {r["__row"] for r in marked.where("touched").collect()} == wanted
    assert marked.count() == rows.count()
    assert "BroadcastHashJoin" in marked._jdf.queryExecution().executedPlan().toString()


def test_a_filter_on_the_text_does_not_shorten_it_twice(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text}\nown words")], "doc_id long, text string")
    left = line_dedup.remove_repeated_lines(docs).where("text != ''").withColumn("n", F.length("text"))
    assert sorted(map(tuple, left.collect())) == [(1, text, 0, len(text)), (3, "own words", 1, 9)]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
