"""The Merkle manifest on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest

from tierline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, path string"


def _rows(n, lang):
    return [(i, None if i % 3 else "s", lang, i, f"text {i} ÄÖ" if i % 5 else None, "own", "own") for i in range(n)]


@pytest.mark.parametrize("sizes", [(1,), (8,), (9,), (65, 1), (1,) * 9, (3, 70, 513)])
def test_every_row_leads_to_the_root(spark, sizes):
    docs = spark.createDataFrame([(i * 1000 + r[0], *r[1:]) for i, n in enumerate(sizes) for r in _rows(n, f"l{i}" if i else None)], SCHEMA)
    manifest = merkle.build_manifest(docs.repartition(3))
    checked = merkle.verify(docs, manifest).collect()
    assert len(checked) == sum(sizes) and all(r["verified"] for r in checked)
    assert len({r["root"] for r in checked}) == 1 and len({r["subroot"] for r in checked}) == len(sizes)


def test_a_small_tree_by_hand(spark):
    docs = spark.createDataFrame([(2, "b"), (1, None)], "doc_id long, text string").selectExpr("*", "'x' AS lang")
    found = merkle.verify(docs, merkle.build_manifest(docs, ("doc_id", "text"))).orderBy("doc_id").collect()
    h = lambda s: hashlib.sha256(s.encode()).hexdigest()
    leaves = [h("1:1-"), h("1:21:b")]
    assert [r["leaf"] for r in found] == leaves and found[0]["root"] == h("".join(leaves))
    assert [r["proof_sha256"] for r in found] == [h(leaves[1]), h(leaves[0])]


def test_changed_missing_and_repeated_rows(spark):
    docs = spark.createDataFrame([*_rows(20, "a"), *_rows(3, "a"), *[(None, *_rows(1, "a")[0][1:])] * 2], SCHEMA)
    manifest = merkle.build_manifest(docs)
    assert all(r["verified"] for r in merkle.verify(docs, manifest).collect())
    received = docs.where("doc_id IS NULL OR doc_id != 7").selectExpr(
        "doc_id", "source", "lang", "n_chars", "CASE WHEN doc_id = 12 THEN 'other' ELSE text END AS text")
    wrong = merkle.verify(received, manifest).where("NOT verified").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["folded_root"] is None) for r in wrong] == [(7, True), (12, False)]


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify(docs, merkle.build_manifest(docs)).count() == 0
