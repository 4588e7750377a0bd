"""Token files: every document read back must equal what the tokenizers library makes of it."""

from __future__ import annotations

import glob

import numpy as np
import pytest
import tokenizers

from tierline.llm import token_files

# Made-up texts with all kinds of white space, special token names, contractions, no words, and no spaces at all.
TEXTS = [None, "", " ", "\n\n  a", "two  spaces\t \n\nand tabs\t\tx", "it's  we'll\r\n", "a\x1cb \x1f c", "#\x1c# \x85x\xa0   y　z",
         "<|endoftext|> text <|endoftext|>", "héß 漢字 😀\x00 ﷺ", "=" * 5000, "word " * 5000, "tail  \n ", "1,000.50 $&*", "a" * 300 + " b"]


def _library():
    library = tokenizers.Tokenizer.from_file(token_files.default_tokenizer())
    library.encode_special_tokens = True
    return library


def _expected(rows):
    library, start, out = _library(), 0, []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return out


def _read(spark, folder):
    rows = token_files.read_token_files(spark, folder).collect()
    return sorted([(r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows], key=lambda r: r[1])


def test_files_give_back_what_the_library_encodes(spark, scratch):
    rows = [(7 * i - 20, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(t, i, "own", 1.0, "own") for i, t in rows], "text string, doc_id long, file string, start double, ids string")
    token_files.write_token_files(docs.repartition(4), f"{scratch}/ids")
    assert _read(spark, f"{scratch}/ids") == _expected(rows)


def test_one_document_is_read_on_its_own_and_a_dictionary_is_shared(spark, scratch, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    many = docs.crossJoin(spark.range(8)).selectExpr("doc_id * 8 + id AS doc_id", "concat(text, ' ', id) AS text")
    token_files.write_token_files(many, f"{scratch}/ids")
    assert len(glob.glob(f"{scratch}/ids/*.dictionary")) == 1
    listed = spark.read.parquet(f"{scratch}/ids/files.parquet").orderBy("start").collect()
    assert all(a["last_doc_id"] < b["first_doc_id"] for a, b in zip(listed, listed[1:]))
    file = token_files.TokenFile(f"{scratch}/ids", listed[-1]["file"])
    place = file.index.num_rows // 2
    text = many.where(many.doc_id == file.index["doc_id"][place].as_py()).first()["text"]
    assert file.ids(place).tolist() == [*_library().encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(f["documents"] for f in listed) == many.count()


def test_repeated_and_null_ids_and_an_empty_table(spark, scratch):
    rows = [(None, "x y"), (None, "x y"), (3, "b"), (3, "b"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/some")
    found = _read(spark, f"{scratch}/some")
    assert [r[0] for r in found] == [None, None, 3, 3, 3]
    assert found[0][3] == found[1][3] and sorted(r[3] for r in found[2:]) == sorted(r[3] for r in _expected(rows[2:]))
    token_files.write_token_files(docs.limit(0), f"{scratch}/none")
    assert _read(spark, f"{scratch}/none") == []


def test_a_damaged_file_is_refused(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), f"{scratch}/ids")
    path = glob.glob(f"{scratch}/ids/*.ids")[0]
    with open(path, "rb") as file:
        data = file.read()
    with open(path, "wb") as file:
        file.write(data[:-3])
    with pytest.raises(ValueError, match="no complete file"):
        token_files.TokenFile(f"{scratch}/ids", path.rsplit("/", 1)[1])


def test_documents_job(spark, sf0001):
    found = token_files.document_token_files(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    assert [(r[0], r[1], r[2]) for r in found.orderBy("doc_id").collect()] == [r[:3] for r in _expected(docs)]
