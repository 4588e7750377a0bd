"""Prepares a corpus for training: from raw documents to token ids.

The stages run in order, and each works on all rows that the one before it kept.
``run`` writes every stage's result to the session's shared work folder, so a
stage never repeats the work of an earlier one, and removes what led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import line_dedup, mixing, near_dedup, sentencepiece_bpe, toxicity
from tierline.llm.pieces import default_model
from tierline.llm.tables import free_name, mark_rows, read_table, with_row_ids
from tierline.sources.workspace import stored, stored_result


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects. Empty and null texts stay."""
    model = toxicity.train(docs, read_table(spark, source_dir, "labels"))
    scored = toxicity.score_documents(docs.withColumnRenamed("score", "__own_score"), model)
    kept = scored.where(F.col("score") < toxicity.REJECT_FROM).drop("score").withColumnRenamed("__own_score", "score")
    return kept.select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents of nothing else go."""
    rest = line_dedup.remove_repeated_lines(docs).where("removed_lines = 0 OR text != ''")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words are in no group."""
    rows, row = with_row_ids(docs, "near-documents")
    groups = near_dedup.near_duplicate_groups(rows, doc_id=row)
    kept = free_name(rows, "__kept")
    return mark_rows(rows, row, groups.where("kept").select("doc_id"), kept).where(F.col(kept)).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source brings its share of the words."""
    rows, row = with_row_ids(docs, "mix-documents")
    sizes = rows.select(row, "source", mixing.word_count("text").alias("size"))
    copies = stored_result(lambda: mixing.document_copies(sizes).where("copies > 0").select(row, "copies"), "mix-copies")
    marks = []  # one for each copy that a document may have
    for n in range(1, mixing.MOST_COPIES + 1):
        marks.append(free_name(rows, f"__copy_{n}"))
        rows = mark_rows(rows, row, copies.where(F.col("copies") >= n).select(row), marks[-1])
    wanted = F.filter(F.array(*marks), lambda copy: copy)
    return rows.withColumn(marks[0], F.explode(wanted)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode every text, ready for packing into training sequences."""
    return sentencepiece_bpe.encode_documents(docs, default_model()).select("doc_id", "source", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token ids of the prepared corpus: doc_id, source and ids, one row per copy in the mix."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored_result(lambda: stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
