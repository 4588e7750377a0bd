"""A bounded sample of labelled documents for fitting classifiers, and the fold held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 10_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Columns text and label of at most ``documents`` labelled documents outside the held-out fold.

    The sample is picked by a hash of the id, so it spreads over the whole table and
    reruns agree. Null ids, labels and texts are left out. Where a document has
    several labels, the highest counts.
    """
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
              .where("doc_id IS NOT NULL AND label IS NOT NULL").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    # The sample's bound is also the bound of what is broadcast.
    return (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .select("text", "label"))
