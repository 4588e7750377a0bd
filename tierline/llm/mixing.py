"""Mixing a corpus so that every source brings its share of the words.

Each source gets a target in words. Of all document rates that meet the
targets, the operator takes those closest to "every document once" in relative
entropy. The convex dual of that problem has one multiplier per source, and a
document's rate is the exponential of multiplier times length, held to
``MOST_COPIES``. Newton steps over sums grouped by source find the multipliers.
The rates are then rounded to whole copies so that a source's rounding errors
cancel from its longest documents to its shortest.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.row_numbers import numbered
from tierline.llm.tables import read_table
from tierline.sources.workspace import stored

MOST_COPIES = 3  # of one document; also the most a source's target may exceed its size
WORD = r"[^\x20\x09-\x0D]+"
STEPS_PER_PASS = 3  # Newton steps between two looks at the largest error
SIZES_PER_TASK = 20_000  # different document sizes that one task rounds
TOLERANCE = 1e-9  # of a source's words against its target


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` in words to the table (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the
    corpus' total size by weight. No target exceeds ``most`` times its source's size;
    what is cut off is shared again by weight among the others.
    """
    weighed = stored(numbered(sizes, [F.col("source").asc_nulls_last()])
                     .select("source", "source_size", (F.col("row_number") % 3 + 1).alias("weight")), "source-weights")
    limit = most * F.col("source_size")
    level = 0.0  # words for each unit of weight; it only rises, so a source at its limit stays there
    while True:
        full = F.col("weight") * level >= limit
        left = weighed.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, limit)).alias("fixed"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not left["weight"]:
            break
        raised = (left["total"] - (left["fixed"] or 0)) / left["weight"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighed.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double"))).drop("weight")


def _of_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per source; null is a source of its own."""
    renamed = sources.withColumnRenamed("source", "__source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def document_rate(multiplier: Column, most: int = MOST_COPIES) -> Column:
    """The rate of a document of ``size`` words."""
    return F.exp(F.least(multiplier * F.col("size"), F.lit(math.log(most))))


def balanced_multipliers(classes: DataFrame, sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add to each source the ``multiplier`` at which its documents' rates meet its target.

    ``classes`` counts the documents ``n`` of each source and size. The words that a source
    yields grow with its multiplier, so every step also narrows the range that holds the
    solution; a Newton step that leaves the range is replaced by the range's middle.
    A source without words gets 0, and one whose target is at its limit gets the full rate.
    """
    top = math.log(most)
    share = F.try_divide("target", "source_size")
    full = share >= most * (1 - TOLERANCE)
    state = ["source", "source_size", "target", "low", "high", "multiplier"]
    # Sizes are at least 1, so that these multipliers give too few and too many words.
    solved = sources.select(
        "source", "source_size", "target", F.coalesce(F.least(F.ln(share), F.lit(0.0)), F.lit(0.0)).alias("low"),
        F.lit(top).alias("high"), F.when(full, top).otherwise(0.0).alias("multiplier"))
    m, low, high = F.col("multiplier"), F.col("low"), F.col("high")
    rate = document_rate(m, most)
    words = F.col("n") * F.col("size") * rate
    # The middle by order of magnitude where both ends have one sign, as documents differ widely in length.
    middle = F.when(low > 0, F.sqrt(low * high)).when(high < 0, -F.sqrt(low * high)).otherwise((low + high) / 2)
    while True:
        for _ in range(STEPS_PER_PASS):
            sums = _of_source(classes.select("source", "size", "n"), solved).groupBy(*state).agg(
                F.sum(words).alias("words"),
                F.sum(F.when(m * F.col("size") < top, words * F.col("size")).otherwise(0.0)).alias("slope"))
            off = F.coalesce(F.try_divide("words", "target") - 1, F.lit(0.0))
            newton = m - F.try_divide(F.ln(F.try_divide("words", "target")) * F.col("words"), F.col("slope"))
            solved = (sums.withColumn("off", F.abs(off))
                      .withColumn("low", F.when(off < 0, m).otherwise(low)).withColumn("high", F.when(off > 0, m).otherwise(high))
                      .withColumn("multiplier", F.when(F.col("off") < TOLERANCE, m)
                                  .when((newton > low) & (newton < high), newton).otherwise(middle)))
        solved = stored(solved.select(*state, "off"), "source-multipliers")
        worst = solved.agg(F.max("off").alias("off")).first()["off"]
        if worst is None or worst < TOLERANCE:
            return solved.select("source", "source_size", "target", "multiplier")


def _whole_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Copies for each document size, longest first; each size makes up for the error so far and for ``owed`` words."""
    classes = classes.sort_values("size", ascending=False)
    owed, copies = float(classes["owed"].iloc[0]), []
    for size, n, rate in zip(classes["size"], classes["n"], classes["rate"], strict=True):
        low = int(rate + 1e-6)
        high = low + (rate - low > 1e-6)
        owed += rate * n * size
        taken = min(max(round(owed / size), n * low), n * high) if size else n * low
        owed -= taken * size
        copies.append(taken)
    return classes.assign(copies=copies)[["source", "size", "first", "n", "rate", "copies"]]


def rounded_copies(classes: DataFrame) -> DataFrame:
    """Add the whole number of ``copies`` for all documents of each source and size, from their ``rate``.

    Tasks round ranges of sizes side by side. The range of a source's shortest documents
    comes last and also makes up for what the other ranges are off.
    """
    ordered = numbered(classes, ["source", "size"])
    starts = ordered.groupBy("source").agg(F.min("row_number").alias("start"))
    part = F.floor((F.col("row_number") - F.col("start")) / SIZES_PER_TASK).alias("part")
    ranged = stored(_of_source(ordered, starts).select(*classes.columns, part), "mix-ranges")
    schema = "source string, size long, first long, n long, rate double, copies long"
    longer = stored(ranged.where("part > 0").withColumn("owed", F.lit(0.0))
                    .groupBy("source", "part").applyInPandas(_whole_copies, schema), "mix-longer")
    left = longer.groupBy("source").agg(F.sum(F.col("size") * (F.col("n") * F.col("rate") - F.col("copies"))).alias("left"))
    last = _of_source(ranged.where("part = 0"), left, "left").withColumn("owed", F.coalesce("left", F.lit(0.0)))
    return longer.unionByName(last.groupBy("source", "part").applyInPandas(_whole_copies, schema))


def document_copies(rows: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """Add ``copies`` to every row, with its source's ``source_size`` and ``target``.

    Null sources form one source and a null size counts as 0. A row gets the rate of its
    source and size rounded down or up; which rows are rounded up follows from a hash of
    the row, so reruns agree. Rows that repeat are rounded one by one. A source
    without words keeps its rows once. An empty table stays empty. Columns of the table that
    have one of the new names are replaced.
    """
    named = [F.col(c).alias(f"in_{i}") for i, c in enumerate(rows.columns)]
    # Stored, as numbering reads the rows twice and sizes may be costly to compute.
    keyed = stored(rows.select(*named, F.col(source).alias("source"),
                               F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    # Numbers in (source, size) order give each row its place among the rows of its size.
    placed = stored(numbered(keyed, ["source", "size"], "__number"), "mix-rows")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    classes = stored(placed.groupBy("source", "size").agg(F.min("__number").alias("first"), F.count(F.lit(1)).alias("n")),
                     "mix-classes")
    sources = balanced_multipliers(classes, source_targets(sizes))
    rated = _of_source(classes, sources).select("source", "size", "first", "n", document_rate(F.col("multiplier")).alias("rate"))
    # Stored, so that the join below shuffles both sides and a hot class can be split.
    rounded = stored(_of_source(rounded_copies(rated), sources).select(
        F.col("source").alias("s"), F.col("size").alias("z"), "first", "n", "copies", "source_size", "target"), "mix-copies")
    more = F.col("__number") - F.col("first") < F.col("copies") % F.col("n")
    return placed.join(rounded, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).select(
        *[F.col(f"in_{i}").alias(c) for i, c in enumerate(rows.columns) if c not in ("copies", "source_size", "target")],
        (F.floor(F.col("copies") / F.col("n")) + more.cast("long")).alias("copies"), "source_size", "target")


def word_count(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return document_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
