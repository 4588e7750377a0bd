"""Removes passages that earlier documents already hold, line by line.

All documents together are one long sequence of line ids. Suffixes of it that begin with
the same lines lie side by side in its suffix array, and their longest common prefix tells
how long a run repeats. Prefix doubling finds these intervals: knowing which positions agree
on 2**k lines, a join with the positions 2**k lines further on tells which agree on twice as
many. Only the intervals matter here and not the order between them, so each is named by its
first position instead of being sorted. Positions whose run occurs once drop out at once.

A run of lines counts as a repeated passage from ``min_words`` words on. Each maximal repeated
run is covered by its shortest parts of that many words, so those are what is looked up. The
first occurrence stays, in the order of document ids, and the lines of all later ones go.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import free_name, mark_rows, read_table, with_row_ids
from tierline.sources.workspace import stored, stored_result

MIN_WORDS = 50
_LINES = "array<struct<line binary, lengths array<int>>>"


def line_units(text: str) -> list[str]:
    """The lines of a text; lines without a word belong to the line before them."""
    units: list[str] = []
    wordless = True  # so far, the last unit has no word
    for line in text.split("\n"):
        if units and (wordless or not line.encode().split()):
            units[-1] += "\n" + line
        else:
            units.append(line)
        wordless = wordless and not line.encode().split() if len(units) == 1 else False
    return units


def _runs(text: str, min_words: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The digests of the lines, how many shortest passages of ``min_words`` words begin at each, and their lengths in lines."""
    units = [u.encode() for u in line_units(text)]
    total = np.concatenate([[0], np.cumsum([len(u.split()) for u in units])])
    here = np.arange(len(units))
    ends = np.searchsorted(total, total[:-1] + min_words)  # of the passages from each line on
    begins = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # of those back from each line
    forth, back = ends <= len(units), total[1:] >= min_words
    width = len(units) + 1
    found = np.unique(np.concatenate([(here * width + ends - here)[forth], (begins * width + here + 1 - begins)[back]]))
    return ([hashlib.blake2b(u.strip(), digest_size=16).digest() for u in units],
            np.bincount(found // width, minlength=len(units)), (found % width).astype(np.int32))


def _repeated(keyed: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """Positions whose keys occur more than once, with the first such position as ``name``, and the columns in ``more``."""
    # Stored, so that the join shuffles both sides and a very common line can be split.
    names = stored(keyed.groupBy(*keys).agg(F.min("pos").alias("least"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "line-names")
    return stored(keyed.join(names, keys).select("pos", F.col("least").alias("name"), *more), "line-ranks")


def repeated_lines(rows: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each row of (__row, doc_id, text) with lines to remove: ``__row`` and their numbers in ``gone``."""
    @F.arrow_udf(_LINES)
    def runs(texts: pa.Array) -> pa.Array:
        found = [_runs(t.as_py() or "", min_words) for t in texts]
        counts, lengths = (np.concatenate([np.zeros(1, np.int32), *[f[i] for f in found]]) for i in (1, 2))
        passages = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(lengths[1:], pa.int32()))
        lines = pa.StructArray.from_arrays([pa.array([d for f in found for d in f[0]], pa.binary()), passages], ["line", "lengths"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *[len(f[0]) for f in found]]), pa.int32()), lines)

    # The lines of a document are written by one task in a row, so their ids are consecutive.
    lines = stored(rows.select("__row", "doc_id", F.posexplode(runs("text")).alias("at", "l"))
                   .select("__row", "doc_id", "at", "l.*", F.monotonically_increasing_id().alias("pos")), "lines")
    # Passages that begin with a line of their own can't repeat, so only the others are looked up.
    first_ranks = _repeated(lines, ["line"], "__row", "doc_id", "at", "lengths")
    starts = first_ranks.select("__row", "doc_id", "at", "pos", F.explode("lengths").alias("length"))
    ranks = first_ranks.select("pos", "name")
    # Every line with a passage around it has a word, so no shortest passage has more lines than words.
    passages, size = None, 1
    while size <= min_words:
        wanted = starts.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        head, tail = ranks.withColumnRenamed("name", "head"), ranks.toDF("tail_pos", "tail")
        found = (wanted.join(head, "pos").withColumn("tail_pos", F.col("pos") + F.col("length") - size)
                 .join(tail, "tail_pos").drop("tail_pos"))
        passages = found if passages is None else passages.unionByName(found)
        if 2 * size <= min_words:
            # A run may reach into the next document here; no passage that is looked up does.
            next_ranks = ranks.select((F.col("pos") - size).alias("pos"), F.col("name").alias("next"))
            ranks = _repeated(ranks.join(next_ranks, "pos"), ["name", "next"])
        size *= 2
    passages = stored(passages, "passages")
    same = ["length", "head", "tail"]
    firsts = stored(passages.groupBy(*same).agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "first-passages")
    later = passages.join(firsts, same).where(F.struct("doc_id", "pos") != F.col("first"))
    # A passage may overlap its own first copy, whose lines stay.
    after = F.col("pos") - F.col("first.pos")
    skipped = F.when((after > 0) & (after < F.col("length")), F.col("length") - after).otherwise(0)
    return (later.select("__row", F.explode(F.sequence(F.col("at") + skipped, F.col("at") + F.col("length") - 1)).alias("at"))
            .groupBy("__row").agg(F.collect_set("at").alias("gone")))


def _has_lines_to_remove(rows: DataFrame, row: str, gone: DataFrame, name: str) -> DataFrame:
    """Tell in column ``name`` whether a row is in ``gone``, without moving its text."""
    return mark_rows(rows, row, gone.select("__row"), name)


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without passages of ``min_words`` words or more that occur earlier.

    All rows and columns stay; ``text`` is shortened and ``removed_lines`` is added. Of equal
    passages the one in the document with the smallest id stays, null ids first, so of equal
    documents the later ones end up empty. Shorter repeated lines stay, and so do null texts.
    Rows that repeat count as copies of each other. An empty table stays empty. A column of the
    table that is named ``removed_lines`` is replaced.
    """
    rows, row = with_row_ids(docs, "line-documents")
    texts = rows.select(F.col(row).alias("__row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gone = stored_result(lambda: repeated_lines(texts, min_words), "repeated-lines")
    numbers = free_name(rows, "__gone")

    @F.arrow_udf("string")
    def rest(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for t, n in zip(texts, numbers, strict=True):
            drop = set(n.as_py() or ())
            out.append(pa.scalar("\n".join(u for i, u in enumerate(line_units(t.as_py())) if i not in drop)) if drop else t)
        return pa.array(out, pa.string())

    # Else a caller's filter on the text would run it a second time, in further Python workers.
    rest = rest.asNondeterministic()
    columns = [c for c in docs.columns if c != "removed_lines"]
    cut = [rest(F.col(text), F.col(numbers)).alias(c) if c == text else F.col(f"`{c}`") for c in columns]
    touched = free_name(rows, "__touched")
    marked = _has_lines_to_remove(rows, row, gone, touched)
    # Only texts that lose lines are shuffled and sent to Python.
    whole = marked.where(~F.col(touched)).select(*[F.col(f"`{c}`") for c in columns], F.lit(0).cast("long").alias("removed_lines"))
    return whole.unionAll(marked.where(touched).join(gone.toDF(row, numbers), row).select(
        *cut, F.size(numbers).cast("long").alias("removed_lines")))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
