"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

The score of two rows is the inner product of their vectors. Anchors are searched against all
rows in blocks of bounded size, each pair of blocks in a task of its own. Within a block the
search prunes by length and by coordinates, after Teflioudi, Gemulla and Mykytiuk ("LEMP: Fast
Retrieval of Large Entries in a Matrix Product", SIGMOD 2015):

* the rows form buckets of similar length, longest first. An anchor needs a score of t, so in a
  bucket with greatest length m it needs a cosine of t / (its length * m); where that is over 1,
  this bucket and all later ones are done;
* two unit vectors with that cosine differ by a bounded angle in every single coordinate. So for
  the anchor's largest coordinates only a range of values is feasible, found in a sorted list,
  and the sets of rows in those ranges are intersected;
* the rows that are left are scored exactly, and the needed score rises with what is found.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.sources.workspace import stored

POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90  # of the positive's score
BLOCK_ROWS, BLOCK_ANCHORS = 10_000, 5_000
BUCKET_ROWS = 1_000
FOCUS = 6  # coordinates of an anchor that are looked up
WIDE = 0.3  # cosine up to which ranges hold most rows, so that a bucket is scored whole
_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class Block:
    """Rows of bounded number, in buckets of similar length with a sorted list for each coordinate."""

    def __init__(self, rows: pa.Table, width: int):
        vectors = _matrix(rows["vector"], width)
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors, self.lengths = vectors[order], lengths[order]
        self.buckets = []
        for first in range(0, len(order), BUCKET_ROWS):
            part = slice(first, first + BUCKET_ROWS)
            unit = self.vectors[part] / np.maximum(self.lengths[part], 1e-300)[:, None]
            places = np.argsort(unit, axis=0)
            self.buckets.append((first, self.lengths[first], places, np.take_along_axis(unit, places, 0)))

    def search(self, anchor: np.ndarray, needed: Callable[[], float], take: Callable[[np.ndarray, np.ndarray], None]) -> None:
        """Hand all rows that may score ``needed()`` or more to ``take``, as places and exact scores."""
        length = float(np.sqrt(anchor @ anchor))
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for first, longest, places, values in self.buckets:
            least, reach = needed(), length * longest
            if least > 0 and least > reach * (1 + 1e-9):
                return
            found = np.arange(first, first + len(places))
            if least > WIDE * reach:
                # The angle of a coordinate may differ by the angle of the needed cosine.
                turn, own = np.arccos(min(1.0, least / reach)) + 1e-6, np.arccos(np.clip(unit[focus], -1, 1))
                hits = np.zeros(len(places), np.int8)
                for f, high, low in zip(focus, np.cos(np.maximum(own - turn, 0)), np.cos(np.minimum(own + turn, np.pi)), strict=True):
                    a, b = np.searchsorted(values[:, f], [low - 1e-9, high + 1e-9])
                    hits[places[a:b, f]] += 1
                found = first + np.flatnonzero(hits == len(focus))
            if len(found):
                take(found, self.vectors[found] @ anchor)


class Best:
    """The highest scores so far, ties by smaller id."""

    def __init__(self, most: int, least: float, highest: float = np.inf):
        self.most, self.least, self.highest = most, least, highest
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.least) & (scores <= self.highest)
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.most:
            self.least = max(self.least, self.scores[-1])


def _positives(block: Block, anchor: dict, vector: np.ndarray) -> list[tuple]:
    best = Best(POSITIVES, -np.inf)

    def take(found: np.ndarray, scores: np.ndarray) -> None:
        own = (block.labels[found] == anchor["label"]) & (block.ids[found] != anchor["id"])
        best.add(block.ids[found][own], scores[own])

    block.search(vector, lambda: best.least, take)
    return [(anchor["id"], None, None, int(i), int(s)) for i, s in zip(best.ids, best.scores, strict=True)]


def _negatives(block: Block, anchor: dict, vector: np.ndarray) -> list[tuple]:
    # Scores are whole numbers, so the bounds may be rounded inwards.
    wanted = [(p, Best(NEGATIVES, -(-LEAST_PERCENT * p["score"] // 100), MOST_PERCENT * p["score"] // 100)) for p in anchor["positives"]]

    def take(found: np.ndarray, scores: np.ndarray) -> None:
        other = block.labels[found] != anchor["label"]
        for _, best in wanted:
            best.add(block.ids[found][other], scores[other])

    block.search(vector, lambda: min(best.least for _, best in wanted), take)
    return [(anchor["id"], p["id"], p["score"], int(i), int(s)) for p, best in wanted for i, s in zip(best.ids, best.scores, strict=True)]


def _searched(rows: DataFrame, anchors: DataFrame, blocks: int, find: Callable) -> DataFrame:
    """Apply ``find`` to every anchor and every block of rows."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            width = max(pc.max(pc.list_value_length(side["vector"])).as_py() for side in (left, right))
            block, vectors = Block(left, width), _matrix(right["vector"], width)
            for anchor, vector in zip(right.drop(["vector"]).to_pylist(), vectors, strict=True):
                out += find(block, anchor, vector)
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
        return pa.table({n: pa.array([row[i] for row in out], pa.int64()) for i, n in enumerate(names)})

    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    everywhere = lambda df, n, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    left = everywhere(rows, parts, "part").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    # Named anew, since Spark mixes up the columns of cogrouped tables that come from one table.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    right = everywhere(anchors, blocks, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, _FOUND)


def whole_vectors(rows: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (id, label, vector) with each component rounded down to a multiple of 1 / ``scale``, given as whole numbers.

    Rows without an id, label or vector, or with a component that is null or not finite, are
    left out. Of rows that share an id, the least by label and vector stays.
    """
    value = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    usable = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
            .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(value, lambda x: F.floor(x).cast("double")).alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))


def mine_hard_negatives(rows: DataFrame, anchors: str, vec_id: str = "vec_id", label: str = "label",
                        vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best ``POSITIVES`` rows of the same label, its hardest negatives.

    ``anchors`` is a condition on the column ``id``. A negative has another label and scores between
    ``LEAST_PERCENT`` and ``MOST_PERCENT`` of the positive's score; the ``NEGATIVES`` highest are
    returned, ties by smaller id. See ``whole_vectors`` for the rows that take part. Scores are exact
    up to 2**53, and shorter vectors count as filled up with zeros. Without anchors, positives or negatives there are no rows.
    """
    whole = stored(whole_vectors(rows, vec_id, label, vector), "whole-vectors")
    blocks = max(1, -(-whole.count() // BLOCK_ROWS))
    chosen = whole.where(anchors)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id"))
    positives = stored(_searched(whole, chosen, blocks, _positives).withColumn("rank", rank).where(F.col("rank") <= POSITIVES)
                       .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives")), "positives")
    paired = chosen.join(positives, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return (_searched(whole, paired, blocks, _negatives).withColumn("rank", rank).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
