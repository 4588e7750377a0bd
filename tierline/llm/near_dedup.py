"""Near duplicates by word shingles: similarity sketches, bands, and exact confirmation.

1. Texts with the same shingle set are one text here; each set has a representative.
2. Each set gets a sketch by fast similarity sketching (Dahlgaard, Knudsen and Thorup,
   FOCS 2017). In each round every shingle is hashed to one bin of the sketch and a
   value that grows with the round; a bin keeps its least value. After as many rounds
   as there are bins, each bin takes one round over the whole set, so none stays empty,
   and the share of equal bins concentrates around the Jaccard similarity.
3. The sketch is cut into bands. Sets that share a band are candidates.
4. Candidates are confirmed on their full sets, and confirmed links form components.

Members of a band are never paired with each other outright. Each band has a pivot, the member that
shares the most bands with others, so that the bands of one group of copies mostly have the same
pivot near the group's centre. All members are compared with it, which settles most of a group.
Only members that then stand apart from their pivot's component are compared with the other
members, in blocks of bounded size: an index of the shingles in a block counts what a set has in
common with all sets of the block at once, and only links between components leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import mark_rows, read_table
from tierline.operators.graph import connected_components
from tierline.sources.workspace import stored, stored_result

BANDS, ROWS = 32, 5  # a pair at similarity 0.8 shares no band with a chance of 3 in a million
SHINGLE_WORDS = 5
PERCENT = 80
# Sketches of truly similar sets agree in fewer bins than this with a chance of about one in 10**9.
LEAST_AGREEMENT = 0.6
SLOTS = 8  # bits for each wanted text when texts are looked up
BLOCK_SHINGLES = 2_000_000  # of the sets compared in one task

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_words: dict[bytes, int] = {}  # word hashes known to this Python worker


def _word_hash(word: bytes) -> int:
    if len(_words) >= 300_000:
        _words.clear()
    value = _words[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return value


def shingles(text: str, size: int) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes.

    A-Z count as a-z; words end at ASCII white space. A text with fewer than ``size``
    words has its whole word sequence as its one shingle; without words it has none.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    known = _words.get
    hashes = np.array([known(w) or _word_hash(w) for w in words], np.uint64)
    size = min(size, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(grams)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """The similarity sketch of a non-empty set: one 64-bit value for each bin."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * bins):
        mixed = _mix(items + _mix(np.array([turn + 1], np.uint64)))
        # The round leads in the value, so an earlier round always wins a bin.
        value = (np.uint64(turn) << np.uint64(48)) | (mixed >> np.uint64(16))
        if turn < bins:
            np.minimum.at(out, ((mixed & np.uint64(0xFFFF)) * np.uint64(bins)) >> np.uint64(16), value)
        else:
            out[turn - bins] = min(out[turn - bins], value.min())
        if out.max() != np.iinfo(np.uint64).max:
            break
    return out


_MARKS = "struct<n_shingles long, name binary, sketch array<int>, bands array<long>>"


def _bands(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch, which also tells the band's number."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in bins.reshape(BANDS, ROWS).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _marked(texts: pa.Array, size: int) -> pa.Array:
    """For each text: the number of shingles, a 128-bit name of their set, its sketch and bands."""
    counts, names, sketches, bands = [], [], [], []
    for value in texts:
        items = shingles(value.as_py() or "", size)
        bins = _mix(sketch(items, BANDS * ROWS)) if len(items) else None
        counts.append(len(items))
        names.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
        sketches.append(None if bins is None else bins.astype(np.uint32).view(np.int32))
        bands.append(None if bins is None else _bands(bins))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(names, pa.binary()), pa.array(sketches, pa.list_(pa.int32())),
         pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "name", "sketch", "bands"])


def _similar(percent: int) -> Callable:
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            own, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(own, other, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(own) + len(other) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their shingle sets share ``percent`` of their union;
    component_id is the smallest id that links lead to, and that document is kept.
    Null and empty texts link with nothing, so each is its own component. A null id
    never names a component: a text found under null ids only has a null component and
    its rows are kept. An empty table gives no rows.
    """
    return stored_result(lambda: _grouped(docs, doc_id, text, shingle_words, percent), "near-groups")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                         F.xxhash64(F.col(text)).alias("text_hash"))
    marked = F.arrow_udf(lambda texts: _marked(texts, shingle_words), _MARKS)
    marks = stored(source.select("doc_id", "text_hash", marked("text").alias("m"))
                   .select("doc_id", "text_hash", "m.*"), "shingle-marks")
    sets = stored(marks.where("name IS NOT NULL").groupBy("name").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("doc_id"),
        F.first("sketch").alias("sketch"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
        .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    groups = stored_result(lambda: _components(source, sets, shingle_words, percent), "set-components")
    members = stored(sets.select("id", "name", "doc_id").join(groups, "id"), "set-groups")
    lowest = stored(members.groupBy("component").agg(F.min("doc_id").alias("component_id")), "group-names")
    # Stored, so that the join shuffles both sides and a hot set can be split.
    named = stored(members.join(lowest, "component").select("name", "component_id"), "named-sets")
    component = F.coalesce("component_id", "doc_id")
    return marks.select("doc_id", "n_shingles", "name").join(named, "name", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _components(source: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The component of each set (id, component)."""
    keys = sets.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    live = stored(keys.join(shared, "band"), "bands")
    ranked = live.join(live.groupBy("id").agg(F.sum("n").alias("known")), "id")
    pivots = stored(ranked.groupBy("band").agg(F.max(F.struct("known", "id")).alias("p")).select("band", F.col("p.id").alias("pivot")), "pivots")
    # Each pivot's group is the union of its bands, the pivot included.
    groups = stored(live.join(pivots, "band").select("pivot", "id").distinct(), "pivot-groups")

    # The only pass that moves texts: those of sets that share a band, one text for each set.
    wanted = stored(mark_rows(sets, "id", live.select("id"), "live").where("live").select("id", "sketch", "size", "first.*"), "band-sets")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    items = F.arrow_udf(lambda texts: pa.array([shingles(t.as_py() or "", words).tobytes() for t in texts], pa.binary()), "binary")
    members = stored(_likely(source, wanted).alias("d").join(wanted.alias("w"), same_row).select("id", "sketch", "size", "text")
                     .dropDuplicates(["id"]).select("id", "sketch", "size", items("text").alias("items")), "band-members")

    links = _confirmed(members, groups.where("id != pivot"), percent)
    first = stored(connected_components(sets.select("id"), links, "id"), "first-components")
    more = stored(_links_apart(members, groups.join(first, "id"), percent).distinct(), "more-links")
    joined = connected_components(first.select(F.col("component").alias("id")).distinct(), more, "id")
    return first.join(joined.select(F.col("id").alias("c"), F.col("component").alias("whole")), F.col("component") == F.col("c")).select(
        "id", F.col("whole").alias("component"))


def _likely(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``source`` that may be in ``wanted``: all that are, and about one in ``SLOTS`` of the others.

    Spark would otherwise shuffle every text to find the few that are wanted.
    """
    slot = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLOTS * max(1, wanted.count())))
    return mark_rows(source.withColumn("slot", slot), "slot", wanted.select(slot), "likely").where("likely").drop("slot", "likely")


def _confirmed(members: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Those pairs (id, pivot) whose sketches and then full shingle sets are similar enough."""
    equal = F.size(F.filter(F.zip_with("sketch", "other", lambda x, y: x == y), lambda same: same))
    sketches = members.select("id", "sketch")
    near = stored(candidates.join(sketches, "id").join(sketches.toDF("pivot", "other"), "pivot")
                  .where(equal >= LEAST_AGREEMENT * BANDS * ROWS).select("id", "pivot"), "candidates")
    sets = members.select("id", "items")
    return stored(near.join(sets, "id").join(sets.toDF("pivot", "pivot_items"), "pivot").where(_similar(percent)("items", "pivot_items"))
                  .select(F.col("id").alias("a"), F.col("pivot").alias("b")), "links")


def _links_apart(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components, from the members of (pivot, id, component) that stand apart from their pivot.

    Small groups share tasks; large ones are cut into blocks of about ``BLOCK_SHINGLES``, and every
    block of members apart meets every block of the group.
    """
    home = groups.where("id = pivot").select("pivot", F.col("component").alias("home"))
    sized = stored(groups.join(home, "pivot").join(members.select("id", "size"), "id").withColumn("apart", F.col("component") != F.col("home")), "group-members")
    open_groups = sized.groupBy("pivot").agg(F.sum("size").alias("all"), F.sum(F.when(F.col("apart"), F.col("size"))).alias("few")).where("few > 0")
    open_groups = stored(open_groups, "open-groups")
    slots = -(-(open_groups.agg(F.sum("all").alias("n")).first()["n"] or 1) // BLOCK_SHINGLES)
    large = F.col("all") > BLOCK_SHINGLES // 4
    blocks = lambda size: F.when(large, F.ceil(F.col(size) / BLOCK_SHINGLES)).otherwise(1).cast("int")
    rows = stored(sized.join(open_groups.select(
        "pivot", F.when(large, -1 - F.col("pivot")).otherwise(F.pmod(F.xxhash64("pivot"), F.lit(slots))).alias("slot"),
        blocks("few").alias("few_blocks"), blocks("all").alias("all_blocks")), "pivot"), "open-members")
    sets = members.select("id", "items")

    def dealt(part: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        part = part.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))).join(sets, "id")
        # Named anew, since Spark mixes up the columns of cogrouped tables that come from one table.
        return part.select(*[F.col(c).alias(c) for c in ("slot", "x", "y", "pivot", "component", "items")]).groupBy("slot", "x", "y")

    def linked(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _block_links(left, right, percent) if left.num_rows and right.num_rows else set()
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt(rows.where("apart"), "x", "few_blocks", "y", "all_blocks").cogroup(
        dealt(rows, "y", "all_blocks", "x", "few_blocks")).applyInArrow(linked, "a long, b long")


def _block_links(left: pa.Table, right: pa.Table, percent: int) -> set[tuple[int, int]]:
    """The components that similar sets of one pivot link, of which one is in ``left`` and one in ``right``."""
    found: set[tuple[int, int]] = set()
    pivots, others = left["pivot"].to_numpy(), right["pivot"].to_numpy()
    own, theirs = left["component"].to_numpy(), right["component"].to_numpy()
    by_pivot = np.argsort(others, kind="stable")
    sorted_pivots = others[by_pivot]
    for pivot in np.unique(pivots):
        places = by_pivot[np.searchsorted(sorted_pivots, pivot) : np.searchsorted(sorted_pivots, pivot, side="right")]
        if not len(places):
            continue
        sets = [np.frombuffer(right["items"][i].as_buffer(), np.uint64) for i in places.tolist()]
        sizes, components = np.array([len(s) for s in sets]), theirs[places]
        items = np.concatenate(sets)
        order = np.argsort(items, kind="stable")
        items, holders = items[order], np.repeat(np.arange(len(sets)), sizes)[order]
        for i in np.flatnonzero(pivots == pivot).tolist():
            mine = np.frombuffer(left["items"][i].as_buffer(), np.uint64)
            starts, ends = np.searchsorted(items, mine), np.searchsorted(items, mine, side="right")
            runs = ends - starts
            hits = np.repeat(starts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            both = np.bincount(holders[hits], minlength=len(sets))
            similar = (both > 0) & (100 * both >= percent * (len(mine) + sizes - both)) & (components != own[i])
            found.update((int(own[i]), c) for c in np.unique(components[similar]).tolist())
    return found


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=2)
