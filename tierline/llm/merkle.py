"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

Rows are the leaves of one tree for each group, such as a language, and the groups' subroots
are the leaves of a last tree. Every ``FANOUT`` neighbouring nodes become the digest of their
digests, until one is left.

The digests travel as in time-forward processing. A node's label is its tree and its place in
a level; every child sends its digest to the label of its parent, and Spark's shuffle is the
external queue that brings a parent its messages together. A level is written before the next
one starts, so a lost executor repeats no finished level. The reversed sweep starts at
the root: each node hands the siblings met so far down to its children, until every run of
leaves has the rest of its proof.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.row_numbers import numbered
from tierline.sources.workspace import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before string, after string>>"


@dataclass
class Manifest:
    """``leaves`` has a row for each row of the dataset, ``runs`` the proofs of neighbouring leaves, ``root`` one row."""

    leaves: DataFrame  # key, tree, subroot, at, leaf
    runs: DataFrame  # tree, run, digests, path
    root: DataFrame  # root
    fields: tuple[str, ...]


def row_digest(fields: tuple[str, ...]) -> Column:
    """SHA-256 over the fields of a row: their UTF-8 length, a colon and the value, or a dash for null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, fields)), 256)


def _siblings(digests: Column, place: Column) -> Column:
    """The other digests of a run, before and after the one at this place."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
                    F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "").alias("after"))


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Grow trees over nodes (tree, n, at, digest), n being the tree's leaves: their levels of runs, and their roots."""
    levels, roots, width = [], None, 1
    most = nodes.agg(F.max("n").alias("n")).first()["n"] or 0
    while True:
        done = nodes.where(F.col("n") <= width).select("tree", "n", "digest")
        roots = done if roots is None else roots.unionByName(done)
        if width >= most:
            return levels, roots
        run = F.floor(F.col("at") / FANOUT).alias("run")
        children = F.sort_array(F.collect_list(F.struct("at", "digest")))
        levels.append(stored(nodes.where(F.col("n") > width).groupBy("tree", run).agg(F.first("n").alias("n"), children.alias("c"))
                             .select("tree", "n", "run", F.col("c.digest").alias("digests")), "merkle-level"))
        nodes = levels[-1].select("tree", "n", F.col("run").alias("at"), F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        width *= FANOUT


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The runs of the lowest level (tree, run, digests, path), given each tree's way (tree, n, path) from its root on.

    A tree of one leaf has a run without digests.
    """
    found = tops.where("n = 1").select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("array<string>").alias("digests"), "path")
    below = None
    for height in range(len(levels), 0, -1):
        # Nodes that the runs of this level lead to: roots of trees of this height, and children of the level above.
        above = tops.where((F.col("n") <= FANOUT**height) & (F.col("n") > FANOUT ** (height - 1))).select(
            "tree", F.lit(0).cast("long").alias("run"), "path")
        if below is not None:
            above = above.unionByName(below)
        runs = levels[height - 1].select("tree", "run", "digests").join(above, ["tree", "run"])
        if height == 1:
            return found.unionByName(runs)
        below = stored(runs, "merkle-proofs").select(
            "tree", "run", "digests", "path", F.explode(F.sequence(F.lit(0), F.size("digests") - 1)).alias("i")).select(
            "tree", (F.col("run") * FANOUT + F.col("i")).alias("run"),
            F.concat(F.array(_siblings(F.col("digests"), F.col("i"))), "path").cast(_PATH).alias("path"))
    return found


def _whole_path(place: Column) -> Column:
    return F.when(F.col("digests").isNull(), F.col("path")).otherwise(
        F.concat(F.array(_siblings(F.col("digests"), place)), "path").cast(_PATH))


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", key: str = "doc_id") -> Manifest:
    """The manifest of a table, over the named fields of every row.

    Rows are grouped by ``group``, null first and then bytewise, and ascend by ``key``; rows that
    share a key are ordered by a hash of their digest. An empty table has no root.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest(fields).alias("leaf"))
    placed = numbered(rows, ["group", "key"], "number")
    groups = stored(placed.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("n")), "merkle-groups")
    sized = groups.withColumnRenamed("group", "g")
    nodes = stored(placed.join(sized, F.col("group").eqNullSafe(F.col("g"))).select(
        "key", "tree", "n", (F.col("number") - F.col("tree")).alias("at"), F.col("leaf").alias("digest")), "merkle-leaves")
    levels, subroots = _grown(nodes.drop("key"))
    subroots = stored(subroots, "merkle-subroots")

    count = F.lit(subroots.count())
    tops = stored(numbered(subroots, ["tree"], "at").select(
        F.lit(0).cast("long").alias("tree"), count.alias("n"), "at", "digest", F.col("tree").alias("group_tree"), F.col("n").alias("size")), "merkle-tops")
    top_levels, root = _grown(tops.select("tree", "n", "at", "digest"))
    root = stored(root.select(F.col("digest").alias("root")), "merkle-root")
    start = tops.where("at = 0").select("tree", "n", F.array().cast(_PATH).alias("path"))
    top_runs = stored(_proved(top_levels, start), "merkle-top-runs")
    ways = tops.withColumn("run", F.floor(F.col("at") / FANOUT)).join(top_runs, ["tree", "run"]).select(
        F.col("group_tree").alias("tree"), F.col("size").alias("n"), _whole_path((F.col("at") % FANOUT).cast("int")).alias("path"))
    runs = stored(_proved(levels, stored(ways, "merkle-ways")), "merkle-runs")

    leaves = nodes.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "key", "tree", "subroot", "at", F.col("digest").alias("leaf"))
    return Manifest(leaves, runs, root, fields)


def verify(received: DataFrame, manifest: Manifest, key: str = "doc_id") -> DataFrame:
    """Check received rows against a manifest: one row for each row that the manifest knows.

    Columns: the key, leaf, subroot, root, proof_sha256 (the digest of the row's proof), folded_root
    (what the received row and the proof lead to) and verified. A row that is missing has a null
    folded_root and isn't verified. Of several received rows with one key, a right one counts if
    there is one. Received rows whose key the manifest lacks are not listed.
    """
    digests = stored(received.select(F.col(key).alias("k"), row_digest(manifest.fields).alias("got")), "received-digests")
    exact = digests.distinct().select(F.col("k").alias("exact_k"), F.col("got").alias("exact"))
    any_row = digests.groupBy("k").agg(F.min("got").alias("other"))
    # Stored, so that the later joins shuffle both sides and a hot key can be split.
    known = stored(manifest.leaves.join(exact, F.col("key").eqNullSafe(F.col("exact_k")) & (F.col("leaf") == F.col("exact")), "left"), "known-leaves")
    checked = known.join(any_row, F.col("key").eqNullSafe(F.col("k")), "left").select(
        "key", "tree", "subroot", "at", "leaf", F.coalesce("exact", "other").alias("got"), F.floor(F.col("at") / FANOUT).alias("run"))
    proved = checked.join(manifest.runs, ["tree", "run"]).withColumn("path", _whole_path((F.col("at") % FANOUT).cast("int")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("path", F.col("got"), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
    return proved.crossJoin(F.broadcast(manifest.root)).select(  # the root is one row
        F.col("key").alias(key), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"), F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"))
