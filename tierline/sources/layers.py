"""Layers: full snapshots of a table at a storage location, and their catalog names.

Two ways to write a layer:

* ``write_layer`` replaces the rows at a location in one Spark write, like a
  plain ``df.write.save(path, mode="overwrite")``. It also serves partitioned
  layers, where a single-partition overwrite replaces only that partition.
* ``publish_layer`` writes a complete snapshot folder ``<location>/run=<id>.<attempt>``
  and only then points the registered table name at it. Readers of the name
  never see a half-written layer; a stopped run leaves the name on the last
  complete snapshot. Every call writes its rows, whatever earlier runs left.
  The file ``<location>/_current`` names the latest complete snapshot, so a
  read by location returns the current layer only, in any format.

Registration binds a qualified name to a location without copying data.
Parquet tables do not notice new files or a new schema by themselves, so the
registration refreshes, re-points or recreates the entry as needed. Only
external entries are ever dropped, and dropping an external entry keeps its
files.

Published layers keep their old snapshots until ``remove_replaced_snapshots``
is called. It removes only folders that this process wrote itself.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import storage

DEFAULT_FORMAT = "parquet"
CURRENT = "_current"  # file at a published layer's location that names its current snapshot folder
# Upper bound on rows per file in partitioned layers, so files stay a manageable size.
MAX_RECORDS_PER_FILE = 5_000_000

# The snapshot folders that this process began to write, by layer location, oldest first.
_written: dict[str, list[str]] = {}


@dataclass(frozen=True)
class LayerWriteResult:
    """Where a layer's rows were written."""

    location: str
    snapshot: str


def write_layer(df: DataFrame, location: str, fmt: str = DEFAULT_FORMAT, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None,
                replace_partitions_only: bool = False) -> None:
    """Write ``df`` to ``location``, replacing what is there by default.

    ``partition_by`` lays out one folder per value so that filters on those
    columns prune folders. With ``replace_partitions_only`` an overwrite
    replaces only the partitions present in ``df`` and leaves the others.
    A changed schema simply replaces the old one (Delta needs
    ``overwriteSchema``, which is set for it).
    """
    if partition_by:
        # Each task writes few partition folders, and adaptive execution splits a partition value that
        # holds much of the data. The rows are read once, without the sample that ranges would need.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE))
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    writer.save(location)


def read_layer(spark: SparkSession, location: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read the current rows of a layer location, published or written directly.

    A location whose first snapshot is unfinished has no current rows and raises an error.
    """
    place = location.rstrip("/")
    current = storage.read_text_file(spark, f"{place}/{CURRENT}")
    if current is None and storage.glob(spark, f"{place}/run=*.*"):
        raise FileNotFoundError(f"{location} holds no complete snapshot yet; its first load did not finish")
    return spark.read.format(fmt).load(f"{place}/{current}" if current else location)


def _safe(run_id: str) -> str:
    return re.sub(r"[^0-9A-Za-z_-]", "", run_id)


def snapshot_location(location: str, run_id: str, attempt: str | None = None) -> str:
    """The snapshot folder of one attempt of run ``run_id``, a fresh one by default: ``<location>/run=<id>.<attempt>``."""
    return f"{location.rstrip('/')}/run={_safe(run_id)}.{attempt or uuid.uuid4().hex[:12]}"


def complete_snapshot(spark: SparkSession, location: str, run_id: str) -> str | None:
    """The snapshot folder of run ``run_id`` that an attempt completed, if any."""
    markers = storage.glob(spark, f"{location.rstrip('/')}/run={_safe(run_id)}.*/_SUCCESS")
    return markers[0].rsplit("/", 1)[0] if markers else None


def layer_is_complete(spark: SparkSession, snapshot: str) -> bool:
    """True when a snapshot folder holds a committed write (its ``_SUCCESS`` marker)."""
    return storage.path_exists(spark, f"{snapshot}/_SUCCESS")


def publish_layer(spark: SparkSession, df: DataFrame, location: str, table_name: str | None,
                  run_id: str, fmt: str = DEFAULT_FORMAT,
                  partition_by: Sequence[str] | None = None, attempt: str | None = None) -> LayerWriteResult:
    """Write ``df`` as the snapshot of run ``run_id`` and point ``table_name`` at it.

    Each call writes a folder of its own, so files of a stopped attempt are
    never overwritten or mixed in, and a repeated run id never keeps old rows.
    Location and name move only after the snapshot is complete. Layers of one load
    can share an ``attempt``, which then names the folder in each of them.
    """
    snapshot = snapshot_location(location, run_id, attempt)
    _written.setdefault(location.rstrip("/"), []).append(snapshot)
    write_layer(df, snapshot, fmt=fmt, mode="errorifexists", partition_by=partition_by)
    storage.write_text_file(spark, f"{location.rstrip('/')}/{CURRENT}", snapshot.rsplit("/", 1)[1])
    if table_name:
        register_external_table(spark, table_name, snapshot, fmt=fmt)
    return LayerWriteResult(location=location, snapshot=snapshot)


def remove_replaced_snapshots(spark: SparkSession, location: str, complete: str, table_name: str | None = None) -> list[str]:
    """Remove the snapshots of a layer that ``complete``, a snapshot of this process, replaced.

    Snapshots this process wrote before it go, whole or half-written; later ones stay, as their
    loads may still run, and so does the one that ``table_name`` shows. Folders of other
    processes are left alone. Returns what was removed.
    """
    written = _written.get(location.rstrip("/"), [])
    if complete not in written or not layer_is_complete(spark, complete):
        return []
    info = _table_info(spark, table_name) if table_name else None
    shown = (info or {}).get("Location", "").rstrip("/")
    removed = []
    for snapshot in written[: written.index(complete)]:
        if storage.qualified(spark, snapshot).rstrip("/") != shown:
            storage.remove_folder(spark, snapshot)
            written.remove(snapshot)
            removed.append(snapshot)
    return removed


def _split_name(name: str) -> list[str]:
    return [p.strip("`") for p in name.split(".")]


def _quote_name(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in _split_name(name))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_info(spark: SparkSession, name: str) -> dict[str, str] | None:
    if not spark.catalog.tableExists(".".join(_split_name(name))):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_name(name)}").collect()
    info: dict[str, str] = {}
    for r in rows:
        if r.col_name in ("Location", "Type", "Provider"):
            info[r.col_name] = r.data_type
    return info


def register_external_table(spark: SparkSession, name: str, location: str,
                            fmt: str = DEFAULT_FORMAT) -> None:
    """Bind ``name`` to the files at ``location`` (an unmanaged table).

    Missing namespaces are created. Registering the same name and location
    again changes nothing visible; the entry is refreshed so that it sees the
    current files. A name moved to files with the same columns is re-pointed in
    one catalog update. If the columns changed, or the table is partitioned
    (the catalog keeps a location per partition), the external entry is
    recreated over ``location`` and its partitions are recovered.
    """
    parts = _split_name(name)
    if len(parts) >= 2:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_name('.'.join(parts[:-1]))}")
    qname = _quote_name(name)
    target = storage.qualified(spark, location)
    info = _table_info(spark, name)
    create = f"CREATE TABLE IF NOT EXISTS {qname} USING {fmt} LOCATION {_sql_string(target)}"
    if info is None:
        spark.sql(create)
        _recover_partitions(spark, name)
        return
    if info.get("Type", "").upper() != "EXTERNAL":
        raise ValueError(f"table {name} exists and is not external; refusing to re-point it")
    if any(c.isPartition for c in spark.catalog.listColumns(".".join(parts))):
        # The catalog keeps one location per partition; re-pointing the table would leave
        # partitions of the old files behind, so the entry is rebuilt from the new files.
        spark.sql(f"DROP TABLE {qname}")
        spark.sql(create)
        _recover_partitions(spark, name)
        return
    current = info.get("Location", "")
    same_place = current.rstrip("/") == target.rstrip("/")
    if same_place:
        spark.sql(f"REFRESH TABLE {qname}")
    stored = spark.table(".".join(parts)).schema
    on_disk = spark.read.format(fmt).load(target).schema
    if [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in on_disk]:
        if not same_place:
            # Same columns at a new place: one catalog update, so readers switch at once.
            spark.sql(f"ALTER TABLE {qname} SET LOCATION {_sql_string(target)}")
        _recover_partitions(spark, name)
        spark.sql(f"REFRESH TABLE {qname}")
        return
    spark.sql(f"DROP TABLE {qname}")
    spark.sql(create)
    _recover_partitions(spark, name)


def _recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders of a partitioned table so that queries see them."""
    cols = spark.catalog.listColumns(".".join(_split_name(name)))
    if any(c.isPartition for c in cols):
        spark.sql(f"ALTER TABLE {_quote_name(name)} RECOVER PARTITIONS")


def read_table_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table by its qualified name."""
    return spark.table(".".join(_split_name(name)))


def publish_bucketed_layer(spark: SparkSession, df: DataFrame, location: str, table_name: str, run_id: str,
                           buckets: int, by: Sequence[str], fmt: str = DEFAULT_FORMAT) -> LayerWriteResult:
    """Publish a layer hash-bucketed (and sorted) on ``by`` so joins and aggregations on ``by``
    between layers bucketed the same way need no shuffle.

    The snapshot is written as an external table of its own,
    ``<table_name>__run_<id>_<attempt>``, which carries the bucket layout in the catalog;
    ``table_name`` is then an atomically replaced view over it.
    """
    parts = _split_name(table_name)
    if len(parts) >= 2:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_name('.'.join(parts[:-1]))}")
    snapshot = snapshot_location(location, run_id)
    attempt = snapshot.rsplit(".", 1)[1]
    snapshot_table = ".".join(parts[:-1] + [f"{parts[-1]}__run_{_safe(run_id)}_{attempt}"])
    (df.write.format(fmt).mode("errorifexists").bucketBy(buckets, *by).sortBy(*by)
     .option("path", snapshot).saveAsTable(snapshot_table))
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_name(table_name)} AS SELECT * FROM {_quote_name(snapshot_table)}")
    return LayerWriteResult(location=location, snapshot=snapshot)
