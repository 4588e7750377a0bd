from __future__ import annotations

import time

from pyspark.sql import functions as F

from tierline.sources import storage, workspace
from tierline.sources.workspace import DROP_SHUFFLE_FILES, stored, stored_result


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that the session holds on disk."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).getName()).startswith("shuffle_")}


def test_stored_rows_leave_no_shuffle_files_behind(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLE_FILES)
    rows = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(DROP_SHUFFLE_FILES) == setting
    assert rows.count() == 100 and rows.agg(F.sum("count")).first()[0] == 10_000


def test_only_the_result_stays_of_nested_steps(spark, monkeypatch):
    folders: list[str] = []
    new_folder = workspace.new_run_folder
    monkeypatch.setattr(workspace, "new_run_folder", lambda *a: folders.append(new_folder(*a)) or folders[-1])
    given = stored(spark.range(10), "given")

    def doubled():
        step = stored(given.select((F.col("id") * 2).alias("id")), "step")
        return stored_result(lambda: stored(step, "inner-step").where("id > 4"), "inner-result").where("id < 12")

    result = stored_result(doubled, "result")
    assert sorted(r.id for r in result.collect()) == [6, 8, 10]
    left = [f.rsplit("/", 1)[1].rsplit("-", 1)[0] for f in folders if storage.path_exists(spark, f)]
    assert left == ["given", "result"]
    assert given.count() == 10


def test_stored_rows_take_less_disk_than_by_default(spark):
    rows = stored(spark.range(10), "packed")
    assert rows.count() == 10 and all(f.endswith(".zstd.parquet") for f in rows.inputFiles())
