"""Delivery loads: split, repeated and stopped runs must all give the log of one clean run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierline.plans import deliveries as D
from tierline.sources import storage


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/customer_cdc_deliveries.parquet"), spark.read.parquet(f"{sf0001}/customer_cdc.parquet")


def _log(spark, location):
    return sorted(map(str, D.read_deliveries(spark, location).collect()))


@pytest.fixture(scope="module")
def clean(spark, tables, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("clean"))
    D.load_deliveries(spark, location, *tables)
    return _log(spark, location)


def test_split_and_repeated_loads(spark, tables, clean, scratch):
    sent, feed = tables
    half = sent.agg(F.percentile_approx("DeliveryId", 0.5)).first()[0]
    D.load_deliveries(spark, scratch, sent.where(F.col("DeliveryId") <= half), feed)
    new, _ = D.load_deliveries(spark, scratch, sent, feed)
    assert new == sent.where(F.col("DeliveryId") > half).select("DeliveryId").distinct().count()
    assert _log(spark, scratch) == clean
    assert D.load_deliveries(spark, scratch, sent.unionByName(sent), feed) == (0, 0)
    assert _log(spark, scratch) == clean


def test_a_load_that_stopped_before_its_end_is_repeated_in_full(spark, tables, clean, scratch, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(storage, "write_text_file", stop)
        D.load_deliveries(spark, scratch, *tables)
    assert D.read_deliveries(spark, scratch) is None
    D.load_deliveries(spark, scratch, *tables)
    assert _log(spark, scratch) == clean


def test_changes_that_the_feed_lacks_are_reported(spark, tables, scratch):
    sent, feed = tables
    gone = feed.agg(F.max("ChangeSeq")).first()[0]
    more = sent.unionByName(spark.createDataFrame([(10**9, gone + 5, None)], sent.schema))
    D.load_deliveries(spark, scratch, more, feed)
    missing = {r["ChangeSeq"] for r in D.read_deliveries(spark, scratch, "missing").collect()}
    assert gone + 5 in missing
    assert D.read_deliveries(spark, scratch, "deliveries").where(f"DeliveryId = {10**9}").first()["changes"] == 0
