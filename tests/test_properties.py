"""Properties of the cleansing and dedupe operators on generated customer rows."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierline.functions.text import digits_only, space_trim, strip_ws
from tierline.operators.dedupe import keep_latest
from tierline.plans.customers import build_gold, build_silver, stamp_bronze

RUN = "2024-07-03 12:00:00"
SCHEMA = ("CustomerId BIGINT, Title STRING, FirstName STRING, MiddleName STRING, LastName STRING, "
          "CompanyName STRING, Phone STRING, ModifiedDate TIMESTAMP_NTZ")

# Generated text mixes spaces, tabs, no-break spaces, digits, letters and punctuation.
text = st.one_of(st.none(), st.text(alphabet=" \t\u00a0aZ\u00e90-9(.)+x", max_size=8))
when = st.one_of(st.none(), st.sampled_from([datetime(2024, 1, 1), datetime(2024, 6, 1), datetime(2021, 3, 4)]))
row = st.tuples(st.one_of(st.none(), st.integers(1, 4)), text, text, text, text, text, text, when)
rows = st.lists(row, min_size=0, max_size=25)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_cleansing_is_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = df.select(space_trim("Title").alias("t"), digits_only("Phone").alias("p"), strip_ws("LastName").alias("s"))
    twice = once.select(space_trim("t").alias("t"), digits_only("p").alias("p"), strip_ws("s").alias("s"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_dedupe_survivors_are_input_rows_and_partition_free(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    one = keep_latest(df.repartition(1), ["CustomerId"], ["ModifiedDate"])
    many = keep_latest(df.repartition(5), ["CustomerId"], ["ModifiedDate"])
    a = sorted(map(tuple, one.collect()), key=repr)
    assert a == sorted(map(tuple, many.collect()), key=repr)
    inputs = set(map(tuple, df.collect()))
    assert all(r in inputs for r in a)
    assert len(a) == len({r[0] for r in data})
    again = keep_latest(one, ["CustomerId"], ["ModifiedDate"])
    assert sorted(map(tuple, again.collect()), key=repr) == a


@settings(max_examples=8, deadline=None)
@given(rows)
def test_layer_count_laws(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    bronze = stamp_bronze(df, RUN)
    silver = build_silver(bronze, RUN)
    gold = build_gold(silver)
    keys = len({r[0] for r in data})
    assert bronze.count() == len(data)
    assert silver.count() == keys and gold.count() == keys
    assert gold.where(F.col("Master_full_name").isNull()).count() == 0
