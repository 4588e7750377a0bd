"""Order-sensitive step jobs: the key sort and the bounded preview."""

from __future__ import annotations

from tierline.plans import customer_steps


def test_sort_by_key_ascending_nulls_first(spark, sf001):
    keys = [r.CustomerId for r in customer_steps.sorted_by_key(spark, sf001).collect()]
    assert keys[0] is None
    rest = keys[1:]
    assert None not in rest and rest == sorted(rest)
    assert len(keys) == len(set(keys))


def test_preview_is_first_rows_in_key_order(spark, sf001):
    rows = customer_steps.gold_preview(spark, sf001).orderBy("row").collect()
    assert [r.row for r in rows] == list(range(1, customer_steps.PREVIEW_ROWS + 1))
    keys = [r.CustomerId for r in rows]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])
