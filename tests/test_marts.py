"""The sales mart and the customer profile, against SQL over the results of the jobs they build on."""

from __future__ import annotations

import os

import pytest
from tierline.plans import marts
from tierline.sources.extract import read_source
from tierline.sources.layers import read_table_by_name

SALES_SQL = """
SELECT strftime(f.OrderDate, '%Y-%m') AS month, a.CountryRegion AS country, lower(f.category) AS category,
  count(DISTINCT f.SalesOrderId) AS orders, count(DISTINCT g.CustomerId) AS customers,
  sum(f.OrderQty) AS units, coalesce(sum(f.line_amount), 0) AS revenue
FROM order_sales_fact f
JOIN (SELECT SalesOrderId, arg_max(struct_pack(v := ShipToAddressId), RevisionNumber).v AS address
      FROM order_headers GROUP BY 1) h USING (SalesOrderId)
LEFT JOIN address_standardize a ON a.AddressId = h.address
LEFT JOIN customer_gold_build g ON g.CustomerId = f.CustomerId
GROUP BY ALL"""

PROFILE_SQL = """
WITH spent AS (
  SELECT f.CustomerId, lower(f.category) AS category, sum(coalesce(f.line_amount, 0)) AS amount
  FROM order_sales_fact f
  JOIN (SELECT SalesOrderId, arg_max(Status, RevisionNumber) AS status FROM order_headers GROUP BY 1) h USING (SalesOrderId)
  WHERE h.status NOT IN (4, 6) AND f.category IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM spent QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY amount DESC, category) = 1),
balances AS (SELECT CustomerId, arg_max(closing, month) AS balance FROM customer_account_statement GROUP BY 1)
SELECT g.CustomerId, g.Master_full_name, CASE WHEN e.email_valid THEN e.email END AS email, a.CountryRegion AS country,
  coalesce(v.orders, 0) AS orders, v.last_order, coalesce(v.revenue, 0) AS revenue, b.category AS top_category,
  coalesce(s.balance, 0) AS balance
FROM customer_gold_build g
LEFT JOIN customer_contact_standardize e USING (CustomerId)
LEFT JOIN current_address_per_customer c USING (CustomerId)
LEFT JOIN address_standardize a ON a.AddressId = c.AddressId
LEFT JOIN customer_lifetime_value v ON v.CustomerId = g.CustomerId
LEFT JOIN best b ON b.CustomerId = g.CustomerId
LEFT JOIN balances s ON s.CustomerId = g.CustomerId
WHERE g.CustomerId IS NOT NULL"""

JOBS = {"sales": (marts.sales_mart_load, SALES_SQL), "profile": (marts.customer_360_profile, PROFILE_SQL)}


def test_reloading_the_mart_changes_nothing_and_lost_lines_keep_the_names(spark, sf0001, scratch, monkeypatch):
    headers, lines = (read_source(spark, sf0001, t) for t in ("order_headers", "order_lines"))
    load = lambda run: marts.load_sales_mart(spark, {}, headers, lines, scratch, run, "mart_test")
    rows = lambda: sorted(map(str, read_table_by_name(spark, "mart_test.order_lines").collect()))
    load("first")
    first = rows()
    load("second")
    assert rows() == first and first
    monkeypatch.setattr(marts, "distinct_lines", lambda lines: lines.where("false"))
    with pytest.raises(ValueError, match="holds 0 rows"):
        load("third")
    assert rows() == first


def test_a_source_without_lines_gives_an_empty_fact(spark, sf0001, scratch):
    headers, lines = (read_source(spark, sf0001, t) for t in ("order_headers", "order_lines"))
    marts.load_sales_mart(spark, {}, headers, lines.where("false"), scratch, "empty", "mart_empty")
    fact = read_table_by_name(spark, "mart_empty.order_lines")
    assert fact.count() == 0 and "line_amount" in fact.columns


def test_favourite_category_ties_go_to_the_smaller_text(spark):
    rows = [(1, "bikes", 5), (1, "audio", 2), (1, "audio", 3), (2, None, 9), (2, "tyres", None), (3, None, 1)]
    lines = spark.createDataFrame(rows, "CustomerId long, category string, amount int")
    assert sorted(map(tuple, marts.top_categories(lines).collect())) == [(1, "audio"), (2, "tyres")]
