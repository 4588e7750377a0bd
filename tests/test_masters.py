"""Master records: every customer is in one person, and re-keyed tables keep every row."""

from __future__ import annotations

from tierline.plans import masters as M
from tierline.plans.catalog import latest_customers


def test_every_customer_has_one_master_and_tables_keep_their_rows(spark, sf0001):
    latest = latest_customers(spark, sf0001)
    ids = M.master_ids(latest)
    assert ids.count() == ids.select("CustomerId").distinct().count() == latest.count()
    assert ids.where("master_id > CustomerId").count() == 0
    known = {r[0]: r[1] for r in ids.collect()}
    assert all(known[m] == m for m in known.values())
    for table in M.REKEYED_TABLES:
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        new = M.rekeyed(rows, ids)
        assert new.schema.names == rows.schema.names and new.count() == rows.count()
        want = sorted(str({**r.asDict(), "CustomerId": known.get(r["CustomerId"], r["CustomerId"])}) for r in rows.collect())
        assert sorted(str(r.asDict()) for r in new.collect()) == want


def test_a_chain_of_shared_values_is_one_person(spark):
    # Made-up customers: 5 and 3 share an e-mail, 3 and 9 a phone; 4 has another name.
    rows = [(5, "Ann", "Lee", "a@x.org", None), (3, " ann", "LEE ", "A@x.org ", "555-0100-22"), (9, "Ann", "Lee", None, "(555) 010022"),
            (4, "Bob", "Lee", "a@x.org", "555010022"), (7, None, "Lee", "a@x.org", None)]
    latest = spark.createDataFrame(rows, "CustomerId long, FirstName string, LastName string, EmailAddress string, Phone string")
    assert {r[0]: r[1] for r in M.master_ids(latest).collect()} == {3: 3, 5: 3, 9: 3, 4: 4, 7: 7}
