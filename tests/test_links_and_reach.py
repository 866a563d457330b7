"""Connected components, merged contacts and estimated reach."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, duck

from tallyspark.operators.graph import components
from tallyspark.plans import contacts, ledger, reach


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (139, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in [*range(100, 140), 200]}}


def test_contacts_merge_through_chains(spark):
    cells = [(1, "a@x"), (2, " A@X "), (2, "(555) 1"), (3, "(555) 1"), (4, None), (5, "b@x"), (5, "b@x"), (6, "no link"), (7, "(1) 2"), (8, "(1) 2 ")]
    found = contacts.merged_contacts(spark.createDataFrame(cells, "record_id long, value string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 2), (8, 7, 2)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(contacts.run_contact_merge(spark, path), path, contacts.CONTACT_MERGE_SQL)
    assert_matches_sql(ledger.run_billing_reconciliation(spark, path), path, ledger.BILLING_RECONCILIATION_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reach_is_near_the_exact_count(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: r.buyers_approx for r in reach.run_buyer_reach_by_span(spark, path).collect()}
    exact = {row[:3]: row[3] for row in duck(path, reach.BUYER_REACH_BY_SPAN_SQL)[1]}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - n) <= max(2, n / 20) for span, n in exact.items())


def test_refreshing_months_keeps_the_others(spark, sf001, scratch):
    companies, orders = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("companies", "shop_orders"))
    reach.refresh_monthly_buyers(companies, orders.where("date_completed_localtime < '2021-02-01'"), scratch)
    reach.refresh_monthly_buyers(companies, orders.where("date_completed_localtime >= '2021-01-01'"), scratch)
    stored = {tuple(r)[:3]: r.buyers_approx for r in reach.reach_by_span(reach.read_published(spark, scratch)).collect()}
    exact = {row[:3]: row[3] for row in duck(sf001, reach.BUYER_REACH_BY_SPAN_SQL)[1]}
    assert stored.keys() == exact.keys() and all(abs(stored[span] - n) <= max(2, n / 20) for span, n in exact.items())
