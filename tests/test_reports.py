"""Billing and usage reports on small tables, with the expected rows worked out by hand."""

from __future__ import annotations

from telco_lake.plans import billing, usage


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=str)


def test_contracts_by_customer_and_plan(spark):
    contracts = spark.createDataFrame(
        [(1, 7, "a", 5), (1, 7, "a", 5), (1, 7, "s", 5), (2, 7, "d", 5), (3, 7, None, 6), (4, 8, "A", 6), (5, 9, "a", 99)],
        "co_id long, customer_id long, co_status string, tmcode long")
    assert rows(billing.contracts_per_customer(contracts), "customer_id", "contracts", "active", "suspended",
                "deactivated", "other") == [(7, 3, 1, 1, 1, 1), (8, 1, 0, 0, 0, 1), (9, 1, 1, 0, 0, 0)]
    plans = spark.createDataFrame([(5, 2, "old", "2024-01-01"), (5, 10, "new", "2025-01-01")],
                                  "tmcode long, vscode long, des string, vsdate string")
    assert rows(billing.active_contracts_by_rate_plan(contracts, plans), "tmcode", "plan_des", "plan_version", "contracts",
                "customers") == [(5, "new", 10, 1, 1), (99, None, None, 1, 1)]
    accounts = spark.createDataFrame([(7,), (7,), (None,)], "customer_id long")
    assert rows(billing.orphan_contracts(contracts, accounts), "co_id", "customer_id", "rows") == [(4, 8, 1), (5, 9, 1)]


def test_services_and_their_tenure(spark):
    services = spark.createDataFrame(
        [(1, 3, "2024-01-01", None), (1, 3, "2024-01-01", "2024-01-11"), (2, 3, "2024-03-01", "3/2/2024"),
         (2, 4, "2024-03-01", "soon"), (2, 4, "2024-03-10", "03/01/2024")],
        "co_id long, sncode long, cs_activ_date string, cs_deactiv_date string")
    catalog = spark.createDataFrame([(3, "Voice", "V")], "sncode long, des string, shdes string")
    assert rows(billing.services_by_catalog_entry(services, catalog), "sncode", "des", "open_services", "closed_services",
                "contracts") == [(3, "Voice", 1, 2, 2), (4, None, 0, 2, 1)]
    assert rows(billing.service_tenure_by_service(services), "sncode", "closed_services", "avg_tenure_days",
                "min_tenure_days", "max_tenure_days") == [(3, 2, 5.5, 1, 10), (4, 1, -9.0, -9, -9)]


def test_usage_by_access_point(spark):
    records = spark.createDataFrame(
        [(" internet", "1", "10"), ("INTERNET", "1", "x"), ("internet", None, "5"), (None, "2", "1"), ("ÉTÉ ", "3", None)],
        "access_point_name_ni string, msisdn string, total_volume string")
    assert [r[:3] for r in rows(usage.usage_by_apn(records), "apn", "records", "subscribers", "total_bytes")] == [
        ("internet", 3, 1), ("été", 1, 1), (None, 1, 1)]
    assert {r.apn: r.total_bytes for r in usage.usage_by_apn(records).collect() if r.apn != "été"} == {"internet": 15, None: 1}
