"""The 17-check quality report against independent counts over the same tables."""

from __future__ import annotations

from telco_lake.jobs import warehouse
from tests.compare import duckdb_for


def test_report_failures_match_direct_counts(spark, sf01):
    got = {(r["table_name"], r["check_name"]): (r["failures"], r["status"])
           for r in warehouse.quality_report(spark, sf01).collect()}
    con = duckdb_for(sf01)

    def one(sql):
        return con.execute(sql).fetchone()[0]

    dim = f"({warehouse.DIM_CUSTOMER_SQL})"
    fct = f"({warehouse.FCT_CONTRACT_SQL})"
    want = {
        ("cust_contacts", "source_not_null_customer_id"):
            one("SELECT count(*) FROM cust_contacts WHERE customer_id IS NULL"),
        ("cust_contacts", "not_null_customer_id"):
            one("SELECT count(*) FROM cust_contacts WHERE customer_id IS NULL"),
        ("cust_contacts", "unique_customer_id"):
            one("SELECT count(*) FROM (SELECT customer_id FROM cust_contacts WHERE customer_id "
                "IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
        ("cust_accounts", "not_null_customer_id"):
            one("SELECT count(*) FROM cust_accounts WHERE customer_id IS NULL"),
        ("cust_accounts", "not_null_custcode"):
            one("SELECT count(*) FROM cust_accounts WHERE custcode IS NULL"),
        ("usage_records", "not_null_imsi"):
            one("SELECT count(*) FROM usage_records WHERE imsi IS NULL"),
        ("usage_records", "not_null_msisdn"):
            one("SELECT count(*) FROM usage_records WHERE msisdn IS NULL"),
        ("usage_records", "min_rows_per_hour"):
            one("SELECT count(*) FROM (SELECT strftime(rec_created, '%Y-%m-%d %H') FROM "
                "usage_records GROUP BY 1 HAVING count(*) < 100000)"),
        ("dim_customer", "not_null_natural_key"):
            one(f"SELECT count(*) FROM {dim} WHERE natural_key IS NULL"),
        ("dim_customer", "not_null_business_key"):
            one(f"SELECT count(*) FROM {dim} WHERE business_key IS NULL"),
        ("dim_customer", "accepted_status"):
            one(f"SELECT count(DISTINCT status) FROM {dim} "
                "WHERE status NOT IN ('Active', 'Inactive')"),
        ("dim_customer", "not_blank_registered_date"):
            one(f"SELECT count(*) FROM {dim} WHERE coalesce(registered_date, '') = ''"),
        ("fct_contract", "accepted_type"):
            one(f"SELECT count(DISTINCT type) FROM {fct} "
                "WHERE type NOT IN ('Determinate', 'Indeterminate')"),
        ("fct_contract", "accepted_status"):
            one(f"SELECT count(DISTINCT status) FROM {fct} "
                "WHERE status NOT IN ('Active', 'Inactive')"),
        ("fct_data", "not_null_msisdn_part_a"):
            one("SELECT count(*) FROM usage_records WHERE msisdn IS NULL"),
        ("fct_data", "not_null_id_dim_local"):
            one("SELECT count(*) FROM usage_records WHERE local_sequence_number IS NULL"),
        ("usage_records", "freshness_rec_created"): 1,
    }
    assert set(got) == set(want)
    for key, failures in want.items():
        assert got[key][0] == failures, key
        if key[1] != "freshness_rec_created":
            assert got[key][1] == ("pass" if failures == 0 else "fail"), key
    assert got[("usage_records", "freshness_rec_created")][1] == "error"
