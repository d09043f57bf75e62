"""Queries compared with independently written DuckDB SQL over the same tables."""

import os

import pytest

from cardwatch.plans import alert_jobs, export_jobs, layer_jobs, report_jobs, scoring_jobs
from cardwatch.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_tables
from tests.conftest import data_dir

QUERIES = {
    "clean_transactions": layer_jobs.clean_transactions,
    "clean_customers": layer_jobs.clean_customers,
    "clean_watchlist": layer_jobs.clean_watchlist,
    "transaction_quality_metrics": layer_jobs.transaction_quality_metrics,
    "layer_row_reconciliation": layer_jobs.layer_row_reconciliation,
    "deduplicated_transactions": layer_jobs.deduplicated_transactions,
    "customers_current": layer_jobs.customers_current,
    "watchlist_current": layer_jobs.watchlist_current,
    "high_value_alerts": alert_jobs.high_value_alerts,
    "watchlist_alerts": alert_jobs.watchlist_alerts,
    "customer_activity": report_jobs.customer_activity,
    "daily_transaction_summary": report_jobs.daily_transaction_summary,
    "fraud_trends_by_category": report_jobs.fraud_trends_by_category,
    "velocity_hits": scoring_jobs.velocity_hits,
    "impossible_travel_hits": scoring_jobs.impossible_travel_hits,
    "card_testing_hits": scoring_jobs.card_testing_hits,
    "customer_quality_metrics": layer_jobs.customer_quality_metrics,
    "watchlist_quality_metrics": layer_jobs.watchlist_quality_metrics,
    "customer_alert_totals": report_jobs.customer_alert_totals,
    "customer_risk_profile": report_jobs.customer_risk_profile,
    "payload_field_census": layer_jobs.payload_field_census,
    "watchlist_schema_inference": layer_jobs.watchlist_schema_inference,
    "watchlist_high_water_mark": export_jobs.watchlist_high_water_mark,
}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb_tables(path)
    problem = diff(QUERIES[name](spark, path), con, SQL[name])
    assert problem is None, problem
