"""Plan shape: no cartesian products, no row-at-a-time Python, filters and pruning reach the scan."""

import pytest

from cardwatch.plans import alert_jobs, report_jobs, scoring_jobs
from tests.conftest import data_dir

JOBS = [alert_jobs.high_value_alerts, alert_jobs.watchlist_alerts, alert_jobs.watchlist_alerts_on_arrival,
        report_jobs.customer_risk_profile, report_jobs.daily_transaction_summary,
        report_jobs.fraud_trends_by_category, scoring_jobs.score_transactions]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_customer_scan_is_pruned(spark):
    plan = _plan(alert_jobs.high_value_alerts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_limit)]" in plan or "IsNotNull(transaction_limit)" in plan
    assert "preferred_spending_min" not in plan
