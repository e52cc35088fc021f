"""Plan properties of every job: built-in expressions only, and pruned scans."""

import re

import pytest

from marketlens.plans import books, realty, startups, tickets

# Jobs that write tables before returning are covered by the other tests.
WRITING = {
    "realty_ads_ingest", "realty_segment_report", "flat_validity_filter", "startup_company_dataset",
    "startup_funding_report", "book_usage_metrics", "book_city_hours_test", "ticket_orders_ingest",
    "ticket_dashboard_mart", "ticket_preference_report", "ticket_mart_refresh", "late_orders_report",
    "acquisition_roots", "realty_dashboard_mart",
}
JOBS = [(m, n) for m in (realty, startups, books, tickets) for n in m.__all__ if n not in WRITING]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation_and_pruned_scans(spark, data_root, module, name):
    df = getattr(module, name)(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # wide text columns no job needs are pruned from every scan
    scanned = " ".join(re.findall(r"FileScan parquet \[([^\]]*)\]", plan))
    assert "description#" not in scanned and "venue_address#" not in scanned
