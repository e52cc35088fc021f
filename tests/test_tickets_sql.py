"""Ticket jobs against equivalent SQL, on the regular and the odd tables."""

import pytest

from marketlens.plans import tickets
from tests.duckdb_check import assert_same

CASES = [
    (tickets.revenue_in_rub, tickets.RUB_RATES_SQL),
    (tickets.orders_with_events, tickets.ORDER_EVENTS_SQL),
    (tickets.ticket_orders_dedupe, tickets.DISTINCT_ORDERS_SQL),
    (tickets.ticket_orders_ingest, tickets.INGESTED_ORDERS_SQL),
    (tickets.ticket_dashboard_mart, tickets.DASHBOARD_SQL),
    (tickets.ticket_preference_report, tickets.PREFERENCE_SHIFT_SQL),
    (tickets.ticket_mart_refresh, tickets.DAILY_MART_SQL),
    (tickets.order_day_coverage, tickets.DAY_COVERAGE_SQL),
    (tickets.service_concentration, tickets.SELLER_CONCENTRATION_SQL),
    (tickets.ticket_revenue_moving_average, tickets.REVENUE_MOVING_AVERAGE_SQL),
    (tickets.buyer_cohort_retention, tickets.COHORT_RETENTION_SQL),
    (tickets.buyer_lifetime_value, tickets.LIFETIME_VALUE_SQL),
    (tickets.ticket_revenue_metrics, tickets.MONTHLY_REVENUE_SQL),
    (tickets.purchase_sessions, tickets.PURCHASE_SESSIONS_SQL),
    (tickets.popular_event_types, tickets.POPULAR_TYPES_SQL),
    (tickets.user_favourite_type, tickets.FAVOURITE_TYPE_SQL),
    (tickets.favourite_type_switching, tickets.FAVOURITE_SWITCHING_SQL),
    (tickets.device_activity, tickets.DEVICE_ACTIVITY_SQL),
    (tickets.buyer_device_switching, tickets.DEVICE_SWITCHING_SQL),
    (tickets.order_activity_calendar, tickets.ACTIVITY_CALENDAR_SQL),
    (tickets.promotion_targets, tickets.PROMOTION_LIFT_SQL),
    (tickets.revenue_month_device_pivot, tickets.MONTH_DEVICE_PIVOT_SQL),
    (tickets.late_orders_report, tickets.LATE_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)
