"""Startup jobs against equivalent SQL, on the regular and the odd tables."""

import pytest

from marketlens.plans import startups
from tests.duckdb_check import assert_same

CASES = [
    (startups.category_survival_curve, startups.SURVIVAL_CURVE_SQL),
    (startups.category_value_counts, startups.CATEGORY_VALUE_COUNTS_SQL),
    (startups.category_code_normalize, startups.CATEGORY_NORMALIZE_SQL),
    (startups.category_founding_cohorts, startups.FOUNDING_COHORTS_SQL),
    (startups.company_fields_parse, startups.COMPANY_FIELDS_SQL),
    (startups.round_key_check, startups.ROUND_KEY_CHECK_SQL),
    (startups.round_reference_check, startups.REFERENCE_CHECK_SQL),
    (startups.category_abc_tiers, startups.FUNDING_TIERS_SQL),
    (startups.category_funding_trend, startups.FUNDING_TREND_SQL),
    (startups.promising_categories, startups.PROMISING_CATEGORIES_SQL),
    (startups.funding_by_year_type, startups.FUNDING_BY_YEAR_TYPE_SQL),
    (startups.company_funding_profile, startups.COMPANY_FUNDING_PROFILE_SQL),
    (startups.round_number_patterns, startups.ROUND_NUMBER_PATTERNS_SQL),
    (startups.round_type_transitions, startups.ROUND_TRANSITIONS_SQL),
    (startups.acquisition_multiples, startups.ACQUISITION_MULTIPLES_SQL),
    (startups.funding_totals_as_known, startups.TOTALS_AS_KNOWN_SQL),
    (startups.category_cashflow_payback, startups.CASHFLOW_PAYBACK_SQL),
    (startups.acquisition_roots, startups.OWNERSHIP_ROOTS_SQL),
    (startups.startup_company_dataset, startups.COMPANY_DATASET_SQL),
    (startups.startup_funding_report, startups.FUNDING_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)
