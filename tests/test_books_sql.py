"""Book usage jobs against equivalent SQL, on the regular and the odd tables."""

import pytest

from marketlens.plans import books
from tests.duckdb_check import assert_same

CASES = [
    (books.book_also_read, books.ALSO_READ_SQL),
    (books.book_usage_metrics, books.CITY_METRICS_SQL),
    (books.book_topics_split, books.TOPIC_WEIGHTS_SQL),
    (books.hours_by_format, books.FORMAT_HOURS_SQL),
    (books.format_overlap_users, books.FORMAT_OVERLAP_SQL),
    (books.book_active_users, books.ACTIVE_USERS_SQL),
    (books.book_popularity, books.TITLE_POPULARITY_SQL),
    (books.author_hours_share, books.AUTHOR_SHARE_SQL),
    (books.user_group_samples, books.USER_CITY_SAMPLES_SQL),
    (books.book_platform_activity, books.PLATFORM_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), sql, base)
