"""Jobs compared with SQL stating their expected result, run on DuckDB over the test tables."""

from __future__ import annotations

import pytest

from alertlake.plans import dashboard, ingest, modeling, quality

from helpers import duckdb_rows, rows_of, same_multiset

CASES = [
    (modeling.exclude_categories, modeling.EXCLUDE_CATEGORIES_SQL),
    (modeling.base_city_names, modeling.BASE_CITY_NAME_SQL),
    (modeling.latitudes, modeling.LATITUDE_SQL),
    (modeling.longitudes, modeling.LONGITUDE_SQL),
    (modeling.unmatched_places, modeling.UNMATCHED_PLACES_SQL),
    (dashboard.total_alerts, dashboard.TOTAL_ALERTS_SQL),
    (dashboard.cities_affected, dashboard.CITIES_AFFECTED_SQL),
    (dashboard.distinct_categories, dashboard.DISTINCT_CATEGORIES_SQL),
    (dashboard.alerts_by_category, dashboard.ALERTS_BY_CATEGORY_SQL),
    (dashboard.geo_counts, dashboard.GEO_COUNTS_SQL),
    (dashboard.map_summary, dashboard.MAP_SUMMARY_SQL),
    (dashboard.top_city, dashboard.TOP_CITY_SQL),
    (dashboard.alerts_by_hour, dashboard.ALERTS_BY_HOUR_SQL),
    (dashboard.alerts_by_day, dashboard.ALERTS_BY_DAY_SQL),
    (dashboard.alerts_by_weekday, dashboard.ALERTS_BY_WEEKDAY_SQL),
    (dashboard.top_categories, dashboard.TOP_CATEGORIES_SQL),
    (dashboard.alerts_last_week, dashboard.ALERTS_LAST_WEEK_SQL),
    (dashboard.most_alerted_city, dashboard.MOST_ALERTED_CITY_SQL),
    (dashboard.city_alerts_last_month, dashboard.CITY_ALERTS_LAST_MONTH_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (ingest.landing_failed_files, ingest.LANDING_FAILED_FILES_SQL),
    (ingest.landing_strict_keys, ingest.LANDING_STRICT_KEYS_SQL),
    (ingest.new_alerts_anti_join, ingest.NEW_ALERTS_SQL),
]

TABLES = ["raw_alerts", "cities", "landing_lines"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, folder, job, sql):
    tables_dir = str(data_dir / folder)
    assert same_multiset(rows_of(job(spark, tables_dir)), duckdb_rows(sql, tables_dir, TABLES))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaderboard_order_matches_expected_sql(spark, data_dir, folder):
    tables_dir = str(data_dir / folder)
    got = rows_of(dashboard.top_cities(spark, tables_dir))
    assert got == duckdb_rows(dashboard.TOP_CITIES_SQL, tables_dir, TABLES)
    counts = [r[1] for r in got]
    assert counts == sorted(counts, reverse=True) and len(got) == 10
