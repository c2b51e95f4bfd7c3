"""Data-check jobs over a tables folder."""

from ..operators import quality
from .modeling import cities, raw_alerts


def check_not_null(spark, tables_dir):
    return quality.check_not_null(raw_alerts(spark, tables_dir), cities(spark, tables_dir))


def check_unique(spark, tables_dir):
    return quality.check_unique(raw_alerts(spark, tables_dir), cities(spark, tables_dir))


def quality_gate(spark, tables_dir):
    return quality.quality_gate(raw_alerts(spark, tables_dir), cities(spark, tables_dir))


def gate_history(spark, tables_dir):
    """Which merge brought the failures of each alert check?"""
    return quality.gate_history(raw_alerts(spark, tables_dir))


# Expected-result SQL (DuckDB) of check_unique: distinct non-NULL keys seen more than once.
CHECK_UNIQUE_SQL = """
WITH staged AS (SELECT rid FROM raw_alerts WHERE category IS NOT NULL AND category NOT IN (13, 14))
SELECT 'raw_alerts' AS table_name, 'rid' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT rid FROM raw_alerts WHERE rid IS NOT NULL
                              GROUP BY rid HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_alarms__alarms', 'alarm_id', 'unique',
       (SELECT count(*) FROM (SELECT rid FROM staged WHERE rid IS NOT NULL
                              GROUP BY rid HAVING count(*) > 1))
UNION ALL
SELECT 'cities', 'cityId', 'unique',
       (SELECT count(*) FROM (SELECT cityId FROM cities WHERE cityId IS NOT NULL
                              GROUP BY cityId HAVING count(*) > 1))
UNION ALL
SELECT 'stg_cities__cities', 'city_id', 'unique',
       (SELECT count(*) FROM (SELECT cityId FROM cities WHERE cityId IS NOT NULL
                              GROUP BY cityId HAVING count(*) > 1))
"""


# Expected-result SQL (DuckDB) of check_not_null: NULL rows per required column.
CHECK_NOT_NULL_SQL = r"""
WITH s AS (SELECT * FROM raw_alerts WHERE category IS NOT NULL AND category NOT IN (13, 14)),
c AS (
  SELECT *,
    CAST(NULLIF(regexp_replace(regexp_extract(location, '\(([^,]+),', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) AS lat,
    CAST(NULLIF(regexp_replace(regexp_extract(location, '^[^,]*,\s*([^)]+)\)', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) AS lon
  FROM cities)
SELECT 'raw_alerts' AS table_name, 'rid' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE rid IS NULL) AS failures FROM raw_alerts
UNION ALL SELECT 'raw_alerts', 'data', 'not_null', count(*) FILTER (WHERE data IS NULL) FROM raw_alerts
UNION ALL SELECT 'raw_alerts', 'alertDate', 'not_null', count(*) FILTER (WHERE alertDate IS NULL) FROM raw_alerts
UNION ALL SELECT 'raw_alerts', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM raw_alerts
UNION ALL SELECT 'raw_alerts', 'category_desc', 'not_null', count(*) FILTER (WHERE category_desc IS NULL) FROM raw_alerts
UNION ALL SELECT 'raw_alerts', 'ingested_at', 'not_null', count(*) FILTER (WHERE ingested_at IS NULL) FROM raw_alerts
UNION ALL SELECT 'stg_alarms__alarms', 'alarm_id', 'not_null', count(*) FILTER (WHERE rid IS NULL) FROM s
UNION ALL SELECT 'stg_alarms__alarms', 'city', 'not_null', count(*) FILTER (WHERE data IS NULL) FROM s
UNION ALL SELECT 'stg_alarms__alarms', 'ingested_at', 'not_null', count(*) FILTER (WHERE ingested_at IS NULL) FROM s
UNION ALL SELECT 'stg_alarms__alarms', 'alerted_at', 'not_null',
  count(*) FILTER (WHERE try_strptime(alertDate, '%Y-%m-%dT%H:%M:%S') IS NULL) FROM s
UNION ALL SELECT 'stg_alarms__alarms', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM s
UNION ALL SELECT 'stg_alarms__alarms', 'category_desc', 'not_null', count(*) FILTER (WHERE category_desc IS NULL) FROM s
UNION ALL SELECT 'cities', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM c
UNION ALL SELECT 'cities', 'location', 'not_null', count(*) FILTER (WHERE location IS NULL) FROM c
UNION ALL SELECT 'cities', 'cityId', 'not_null', count(*) FILTER (WHERE cityId IS NULL) FROM c
UNION ALL SELECT 'cities', 'createdAt', 'not_null', count(*) FILTER (WHERE createdAt IS NULL) FROM c
UNION ALL SELECT 'cities', 'updatedAt', 'not_null', count(*) FILTER (WHERE updatedAt IS NULL) FROM c
UNION ALL SELECT 'stg_cities__cities', 'city_id', 'not_null', count(*) FILTER (WHERE cityId IS NULL) FROM c
UNION ALL SELECT 'stg_cities__cities', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM c
UNION ALL SELECT 'stg_cities__cities', 'latitude', 'not_null', count(*) FILTER (WHERE lat IS NULL) FROM c
UNION ALL SELECT 'stg_cities__cities', 'longitude', 'not_null', count(*) FILTER (WHERE lon IS NULL) FROM c
UNION ALL SELECT 'stg_cities__cities', 'created_at', 'not_null', count(*) FILTER (WHERE createdAt IS NULL) FROM c
UNION ALL SELECT 'stg_cities__cities', 'updated_at', 'not_null', count(*) FILTER (WHERE updatedAt IS NULL) FROM c
"""


# Expected-result SQL (DuckDB) of the failures that gate_history has reached with the last merge.
GATE_TOTALS_SQL = f"""
SELECT table_name, column_name, "check", failures FROM (({CHECK_NOT_NULL_SQL}) UNION ALL ({CHECK_UNIQUE_SQL})) g
WHERE table_name IN ('raw_alerts', 'stg_alarms__alarms')
"""
