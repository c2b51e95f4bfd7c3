"""Defaults shared by every job. All of them can be overridden per call."""

# Wall-clock zone of the alert feed and of every local-time attribute.
TZ = "Asia/Jerusalem"

# Category codes dropped by staging (NULL categories are dropped as well).
EXCLUDED_CATEGORIES = (13, 14)

# Names of the three storage layers and the layer used when none is given.
RAW_LAYER = "raw_dataset"
STAGING_LAYER = "staging_dataset"
ANALYSIS_LAYER = "analysis_dataset"
DEFAULT_LAYER = "default"

# Fully qualified name that ad-hoc SQL must mention.
FACT_TABLE_NAME = "analysis_dataset.fct_alerts"

# The eight fields of a feed record, in landing order, with their kinds.
INTEGER_FIELDS = ("rid", "category", "matrix_id")
STRING_FIELDS = ("data", "date", "time", "alertDate", "category_desc")
FEED_FIELDS = ("rid", "data", "date", "time", "alertDate", "category", "category_desc", "matrix_id")

# Landing files expire after this many days (by arrival time).
LANDING_RETENTION_DAYS = 90

# History cards are kept for this many 30-day months.
HISTORY_MONTHS = 3

# Row bound under which a side of a join is broadcast instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000
