"""Declared schemas of the stored tables.

Readers apply these instead of inferring types, so a job fails fast on a
mistyped file and every job starts from the same column order.
"""

from pyspark.sql import types as T

# The day-partitioned page-view store; (year_month, at) is its key.
TRACKING = T.StructType(
    [
        T.StructField("year_month", T.IntegerType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("website_id", T.IntegerType()),
    ]
)
TRACKING_COLUMNS = [f.name for f in TRACKING.fields]
EVENT_COLUMNS = TRACKING_COLUMNS[1:]

# Page views as delivered: a unique delivery number, the event, the arrival time.
TRACKING_FEED = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [f for f in TRACKING.fields if f.name != "year_month"]
    + [T.StructField("received_at", T.TimestampType())]
)

# One row per (run, term) of the daily search-history job.
HISTORY_SEARCH = T.StructType(
    [
        T.StructField("key_name", T.StringType()),
        T.StructField("key_hash", T.IntegerType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("date_log", T.TimestampType()),
        T.StructField("web_id", T.IntegerType()),
    ]
)

# Daily keyword counts; id is the row id.
KEYWORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year_month_date", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("hash_value", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)
KEYWORD_COLUMNS = [f.name for f in KEYWORDS.fields]

# Corrections to keywords rows, applied in change_seq order.
KEYWORD_CHANGES = T.StructType(
    [T.StructField("change_seq", T.LongType())] + list(KEYWORDS.fields)
)

# Merchants' product lists, one raw line per row.
MERCHANT_PRODUCTS = T.StructType(
    [
        T.StructField("merchant_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
    ]
)

SCHEMAS = {
    "tracking": TRACKING,
    "tracking_feed": TRACKING_FEED,
    "history_search": HISTORY_SEARCH,
    "keywords": KEYWORDS,
    "keyword_changes": KEYWORD_CHANGES,
    "merchant_products": MERCHANT_PRODUCTS,
}
