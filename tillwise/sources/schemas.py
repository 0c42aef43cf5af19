"""Schemas for the shop's raw exports and the clean layer. Explicit schemas avoid a schema inference pass."""

# Raw exports. Timestamps are Unix epoch milliseconds (UTC).
RAW_EVENTS_SCHEMA = "timestamp bigint, visitorid bigint, event string, itemid bigint, transactionid bigint"
RAW_PROPERTIES_SCHEMA = "timestamp bigint, itemid bigint, property string, value string"
RAW_CATEGORIES_SCHEMA = "categoryid bigint, parentid bigint"
EVENT_LINES_SCHEMA = "file_name string, line_no bigint, delivered_on date, line string"
PRODUCT_MAPPING_SCHEMA = (
    "category_id bigint, category_name string, item_id bigint, item_name string"
)
DAILY_LEDGER_SCHEMA = (
    "itemid bigint, date date, categoryid bigint, sales double, forecast double"
)

# Clean layer.
CLEAN_EVENTS_SCHEMA = "timestamp timestamp, visitorid bigint, event string, itemid bigint, transactionid bigint"
CLEAN_PROPERTIES_SCHEMA = (
    "timestamp timestamp, itemid bigint, property string, value double"
)
CLEAN_CATEGORIES_SCHEMA = "categoryid bigint, parentid bigint"

# Events have no unique ID, so all five columns form the deduplication key.
EVENT_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]

# Event types sent by the shop. Matching is case- and whitespace-sensitive.
EVENT_TYPES = ["view", "addtocart", "removefromcart", "transaction"]

# Sentinel parent ID for roots of the category tree.
ROOT_PARENT_ID = -1

# Largest epoch millisecond that fits a 64-bit nanosecond timestamp (April 2262). Larger values are in the wrong unit.
MAX_EPOCH_MS = 9_223_372_036_854
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
