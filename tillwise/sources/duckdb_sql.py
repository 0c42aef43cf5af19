"""DuckDB reference queries over the raw tables for the cleaning and delivery jobs.

Tests compare each job's output with its reference query. The queries favour readability over scalability.
"""

EVENT_CHECKS = """
    timestamp BETWEEN 0 AND 9223372036854
    AND event IN ('view', 'addtocart', 'removefromcart', 'transaction')
    AND visitorid IS NOT NULL AND itemid IS NOT NULL
"""

CLEAN_EVENTS = f"""
SELECT DISTINCT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid
FROM (SELECT * FROM raw_events WHERE {EVENT_CHECKS})
"""

CLEAN_PROPERTIES = r"""
SELECT epoch_ms(millis) AS timestamp, itemid, property, min(number) AS value
FROM (
    SELECT timestamp AS millis, itemid, property,
           try_cast(regexp_extract(value, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS number
    FROM raw_properties
)
WHERE millis BETWEEN 0 AND 9223372036854 AND number IS NOT NULL AND itemid IS NOT NULL AND property IS NOT NULL
GROUP BY ALL
"""

CLEAN_CATEGORIES = """
SELECT categoryid, coalesce(min(parentid), -1) AS parentid FROM raw_categories WHERE categoryid IS NOT NULL GROUP BY ALL
"""

CLEANING_REPORT = f"""
WITH events AS ({CLEAN_EVENTS}), properties AS ({CLEAN_PROPERTIES}), categories AS ({CLEAN_CATEGORIES}),
timed_events AS (FROM raw_events WHERE timestamp BETWEEN 0 AND 9223372036854),
named_events AS (FROM timed_events WHERE event IN ('view', 'addtocart', 'removefromcart', 'transaction')),
visited_events AS (FROM named_events WHERE visitorid IS NOT NULL),
valid_events AS (FROM visited_events WHERE itemid IS NOT NULL),
timed_properties AS (FROM raw_properties WHERE timestamp BETWEEN 0 AND 9223372036854),
numeric_properties AS (FROM timed_properties WHERE regexp_matches(value, '[0-9]')),
valid_properties AS (FROM numeric_properties WHERE itemid IS NOT NULL AND property IS NOT NULL)
SELECT source, metric, value::VARCHAR AS value
FROM (VALUES
    ('events', 'rows_before', (SELECT count(*) FROM raw_events)),
    ('events', 'rows_dropped_bad_ts', (SELECT count(*) FROM raw_events) - (SELECT count(*) FROM timed_events)),
    ('events', 'rows_dropped_bad_event', (SELECT count(*) FROM timed_events) - (SELECT count(*) FROM named_events)),
    ('events', 'rows_dropped_missing_visitor', (SELECT count(*) - count(visitorid) FROM named_events)),
    ('events', 'rows_dropped_missing_item', (SELECT count(*) - count(itemid) FROM visited_events)),
    ('events', 'duplicates_dropped', (SELECT count(*) FROM valid_events) - (SELECT count(*) FROM events)),
    ('events', 'rows_after', (SELECT count(*) FROM events)),
    ('events', 'unique_visitors', (SELECT count(DISTINCT visitorid) FROM events)),
    ('events', 'unique_items', (SELECT count(DISTINCT itemid) FROM events)),
    ('properties', 'rows_before', (SELECT count(*) FROM raw_properties)),
    ('properties', 'rows_dropped_bad_ts',
        (SELECT count(*) FROM raw_properties) - (SELECT count(*) FROM timed_properties)),
    ('properties', 'rows_dropped_bad_value',
        (SELECT count(*) FROM timed_properties) - (SELECT count(*) FROM numeric_properties)),
    ('properties', 'rows_dropped_missing_ids',
        (SELECT count(*) FROM numeric_properties) - (SELECT count(*) FROM valid_properties)),
    ('properties', 'duplicates_dropped', (SELECT count(*) FROM valid_properties) - (SELECT count(*) FROM properties)),
    ('properties', 'rows_after', (SELECT count(*) FROM properties)),
    ('properties', 'unique_items', (SELECT count(DISTINCT itemid) FROM properties)),
    ('properties', 'unique_properties', (SELECT count(DISTINCT property) FROM properties)),
    ('categories', 'rows_before', (SELECT count(*) FROM raw_categories)),
    ('categories', 'rows_dropped_missing', (SELECT count(*) - count(categoryid) FROM raw_categories)),
    ('categories', 'duplicates_dropped', (SELECT count(categoryid) - count(DISTINCT categoryid) FROM raw_categories)),
    ('categories', 'rows_after', (SELECT count(*) FROM categories)),
    ('categories', 'unique_categories', (SELECT count(DISTINCT categoryid) FROM categories)),
    ('categories', 'unique_parents', (SELECT count(DISTINCT parentid) FROM categories))
) AS counts(source, metric, value)
UNION ALL SELECT 'events', 'date_min', min(timestamp)::DATE::VARCHAR FROM events
UNION ALL SELECT 'events', 'date_max', max(timestamp)::DATE::VARCHAR FROM events
"""

QUARANTINED_EVENTS = """
SELECT * EXCLUDE (copies), copies - (reason = 'duplicate')::INT AS dropped_rows
FROM (
    SELECT timestamp, visitorid, event, itemid, transactionid, count(*) AS copies,
           CASE WHEN timestamp IS NULL OR timestamp NOT BETWEEN 0 AND 9223372036854 THEN 'bad_ts'
                WHEN event IS NULL OR event NOT IN ('view', 'addtocart', 'removefromcart', 'transaction')
                    THEN 'bad_event'
                WHEN visitorid IS NULL THEN 'missing_visitor'
                WHEN itemid IS NULL THEN 'missing_item'
                WHEN count(*) > 1 THEN 'duplicate' END AS reason
    FROM raw_events GROUP BY 1, 2, 3, 4, 5
)
WHERE reason IS NOT NULL
"""

INGESTED_LINES = """
WITH split AS (
    SELECT *, string_split(line, ',') AS field FROM event_lines
    WHERE line NOT IN ('', 'timestamp,visitorid,event,itemid,transactionid')
),
judged AS (
    SELECT *,
           CASE WHEN len(field) <> 5 THEN 'bad_field_count'
                WHEN list_bool_and([
                    part = '' OR (regexp_full_match(part, '-?[0-9]+') AND try_cast(part AS BIGINT) IS NOT NULL)
                    FOR part IN [field[1], field[2], field[4], field[5]]
                ]) THEN 'ok'
                ELSE 'bad_number' END AS status
    FROM split
)
SELECT file_name, line_no, status,
       if(status = 'ok', try_cast(field[1] AS BIGINT), NULL) AS timestamp,
       if(status = 'ok', try_cast(field[2] AS BIGINT), NULL) AS visitorid,
       if(status = 'ok', nullif(field[3], ''), NULL) AS event,
       if(status = 'ok', try_cast(field[4] AS BIGINT), NULL) AS itemid,
       if(status = 'ok', try_cast(field[5] AS BIGINT), NULL) AS transactionid,
       if(status = 'ok', NULL, line) AS raw_line
FROM judged
"""

DELIVERED_EVENTS = f"""
SELECT epoch_ms(timestamp) AS timestamp, visitorid, event, itemid, transactionid, delivered_on
FROM (SELECT * FROM ({INGESTED_LINES}) JOIN event_lines USING (file_name, line_no) WHERE {EVENT_CHECKS})
"""

MERGED_EVENTS = f"""
SELECT timestamp, visitorid, event, itemid, transactionid,
       if(count(delivered_on) = count(*), min(delivered_on), NULL) AS first_delivered_on
FROM (({CLEAN_EVENTS}) UNION ALL BY NAME ({DELIVERED_EVENTS}))
GROUP BY ALL
"""

REFRESHED_ITEM_DAYS = f"""
WITH events AS (
    SELECT 'before' AS state, * FROM ({CLEAN_EVENTS})
    UNION ALL BY NAME SELECT 'after' AS state, * FROM ({MERGED_EVENTS})
),
counts AS (
    SELECT state, itemid, timestamp::DATE AS date, count(*) FILTER (event = 'view') AS views,
           count(*) FILTER (event = 'addtocart') AS adds, count(*) FILTER (event = 'transaction') AS sales
    FROM events GROUP BY ALL
),
features AS (
    SELECT own.*,
           (sum(own.sales) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS sales_sum_7d,
           (sum(own.sales) OVER (by_day ROWS 29 PRECEDING))::BIGINT AS sales_sum_30d,
           coalesce(later.sales, 0) AS target_next7
    FROM counts own
    LEFT JOIN counts later ON later.state = own.state AND later.itemid = own.itemid AND later.date = own.date + 7
    WINDOW by_day AS (PARTITION BY own.state, own.itemid ORDER BY own.date)
)
SELECT now.* EXCLUDE (state),
       CASE WHEN was.itemid IS NULL THEN 'inserted'
            WHEN [now.views, now.adds, now.sales, now.sales_sum_7d, now.sales_sum_30d, now.target_next7]
               = [was.views, was.adds, was.sales, was.sales_sum_7d, was.sales_sum_30d, was.target_next7]
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM features now LEFT JOIN features was ON was.state = 'before' AND was.itemid = now.itemid AND was.date = now.date
WHERE now.state = 'after'
"""

EXTENDED_ITEM_INDEX = f"""
WITH placed AS (
    SELECT itemid, first_delivered_on IS NOT NULL AS delivered,
           row_number() OVER (ORDER BY first_delivered_on IS NOT NULL, visitorid, timestamp, itemid) AS place
    FROM ({MERGED_EVENTS})
)
SELECT itemid, row_number() OVER (ORDER BY min(place)) AS item_idx, bool_and(delivered) AS is_new
FROM placed GROUP BY itemid
"""

UPSERTED_PROPERTIES = f"""
SELECT itemid, property, timestamp, coalesce(delivered.value, kept.value) AS value,
       CASE WHEN kept.value IS NULL THEN 'inserted' WHEN delivered.value <> kept.value THEN 'updated'
            ELSE 'unchanged' END AS action,
       timestamp = max(timestamp) OVER (PARTITION BY itemid, property) AS is_current
FROM ({CLEAN_PROPERTIES}) kept
FULL JOIN ({CLEAN_PROPERTIES.replace("raw_properties", "property_updates")}) delivered
USING (itemid, property, timestamp)
"""
