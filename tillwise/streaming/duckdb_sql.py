"""DuckDB reference queries used in tests for the expected contents of the live tables once all files have arrived."""

from tillwise.operators.duckdb_sql import (
    COOCCURRENCE_RECS,
    EVENT_COUNTS,
    SEQUENCE_STEPS,
    SESSION_SUMMARIES,
)
from tillwise.sources.duckdb_sql import CLEAN_EVENTS, DELIVERED_EVENTS

EVENT_VOLUME = f"""
SELECT window_hours, date_trunc('hour', timestamp) - to_hours(range) AS window_start, event, count(*) AS event_count
FROM ({CLEAN_EVENTS}), (VALUES (1), (24)) lengths(window_hours), range(24) WHERE range < window_hours GROUP BY ALL
"""

BUCKETED_SESSIONS = f"""
SELECT *, CASE WHEN event_count < 5 THEN 'short' WHEN event_count <= 15 THEN 'medium' ELSE 'long' END AS band
FROM ({SESSION_SUMMARIES})
"""

VISITOR_HISTORIES = f"""
SELECT visitorid, list(itemid ORDER BY step) AS item_seq, count(*)::INT AS seq_length, max(timestamp) AS last_seen
FROM ({SEQUENCE_STEPS}) GROUP BY visitorid
"""

LIVE_RECS = f"""
SELECT DISTINCT visitorid, timestamp, itemid, coalesce(recs, []) AS recs
FROM ({CLEAN_EVENTS})
LEFT JOIN (SELECT itemid, list(rec_item ORDER BY rec_rank) AS recs FROM ({COOCCURRENCE_RECS}) GROUP BY ALL)
USING (itemid)
"""

FINALIZED_HOURLY_COUNTS = f"""
WITH events AS ({CLEAN_EVENTS})
SELECT date_trunc('hour', timestamp) AS hour_start, event,
       if(hour_start + INTERVAL 25 HOUR <= (SELECT max(timestamp) FROM events), 'settled', 'pending') AS status,
       count(*) AS event_count
FROM events GROUP BY hour_start, event
"""

LATE_ROWS_BY_DATE = f"""
SELECT timestamp::DATE AS date, count(*) - count(*) FILTER (late) AS on_time_rows, count(*) FILTER (late) AS late_rows
FROM (
    SELECT *, timestamp < max(timestamp) OVER earlier_deliveries - INTERVAL 24 HOUR AS late
    FROM ({DELIVERED_EVENTS})
    WINDOW earlier_deliveries AS (ORDER BY delivered_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
GROUP BY ALL
"""

ON_TIME_EVENTS = f"""
SELECT timestamp, visitorid, event, itemid, transactionid, min(delivered_on) AS delivered_on
FROM (
    SELECT *, max(timestamp) OVER earlier_deliveries AS newest
    FROM ({DELIVERED_EVENTS}) WHERE timestamp::DATE <= delivered_on
    WINDOW earlier_deliveries AS (ORDER BY delivered_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
WHERE newest IS NULL OR timestamp >= newest - INTERVAL 24 HOUR
GROUP BY ALL
"""

CLOSED_SESSIONS = f"""
WITH timely AS ({ON_TIME_EVENTS})
FROM ({SESSION_SUMMARIES.replace(CLEAN_EVENTS, "FROM timely")})
WHERE session_end + INTERVAL '24 hours 30 minutes' < (SELECT max(timestamp) FROM timely)
"""

ACTIVE_ITEM_CHANGES = f"""
WITH timely AS ({ON_TIME_EVENTS}),
windows AS (SELECT DISTINCT delivered_on, max(timestamp::DATE) OVER (ORDER BY delivered_on) AS latest FROM timely),
counted AS (
    SELECT windows.delivered_on, items.itemid, count(event) AS event_count, {EVENT_COUNTS}
    FROM windows CROSS JOIN (SELECT DISTINCT itemid FROM timely) items
    LEFT JOIN timely ON timely.itemid = items.itemid AND timely.delivered_on <= windows.delivered_on
        AND timestamp::DATE > latest - 7
    GROUP BY ALL
)
FROM counted
QUALIFY [event_count, views, adds, sales]
    <> lag([event_count, views, adds, sales], 1, [0, 0, 0, 0]) OVER (PARTITION BY itemid ORDER BY delivered_on)
"""
