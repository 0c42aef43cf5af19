"""DuckDB reference queries that define the expected output of each batch job over the raw tables.

The tests compare each job's output with its reference query. The queries use straightforward SQL, such as a single
window over all of a visitor's events, so they validate the jobs' distributed implementations independently.
"""

from tillwise.sources.duckdb_sql import (
    CLEAN_CATEGORIES,
    CLEAN_EVENTS,
    CLEAN_PROPERTIES,
    MERGED_EVENTS,
)

EVENT_COUNTS = """
    count(*) FILTER (event = 'view') AS views,
    count(*) FILTER (event = 'addtocart') AS adds,
    count(*) FILTER (event = 'transaction') AS sales
"""

# Exploration

TIMED_RAW_EVENTS = """
SELECT *, epoch_ms(timestamp) AS instant FROM (FROM raw_events WHERE timestamp BETWEEN 0 AND 9223372036854)
"""

RAW_EVENT_OVERVIEW = f"""
SELECT count(*) AS event_rows,
       (SELECT min(instant)::DATE FROM ({TIMED_RAW_EVENTS})) AS date_min,
       (SELECT max(instant)::DATE FROM ({TIMED_RAW_EVENTS})) AS date_max,
       count(DISTINCT visitorid) AS unique_visitors, count(DISTINCT itemid) AS unique_items
FROM raw_events
"""

DAILY_EVENT_VOLUME = f"""
WITH counts AS (SELECT instant::DATE AS date, count(*) AS event_count FROM ({TIMED_RAW_EVENTS}) GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counts)
SELECT date, coalesce(event_count, 0) AS event_count FROM calendar LEFT JOIN counts USING (date)
"""

HOUR_WEEKDAY_MATRIX = f"""
SELECT range::INT AS hour,
       count(*) FILTER (isodow(instant) = 1) AS mon, count(*) FILTER (isodow(instant) = 2) AS tue,
       count(*) FILTER (isodow(instant) = 3) AS wed, count(*) FILTER (isodow(instant) = 4) AS thu,
       count(*) FILTER (isodow(instant) = 5) AS fri, count(*) FILTER (isodow(instant) = 6) AS sat,
       count(*) FILTER (isodow(instant) = 7) AS sun
FROM range(24) LEFT JOIN (FROM ({TIMED_RAW_EVENTS}) WHERE visitorid IS NOT NULL) ON hour(instant) = range
GROUP BY ALL
"""

VISITOR_SIZES = "SELECT count(*) AS size FROM raw_events WHERE visitorid IS NOT NULL GROUP BY visitorid HAVING size > 1"

VISITOR_ACTIVITY_STATS = f"""
SELECT count(*) AS visitors, avg(size) AS mean_events, quantile_cont(size, 0.5) AS median_events,
       quantile_cont(size, 0.95) AS p95_events, quantile_cont(size, 0.99) AS p99_events,
       count(*) FILTER (size < 5) AS short_visitors, count(*) FILTER (size BETWEEN 5 AND 15) AS medium_visitors,
       count(*) FILTER (size > 15) AS long_visitors
FROM ({VISITOR_SIZES})
"""

VISITOR_ACTIVITY_HISTOGRAM = f"""
WITH sizes AS ({VISITOR_SIZES}),
bins AS (
    SELECT range::INT AS bin, round(2 + (high - 2) * range / 14, 10) AS lower_edge,
           round(2 + (high - 2) * (range + 1) / 14, 10) AS upper_edge
    FROM range(14), (SELECT round(quantile_cont(size, 0.99), 6) AS high FROM sizes) WHERE high > 2
)
SELECT bins.*, count(size) AS visitors
FROM bins LEFT JOIN sizes ON size >= lower_edge AND (size < upper_edge OR (bin = 13 AND size = upper_edge))
GROUP BY ALL
"""

EVENT_GAPS = f"""
SELECT (timestamp - lag(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp)) / 1000 AS seconds
FROM ({TIMED_RAW_EVENTS}) WHERE visitorid IS NOT NULL QUALIFY seconds IS NOT NULL
"""

EVENT_GAP_STATS = f"""
SELECT count(*) AS gaps, median(seconds) AS median_seconds, count(*) FILTER (seconds <= 60) AS quick_gaps,
       count(*) FILTER (seconds > 60 AND seconds <= 300) AS active_gaps,
       count(*) FILTER (seconds > 300) AS comparison_gaps, 100 * quick_gaps / nullif(gaps, 0) AS within_minute_pct
FROM ({EVENT_GAPS})
"""

EVENT_GAP_HISTOGRAM = f"""
SELECT lower_seconds, upper_seconds, count(seconds) AS gaps
FROM (VALUES (0, 60), (60, 300), (300, 600), (600, 900), (900, 1200), (1200, 1800)) bins(lower_seconds, upper_seconds)
LEFT JOIN ({EVENT_GAPS})
ON seconds >= lower_seconds AND (seconds < upper_seconds OR (seconds = 1800 AND upper_seconds = 1800))
GROUP BY ALL
"""

EVENT_BREAKDOWN = f"""
WITH events AS ({CLEAN_EVENTS})
SELECT 'event' AS dimension, event AS bucket, count(*) AS event_count FROM events GROUP BY 2
UNION ALL SELECT 'date', strftime(timestamp, '%Y-%m-%d'), count(*) FROM events GROUP BY 2
UNION ALL SELECT 'hour', strftime(timestamp, '%H'), count(*) FROM events GROUP BY 2
"""

ITEM_COVERAGE_CURVE = f"""
SELECT itemid, event_count, row_number() OVER by_rank AS item_rank,
       sum(event_count) OVER by_rank / sum(event_count) OVER () AS cumulative_share
FROM (SELECT itemid, count(*) AS event_count FROM ({CLEAN_EVENTS}) GROUP BY ALL)
WINDOW by_rank AS (ORDER BY event_count DESC, itemid)
"""

TOP_ITEMS = f"""
SELECT item_rank::INT AS item_rank, itemid, event_count FROM ({ITEM_COVERAGE_CURVE}) WHERE item_rank <= 15
"""

LONG_TAIL_SUMMARY = f"""
SELECT count(*) AS total_items,
       min(item_rank) FILTER (cumulative_share >= 0.5) AS items_for_50,
       min(item_rank) FILTER (cumulative_share >= 0.8) AS items_for_80,
       min(item_rank) FILTER (cumulative_share >= 0.9) AS items_for_90,
       max(cumulative_share) FILTER (item_rank <= 10) AS top_10_share,
       max(cumulative_share) FILTER (item_rank <= 100) AS top_100_share
FROM ({ITEM_COVERAGE_CURVE})
"""

CLEAN_LAYER_PROFILE = f"""
WITH filled AS (
    SELECT 'events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ({CLEAN_EVENTS})
    UNION ALL BY NAME
    SELECT 'properties' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ({CLEAN_PROPERTIES})
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ({CLEAN_CATEGORIES})
)
SELECT table_name, column_name, row_count, (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
       row_count - present AS null_count, 100 * null_count / nullif(row_count, 0) AS missing_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
"""

# Catalog

ITEM_ATTRIBUTES = f"""
SELECT itemid, arg_max(value, timestamp) FILTER (property = 'price') AS price,
       try_cast(trunc(arg_max(value, timestamp) FILTER (property = 'categoryid')) AS BIGINT) AS categoryid
FROM ({CLEAN_PROPERTIES}) WHERE property IN ('price', 'categoryid') GROUP BY itemid
"""

EVENTS_ASOF_ATTRIBUTES = f"""
WITH properties AS ({CLEAN_PROPERTIES})
SELECT e.*, p.value AS price, try_cast(trunc(c.value) AS BIGINT) AS categoryid
FROM ({CLEAN_EVENTS}) e
ASOF LEFT JOIN (FROM properties WHERE property = 'price') p ON p.itemid = e.itemid AND p.timestamp <= e.timestamp
ASOF LEFT JOIN (FROM properties WHERE property = 'categoryid') c ON c.itemid = e.itemid AND c.timestamp <= e.timestamp
"""

CATEGORY_PATHS = f"""
WITH RECURSIVE tree AS ({CLEAN_CATEGORIES}),
reached AS (
    SELECT categoryid, if(parentid = -1, 'ok', 'orphan') AS status, [categoryid] AS path
    FROM tree WHERE parentid = -1 OR parentid NOT IN (SELECT categoryid FROM tree)
    UNION ALL
    SELECT tree.categoryid, status, list_append(path, tree.categoryid)
    FROM reached JOIN tree ON tree.parentid = reached.categoryid AND tree.parentid <> -1
)
SELECT categoryid, coalesce(status, 'cycle') AS status, path[1] AS root_id, (len(path) - 1)::INT AS depth, path
FROM tree LEFT JOIN reached USING (categoryid)
"""

CATEGORY_SUBTREE_ROLLUP = f"""
SELECT ancestor AS categoryid, count(DISTINCT member) AS subtree_categories, count(DISTINCT itemid) AS active_items,
       {EVENT_COUNTS}
FROM (SELECT categoryid AS member, unnest(path) AS ancestor FROM ({CATEGORY_PATHS}))
LEFT JOIN (FROM ({CLEAN_EVENTS}) JOIN ({ITEM_ATTRIBUTES}) USING (itemid)) events ON events.categoryid = member
GROUP BY ancestor
"""

CATALOG_INTEGRITY_CHECK = f"""
WITH events AS ({CLEAN_EVENTS}), tree AS ({CLEAN_CATEGORIES}),
items AS (FROM (SELECT DISTINCT itemid FROM events) LEFT JOIN ({ITEM_ATTRIBUTES}) USING (itemid)),
checks AS (
    SELECT 'item_without_price' AS check_name, count(*) AS checked, count(*) - count(price) AS failed FROM items
    UNION ALL SELECT 'item_without_category', count(*), count(*) - count(categoryid) FROM items
    UNION ALL SELECT 'category_not_in_tree', count(*), count(*) FILTER (categoryid NOT IN (SELECT categoryid FROM tree))
              FROM items WHERE categoryid IS NOT NULL
    UNION ALL SELECT 'parent_not_in_tree', count(*), count(*) FILTER (parentid NOT IN (SELECT categoryid FROM tree))
              FROM tree WHERE parentid <> -1
    UNION ALL SELECT 'purchase_without_order', count(*), count(*) - count(transactionid)
              FROM events WHERE event = 'transaction'
)
SELECT *, failed = 0 AS passed FROM checks
"""

# Sessions and visitor filters

SESSIONIZED_EVENTS = f"""
WITH marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER by_time > INTERVAL 30 MINUTE, true) AS opens
    FROM ({CLEAN_EVENTS}) WINDOW by_time AS (PARTITION BY visitorid ORDER BY timestamp)
),
numbered AS (
    SELECT * EXCLUDE (opens), count(*) FILTER (opens) OVER (PARTITION BY visitorid ORDER BY timestamp) AS session_no
    FROM marked
)
SELECT *, min(timestamp) OVER (PARTITION BY visitorid, session_no) AS session_start FROM numbered
"""

SESSION_SUMMARIES = f"""
SELECT visitorid, session_start, max(timestamp) AS session_end, count(*) AS event_count, {EVENT_COUNTS}
FROM ({SESSIONIZED_EVENTS}) GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM = f"""
WITH sizes AS (SELECT event_count AS size FROM ({SESSION_SUMMARIES})),
kept AS (FROM sizes WHERE size <= (SELECT round(quantile_cont(size, 0.95), 6) FROM sizes)),
ends AS (
    SELECT if(min(size) = max(size), 0.5, 0)::DOUBLE AS margin, min(size) - margin AS low, max(size) + margin AS high
    FROM kept HAVING count(*) > 0
),
bins AS (
    SELECT range::INT AS bin, round(low + (high - low) * range / 30, 10) AS lower_edge,
           round(low + (high - low) * (range + 1) / 30, 10) AS upper_edge
    FROM range(30), ends
)
SELECT bins.*, count(size) AS sessions
FROM bins LEFT JOIN kept ON size >= lower_edge AND (size < upper_edge OR bin = 29)
GROUP BY ALL
"""

SESSION_FUNNEL = f"""
SELECT count(*) AS sessions, count(*) FILTER (views > 0) AS with_view, count(*) FILTER (adds > 0) AS with_cart,
       count(*) FILTER (views > 0 AND adds > 0) AS view_and_cart,
       count(*) FILTER (adds > 0 AND sales > 0) AS cart_and_purchase,
       view_and_cart / nullif(sessions, 0) AS view_cart_rate,
       cart_and_purchase / nullif(sessions, 0) AS cart_purchase_rate,
       view_and_cart / nullif(with_view, 0) AS cart_given_view,
       cart_and_purchase / nullif(with_cart, 0) AS purchase_given_cart
FROM ({SESSION_SUMMARIES})
"""

SESSION_SEQUENCES = f"""
SELECT visitorid, session_no, event_count, len(item_seq)::INT AS seq_length, item_seq,
       [floor((moment - moments[1]) / 60000) FOR moment IN moments] AS time_seq
FROM (
    SELECT visitorid, session_no, count(*) AS event_count, list(itemid ORDER BY timestamp, itemid)[-50:] AS item_seq,
           list(epoch_ms(timestamp) ORDER BY timestamp)[-50:] AS moments
    FROM ({SESSIONIZED_EVENTS}) GROUP BY ALL
)
"""

EVENTS_WITHOUT_BOTS = f"""
SELECT *, count(*) OVER (PARTITION BY visitorid, timestamp::DATE) AS day_events
FROM ({CLEAN_EVENTS}) QUALIFY day_events <= 10000
"""

ELIGIBLE_EVENTS = f"""
SELECT events.*, categoryid, count(*) OVER (PARTITION BY visitorid) AS visitor_events
FROM ({CLEAN_EVENTS}) events JOIN ({ITEM_ATTRIBUTES}) USING (itemid)
WHERE categoryid IS NOT NULL QUALIFY visitor_events >= 5
"""

# Features

ITEM_DAY_COUNTS = f"SELECT itemid, timestamp::DATE AS date, {EVENT_COUNTS} FROM ({CLEAN_EVENTS}) GROUP BY ALL"

SUMS_OVER_ROWS = ", ".join(
    f"(sum({metric}) OVER (by_day ROWS {size - 1} PRECEDING))::BIGINT AS {metric}_sum_{size}d"
    for size in (3, 7, 14, 30, 60)
    for metric in ("views", "adds", "sales")
)

FORECAST_FEATURES = f"""
WITH counts AS ({ITEM_DAY_COUNTS}),
rolled AS (
    SELECT own.*, price, categoryid, {SUMS_OVER_ROWS},
           lag(sales, 1, 0) OVER by_day AS sales_lag_1d, lag(sales, 7, 0) OVER by_day AS sales_lag_7d,
           lag(sales, 14, 0) OVER by_day AS sales_lag_14d,
           coalesce((SELECT sales FROM counts WHERE itemid = own.itemid AND date = own.date - 7), 0) AS sales_lag_dow,
           adds_sum_7d / nullif(views_sum_7d, 0) AS ctr_7d, sales_sum_7d / nullif(views_sum_7d, 0) AS buyrate_7d
    FROM counts own LEFT JOIN ({ITEM_ATTRIBUTES}) USING (itemid)
    WINDOW by_day AS (PARTITION BY itemid ORDER BY date)
)
SELECT *,
       if(categoryid IS NULL, NULL, (coalesce(ctr_7d, 0) + 10 * avg(coalesce(ctr_7d, 0)) OVER peers) / 11) AS ctr_sm_7d,
       if(categoryid IS NULL, NULL, (coalesce(buyrate_7d, 0) + 10 * avg(coalesce(buyrate_7d, 0)) OVER peers) / 11)
           AS buyrate_sm_7d,
       if(categoryid IS NULL, NULL, sum(sales_sum_7d) OVER (PARTITION BY categoryid, date))::BIGINT AS cat_sales_7d,
       if(categoryid IS NULL, NULL, (sales_sum_7d + 5 * avg(sales_sum_7d) OVER peers) / 6) AS sales_sm_7d,
       (price - lag(price, 7) OVER by_day) / nullif(lag(price, 7) OVER by_day, 0) AS price_pct_chg_7d,
       (isodow(date) > 5)::INT AS is_weekend, weekofyear(date)::INT AS weekofyear, month(date)::INT AS month,
       dayofyear(date)::INT AS day_of_year,
       {", ".join(f"(isodow(date) = {day + 1})::INT AS dow_{day}" for day in range(7))},
       coalesce((SELECT sales FROM counts WHERE itemid = rolled.itemid AND date = rolled.date + 7), 0) AS target_next7
FROM rolled
WINDOW by_day AS (PARTITION BY itemid ORDER BY date), peers AS (PARTITION BY categoryid)
"""

PAST_ONLY_SMOOTHING = f"""
SELECT itemid, date, categoryid,
       if(categoryid IS NULL, NULL, (ctr + 10 * avg(ctr) OVER so_far) / 11) AS ctr_sm_7d,
       if(categoryid IS NULL, NULL, (buyrate + 10 * avg(buyrate) OVER so_far) / 11) AS buyrate_sm_7d,
       if(categoryid IS NULL, NULL, (sales_sum_7d + 5 * avg(sales_sum_7d) OVER so_far) / 6) AS sales_sm_7d
FROM (SELECT *, coalesce(ctr_7d, 0) AS ctr, coalesce(buyrate_7d, 0) AS buyrate FROM ({FORECAST_FEATURES}))
WINDOW so_far AS (PARTITION BY categoryid ORDER BY date)
"""

SUMS_OVER_DAYS = ", ".join(
    f"(sum(other.{metric}) FILTER (own.date - other.date BETWEEN 0 AND {size - 1}))::BIGINT AS {metric}_cal_{size}d"
    for size in (3, 7, 14, 30, 60)
    for metric in ("views", "adds", "sales")
)

CALENDAR_WINDOW_FEATURES = f"""
WITH counts AS ({ITEM_DAY_COUNTS})
SELECT itemid, own.date, {SUMS_OVER_DAYS},
       sum(if(other.date = own.date - 1, other.sales, 0))::BIGINT AS sales_ago_1d,
       sum(if(other.date = own.date - 7, other.sales, 0))::BIGINT AS sales_ago_7d,
       sum(if(other.date = own.date - 14, other.sales, 0))::BIGINT AS sales_ago_14d,
       sum(if(other.date - own.date BETWEEN 1 AND 7, other.sales, 0))::BIGINT AS target_next7_sum
FROM counts own JOIN counts other USING (itemid) GROUP BY ALL
"""

ITEM_CONVERSION_AND_SHARE = f"""
SELECT itemid, date, categoryid, views, adds, sales, sales / nullif(views, 0) AS conversion_rate,
       if(categoryid IS NULL, NULL, sales / nullif(sum(sales) OVER (PARTITION BY categoryid, date), 0))
           AS category_share
FROM ({ITEM_DAY_COUNTS}) LEFT JOIN ({ITEM_ATTRIBUTES}) USING (itemid)
"""

DAILY_PRICE_CHANGES = f"""
WITH priced AS (
    SELECT d.itemid, date, arg_max(value, timestamp) AS price
    FROM ({ITEM_DAY_COUNTS}) d
    LEFT JOIN (FROM ({CLEAN_PROPERTIES}) WHERE property = 'price') p ON p.itemid = d.itemid AND timestamp::DATE <= date
    GROUP BY ALL
)
SELECT *, lag(price, 7) OVER (PARTITION BY itemid ORDER BY date) AS price_lag_7d,
       (price - price_lag_7d) / nullif(price_lag_7d, 0) AS price_pct_chg_7d
FROM priced
"""

DEMAND_SAMPLES = f"""
WITH counts AS ({ITEM_DAY_COUNTS})
SELECT own.itemid, own.date, later.sales AS target_next7, own.recent_sales
FROM (SELECT *, (sum(sales) OVER (PARTITION BY itemid ORDER BY date ROWS 6 PRECEDING))::DOUBLE AS recent_sales
      FROM counts) own
JOIN counts later ON later.itemid = own.itemid AND later.date = own.date + 7 AND later.sales > 0
"""

DEMAND_HOLDOUT_SPLIT = f"""
SELECT itemid, date, target_next7, if(date < max(date) OVER () - 7, 'train', 'validation') AS split,
       if(split = 'train', greatest(recent_sales, 0.1), NULL) AS weight
FROM ({DEMAND_SAMPLES})
"""

DEMAND_TIME_FOLDS = f"""
WITH samples AS (
    SELECT *, dense_rank() OVER (ORDER BY date) AS date_no, count(DISTINCT date) OVER () AS dates
    FROM ({DEMAND_SAMPLES})
),
in_folds AS (
    SELECT *, if(date_no <= dates - (6 - fold) * (dates // 6), 'train', 'validation') AS role
    FROM samples, range(1, 6) folds(fold) WHERE dates >= 6 AND date_no <= dates - (5 - fold) * (dates // 6)
)
SELECT fold::INT AS fold, itemid, date, copy_no::INT AS copy_no, role, target_next7, ln(1 + target_next7) AS log_target,
       if(role = 'train', greatest(recent_sales, 0.5), NULL) AS weight
FROM in_folds, range(1, 4) copies(copy_no) WHERE copy_no = 1 OR (role = 'train' AND target_next7 <= 5)
"""

# Sequences

ITEM_INDEX = f"""
SELECT itemid, row_number() OVER (ORDER BY min(place)) AS item_idx
FROM (SELECT itemid, row_number() OVER (ORDER BY visitorid, timestamp, itemid) AS place FROM ({CLEAN_EVENTS}))
GROUP BY itemid
"""

CATEGORY_INDEX = f"""
SELECT categoryid, row_number() OVER (ORDER BY categoryid) AS cat_idx, count(itemid) AS items
FROM ({CLEAN_CATEGORIES}) LEFT JOIN ({ITEM_ATTRIBUTES}) USING (categoryid) GROUP BY categoryid
"""

SEQUENCE_STEPS = f"""
SELECT visitorid, timestamp, itemid, row_number() OVER (PARTITION BY visitorid ORDER BY timestamp, itemid) AS step,
       count(*) OVER (PARTITION BY visitorid) AS steps
FROM (FROM ({CLEAN_EVENTS})
      QUALIFY row_number() OVER (PARTITION BY visitorid ORDER BY timestamp DESC, itemid DESC) <= 50)
"""

RECO_SEQUENCES = f"""
SELECT visitorid, count(*)::INT AS seq_length, list(item_idx ORDER BY step) AS item_seq,
       list(coalesce(cat_idx, 0)::INT ORDER BY step) AS cat_seq,
       list(floor((epoch_ms(timestamp) - epoch_ms(started)) / 60000) ORDER BY step) AS time_seq
FROM (SELECT *, min(timestamp) OVER (PARTITION BY visitorid) AS started FROM ({SEQUENCE_STEPS}))
JOIN ({ITEM_INDEX}) USING (itemid)
LEFT JOIN ({ITEM_ATTRIBUTES}) USING (itemid)
LEFT JOIN ({CATEGORY_INDEX}) USING (categoryid)
GROUP BY visitorid
"""

SEQUENCE_KPIS = f"""
SELECT steps::INT AS seq_length, count(*) AS sequences, (sum(count(*)) OVER ())::BIGINT AS total_sequences,
       (sum(sum(steps)) OVER ())::BIGINT AS total_interactions, total_interactions / total_sequences AS avg_length
FROM ({SEQUENCE_STEPS}) WHERE step = 1 GROUP BY steps
"""

TRENDING_ITEMS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, itemid))::INT AS item_rank, itemid, 'Item ' || itemid AS label,
       count(*) AS occurrences
FROM ({SEQUENCE_STEPS}) GROUP BY itemid QUALIFY item_rank <= 10
"""

NEXT_ITEM_PAIRS = f"""
WITH samples AS (
    SELECT visitorid, list(item_idx ORDER BY step)[:-2] AS history, arg_max(item_idx, step) AS label
    FROM ({SEQUENCE_STEPS}) JOIN ({ITEM_INDEX}) USING (itemid) WHERE steps >= 2 GROUP BY visitorid
)
SELECT visitorid, history, len(history)::INT AS history_length,
       list_resize([]::BIGINT[], max(len(history)) OVER () - len(history), 0) || history AS padded_history, label
FROM samples
"""

NEXT_ITEM_PREFIX_PAIRS = f"""
WITH steps AS ({SEQUENCE_STEPS})
SELECT own.visitorid, own.step::INT AS label_position, list(earlier.itemid ORDER BY earlier.step) AS history,
       own.itemid AS label
FROM steps own JOIN steps earlier ON earlier.visitorid = own.visitorid AND earlier.step < own.step GROUP BY ALL
"""

# Related items

PAIRS_OF_STEPS = """
SELECT anchor.itemid, other.itemid AS other_item,
       sum(if(other.step > anchor.step, 2, 1) / (abs(other.step - anchor.step) + 1)) AS weight,
       count(DISTINCT visitorid) AS shared_sequences
FROM (SELECT visitorid, itemid, min(step) AS step FROM steps GROUP BY ALL) anchor
JOIN steps other USING (visitorid) WHERE other.itemid <> anchor.itemid GROUP BY ALL
"""

TRANSITIONS_OF_STEPS = """
SELECT own.itemid, following.itemid AS next_item, count(*) AS transitions
FROM steps own JOIN steps following ON following.visitorid = own.visitorid AND following.step = own.step + 1
GROUP BY ALL
"""

COOCCURRENCE_MATRIX = f"WITH steps AS ({SEQUENCE_STEPS}) {PAIRS_OF_STEPS}"

COOCCURRENCE_RECS = f"""
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY round(weight, 6) DESC, other_item))::INT AS rec_rank,
       other_item AS rec_item, weight, least(100 * weight / holders, 100) AS confidence,
       CASE WHEN round(confidence, 6) > 70 THEN 'high' WHEN round(confidence, 6) > 40 THEN 'medium'
            ELSE 'low' END AS band
FROM ({COOCCURRENCE_MATRIX})
JOIN (SELECT itemid, count(DISTINCT visitorid) AS holders FROM ({SEQUENCE_STEPS}) GROUP BY ALL) USING (itemid)
QUALIFY rec_rank <= 5
"""

VISITOR_LAST_ITEM_RECS = f"""
SELECT visitorid, itemid AS last_item, rec_rank, rec_item, confidence, band
FROM ({SEQUENCE_STEPS}) JOIN ({COOCCURRENCE_RECS}) USING (itemid) WHERE step = steps
"""

DIVERSIFIED_RECS = f"""
WITH allowed AS (
    SELECT pairs.itemid, other_item AS rec_item, categoryid AS rec_category, weight
    FROM ({COOCCURRENCE_MATRIX}) pairs LEFT JOIN ({ITEM_ATTRIBUTES}) partner ON partner.itemid = other_item
    QUALIFY categoryid IS NULL
        OR row_number() OVER (PARTITION BY pairs.itemid, categoryid ORDER BY round(weight, 6) DESC, other_item) <= 2
)
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY round(weight, 6) DESC, rec_item))::INT AS rec_rank,
       rec_item, rec_category, weight
FROM allowed QUALIFY rec_rank <= 5
"""

TRANSITION_RECS = f"""
WITH steps AS ({SEQUENCE_STEPS})
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY transitions DESC, next_item))::INT AS rec_rank,
       next_item, transitions, transitions / sum(transitions) OVER (PARTITION BY itemid) AS probability
FROM ({TRANSITIONS_OF_STEPS}) QUALIFY rec_rank <= 20
"""

RECOMMENDER_RANKING_METRICS = f"""
WITH all_steps AS ({SEQUENCE_STEPS}), steps AS (FROM all_steps WHERE step < steps),
samples AS (
    SELECT any_value(itemid) FILTER (step = steps - 1) AS itemid, any_value(itemid) FILTER (step = steps) AS label
    FROM all_steps WHERE steps >= 2 GROUP BY visitorid
),
popular AS (
    SELECT itemid AS label, row_number() OVER (ORDER BY count(*) DESC, itemid) AS popularity FROM steps GROUP BY itemid
),
successors AS (
    SELECT itemid, next_item AS label,
           row_number() OVER (PARTITION BY itemid ORDER BY transitions DESC, next_item) AS transition
    FROM ({TRANSITIONS_OF_STEPS})
),
partners AS (
    SELECT itemid, other_item AS label,
           row_number() OVER (PARTITION BY itemid ORDER BY round(weight, 6) DESC, other_item) AS cooccurrence
    FROM ({PAIRS_OF_STEPS})
),
places AS (
    FROM samples LEFT JOIN popular USING (label)
    LEFT JOIN successors USING (itemid, label) LEFT JOIN partners USING (itemid, label)
),
by_model AS (
    SELECT model, label,
           CASE model WHEN 'popularity' THEN popularity WHEN 'transition' THEN transition ELSE cooccurrence END AS place
    FROM (VALUES ('popularity'), ('transition'), ('cooccurrence')) models(model) LEFT JOIN places ON true
)
SELECT model, count(label) AS samples, count(*) FILTER (place <= 20) AS hits, hits / nullif(samples, 0) AS hit_rate,
       sum(if(place <= 20, 1 / log2(place + 1), 0)) / nullif(samples, 0) AS ndcg,
       hit_rate >= 0.35 AND ndcg >= 0.14 AS passed
FROM by_model GROUP BY model
"""

# Sales

BOOKINGS = "SELECT * FROM daily_ledger WHERE itemid IS NOT NULL AND date IS NOT NULL AND isfinite(sales)"

BUSINESS_INSIGHTS = f"""
WITH bookings AS ({BOOKINGS}),
days AS (SELECT date, sum(sales) AS total, row_number() OVER (ORDER BY date) - 1 AS step FROM bookings GROUP BY date),
best AS (FROM days ORDER BY round(total, 2) DESC, date LIMIT 1),
worst AS (FROM days ORDER BY round(total, 2), date LIMIT 1),
category AS (
    SELECT categoryid, sum(sales) AS total FROM bookings WHERE categoryid IS NOT NULL
    GROUP BY categoryid ORDER BY round(total, 2) DESC, categoryid LIMIT 1
),
item AS (
    SELECT itemid, sum(sales) AS total FROM bookings GROUP BY itemid ORDER BY round(total, 2) DESC, itemid LIMIT 1
),
line AS (SELECT regr_slope(total, step) AS slope FROM days HAVING count(*) > 1)
SELECT count(*) AS ledger_rows, sum(sales) AS total_sales, avg(sales) AS avg_sale,
       count(DISTINCT itemid) AS active_items, count(DISTINCT categoryid) AS categories,
       (SELECT avg(total) FROM days) AS avg_daily_sales,
       (SELECT date FROM best) AS best_day, (SELECT total FROM best) AS best_day_sales,
       (SELECT date FROM worst) AS worst_day, (SELECT total FROM worst) AS worst_day_sales,
       (SELECT categoryid FROM category) AS top_category, (SELECT total FROM category) AS top_category_sales,
       (SELECT itemid FROM item) AS top_item, (SELECT total FROM item) AS top_item_sales,
       (SELECT slope FROM line) AS trend_slope, (SELECT if(slope > 0, 'growing', 'declining') FROM line) AS trend
FROM bookings
"""

DAILY_SALES_TREND = f"""
SELECT *, avg(sales) OVER (ORDER BY date ROWS 6 PRECEDING) AS moving_avg_7
FROM (SELECT date, sum(sales) AS sales FROM ({BOOKINGS}) GROUP BY date)
"""

LEDGER_FILTER_CHOICES = f"""
SELECT DISTINCT categoryid, 'Category ' || categoryid AS label, min(date) OVER () AS first_date,
       max(date) OVER () AS last_date
FROM ({BOOKINGS}) QUALIFY categoryid IS NOT NULL
"""

FILTERED_CATEGORY_RANKING = f"""
SELECT categoryid, 'Category ' || categoryid AS label, sum(sales) AS total_sales, count(*) AS ledger_rows,
       avg(sales) AS avg_sale, count(DISTINCT itemid) AS active_items,
       row_number() OVER (ORDER BY round(sum(sales), 2) DESC, categoryid) AS sales_rank
FROM ({BOOKINGS})
WHERE date BETWEEN DATE '2024-12-01' AND DATE '2025-02-28' AND categoryid IS NOT NULL
  AND (categoryid IN (SELECT categoryid FROM raw_categories) OR (SELECT count(categoryid) FROM raw_categories) = 0)
GROUP BY categoryid
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT categoryid,
       (row_number() OVER (PARTITION BY categoryid ORDER BY round(sum(sales), 2) DESC, itemid))::INT AS sales_rank,
       itemid, sum(sales) AS total_sales
FROM ({BOOKINGS}) WHERE categoryid IS NOT NULL GROUP BY categoryid, itemid QUALIFY sales_rank <= 5
"""

NAMED_ITEM_PERFORMANCE = f"""
WITH totals AS (
    SELECT itemid, first(categoryid ORDER BY date DESC, categoryid) FILTER (categoryid IS NOT NULL) AS categoryid,
           sum(sales) AS total_sales, count(*) AS ledger_rows, avg(sales) AS avg_sale
    FROM ({BOOKINGS}) GROUP BY itemid
)
SELECT itemid,
       coalesce((SELECT min(nullif(trim(item_name, ' '), '')) FROM product_mapping WHERE item_id = itemid),
                itemid::VARCHAR) AS item_name,
       categoryid,
       coalesce((SELECT min(nullif(trim(category_name, ' '), '')) FROM product_mapping WHERE category_id = categoryid),
                categoryid::VARCHAR) AS category_name,
       total_sales, ledger_rows, avg_sale, row_number() OVER (ORDER BY round(total_sales, 2) DESC, itemid) AS sales_rank
FROM totals
"""

RECENT_ITEM_DAYS = f"""
SELECT itemid, date, sum(sales) AS sales, row_number() OVER (PARTITION BY itemid ORDER BY date DESC) AS recency
FROM ({BOOKINGS}) GROUP BY itemid, date
"""

RECENT_CATEGORY_DAYS = f"""
SELECT categoryid, date, sum(sales) AS sales, row_number() OVER (PARTITION BY categoryid ORDER BY date DESC) AS recency
FROM ({BOOKINGS}) WHERE categoryid IS NOT NULL GROUP BY categoryid, date
"""

PROJECTION_TEMPLATE = """
SELECT {key}, horizon::INT AS horizon, last_date + horizon::INT AS date, if(raw < 1e-9, 0, raw) AS forecast
FROM (
    SELECT *, level * (1 + {wave} * sin(2 * pi() * (horizon - 1) / 7))
                    * if(level > 0, 1 + 0.1 * horizon * trend / level, 1) AS raw
    FROM range(1, 15) horizons(horizon), (
        SELECT {key}, max(date) AS last_date, avg(sales) AS level,
               (arg_max(sales, date) - arg_min(sales, date)) / greatest(count(*) - 1, 1) AS trend
        FROM ({days}) WHERE recency <= 14 GROUP BY ALL
    )
)
"""

ITEM_FORECAST_14D = PROJECTION_TEMPLATE.format(
    key="itemid", wave=0.15, days=RECENT_ITEM_DAYS
)

CATEGORY_FORECAST_14D = PROJECTION_TEMPLATE.format(
    key="categoryid", wave=0.2, days=RECENT_CATEGORY_DAYS
)

ITEM_SALES_CHART = f"""
SELECT itemid, date, 'booked' AS kind, sum(sales) AS sales, sum(forecast) FILTER (isfinite(forecast)) AS forecast
FROM ({BOOKINGS}) GROUP BY itemid, date
UNION ALL SELECT itemid, date, 'projected', NULL, forecast FROM ({ITEM_FORECAST_14D})
"""

GROWTH_PCT = """
    if(current_avg > 0 AND abs(100 * (future_avg - current_avg) / current_avg) >= 1e-9,
       100 * (future_avg - current_avg) / current_avg, 0) AS growth_pct
"""

ITEM_DEEP_DIVE = f"""
SELECT *, {GROWTH_PCT}
FROM (SELECT itemid, sum(sales) AS total_sales, avg(sales) AS avg_sale, count(*) AS ledger_rows
      FROM ({BOOKINGS}) GROUP BY ALL)
JOIN (SELECT itemid, first(date ORDER BY round(sales, 2) DESC, date) AS peak_day,
             first(sales ORDER BY round(sales, 2) DESC, date) AS peak_sales,
             avg(sales) FILTER (recency <= 7) AS current_avg
      FROM ({RECENT_ITEM_DAYS}) GROUP BY ALL) USING (itemid)
JOIN (SELECT itemid, avg(forecast) AS future_avg FROM ({ITEM_FORECAST_14D}) GROUP BY ALL) USING (itemid)
"""

CATEGORY_DEEP_DIVE = f"""
SELECT *, {GROWTH_PCT}
FROM (SELECT categoryid, sum(sales) AS revenue, avg(sales) AS avg_sale, count(DISTINCT itemid) AS products,
             100 * sum(sales) / nullif(sum(sum(sales)) OVER (), 0) AS market_share_pct
      FROM ({BOOKINGS}) GROUP BY categoryid)
JOIN (SELECT categoryid, avg(sales) AS current_avg FROM ({RECENT_CATEGORY_DAYS}) WHERE recency <= 7 GROUP BY ALL)
    USING (categoryid)
JOIN (SELECT categoryid, avg(forecast) AS future_avg FROM ({CATEGORY_FORECAST_14D}) GROUP BY ALL) USING (categoryid)
"""

ITEM_FORECAST_BACKTEST = f"""
WITH marked AS (SELECT *, date < max(date) OVER () - 7 AS before_cut FROM ({BOOKINGS})),
earlier AS (FROM marked WHERE before_cut),
actual AS (SELECT itemid, date, sum(sales) AS sales FROM marked WHERE NOT before_cut GROUP BY ALL)
SELECT horizon, count(*) AS samples, avg(abs(sales - forecast)) AS mae,
       sum(abs(sales - forecast)) / nullif(sum(abs(sales)), 0) AS wmape
FROM ({ITEM_FORECAST_14D.replace("daily_ledger", "earlier")}) JOIN actual USING (itemid, date) GROUP BY horizon
"""

# Forecast quality

FORECAST_PAIRS = f"SELECT *, abs(sales - forecast) AS error FROM ({BOOKINGS}) WHERE isfinite(forecast)"

FORECAST_ACCURACY = f"""
SELECT count(*) AS samples, avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse,
       100 * avg(error / greatest(sales, 0.000001)) AS mape, sum(error) / nullif(sum(abs(sales)), 0) AS wmape,
       if(count(DISTINCT sales) = 1, 0, 1 - sum(error ** 2) / sum(deviation ** 2)) AS r2,
       CASE WHEN r2 > 0.8 THEN 'excellent' WHEN r2 > 0.6 THEN 'good' WHEN r2 > 0.4 THEN 'moderate'
            WHEN samples > 0 THEN 'poor' END AS quality
FROM (SELECT *, sales - avg(sales) OVER () AS deviation FROM ({FORECAST_PAIRS}))
"""

CATEGORY_FORECAST_GATE = f"""
SELECT categoryid, count(*) AS samples, avg(error) AS mae, sum(error) / nullif(sum(abs(sales)), 0) AS wmape,
       coalesce(wmape <= 0.1, false) AS passed
FROM ({FORECAST_PAIRS}) WHERE categoryid IS NOT NULL GROUP BY categoryid
"""

ACTUAL_VS_FORECAST_DAILY = """
SELECT if(grouping(categoryid) = 1, 'all', categoryid::VARCHAR) AS scope, date,
       coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS sales,
       coalesce(sum(forecast) FILTER (isfinite(forecast)), 0) AS forecast
FROM daily_ledger WHERE itemid IS NOT NULL AND date IS NOT NULL
GROUP BY GROUPING SETS ((date), (categoryid, date)) HAVING scope IS NOT NULL
"""

FORECAST_QUANTILE_CONFUSION = f"""
WITH pairs AS ({FORECAST_PAIRS}),
edges AS (
    SELECT list_distinct(quantile_cont(sales, [1 / 3, 2 / 3])) AS sales_thirds, min(sales) AS least_sales,
           list_distinct(quantile_cont(forecast, [1 / 3, 2 / 3])) AS forecast_thirds, min(forecast) AS least_forecast,
           quantile_cont(sales, [0.25, 0.5, 0.75]) AS quarters
    FROM pairs
)
SELECT 'tertile' AS scheme,
       len([edge FOR edge IN sales_thirds IF edge > least_sales AND edge < sales])::INT AS actual_bin,
       len([edge FOR edge IN forecast_thirds IF edge > least_forecast AND edge < forecast])::INT AS forecast_bin,
       count(*) AS samples
FROM pairs, edges GROUP BY 2, 3
UNION ALL
SELECT 'quartile', len([edge FOR edge IN quarters IF edge <= sales])::INT,
       len([edge FOR edge IN quarters IF edge <= forecast])::INT, count(*)
FROM pairs, edges GROUP BY 2, 3
"""

MAPE_BY_FORECAST_QUINTILE = f"""
WITH pairs AS ({FORECAST_PAIRS})
SELECT len([edge FOR edge IN edges IF edge <= forecast])::INT AS quintile, count(*) AS samples,
       count(*) FILTER (sales <> 0) AS nonzero_samples, 100 * avg(error / abs(sales)) FILTER (sales <> 0) AS mape
FROM pairs, (SELECT quantile_cont(forecast, [0.2, 0.4, 0.6, 0.8]) AS edges FROM pairs)
GROUP BY 1 HAVING samples >= 2 AND nonzero_samples > 0
"""

FORECAST_ERROR_HISTOGRAMS = f"""
WITH pairs AS ({FORECAST_PAIRS}),
ends AS (
    SELECT if(min(error) = max(error), 0.5, 0) AS margin, min(error) - margin AS low, max(error) + margin AS high,
           (max(error) + 1) / 0.001 AS ratio, median(error) AS median_error
    FROM pairs HAVING count(*) > 0
),
bins AS (
    SELECT 'linear' AS axis, range::INT AS bin, low + range * ((high - low) / 40) AS lower_edge,
           low + (range + 1) * ((high - low) / 40) AS upper_edge, range = 39 AS is_last, median_error
    FROM range(40), ends
    UNION ALL
    SELECT 'log', range::INT, 0.001 * ratio ** (range / 59), 0.001 * ratio ** ((range + 1) / 59),
           range = 58, median_error
    FROM range(59), ends
)
SELECT axis, bin, lower_edge, upper_edge, count(error) AS samples, median_error
FROM bins LEFT JOIN pairs ON error >= lower_edge AND (error < upper_edge OR is_last) GROUP BY ALL
"""

SALES_DRIFT = f"""
WITH pairs AS (SELECT *, date > max(date) OVER () - 30 AS recent FROM ({FORECAST_PAIRS})),
amounts AS (
    SELECT 'sales' AS measure, sales AS amount, recent FROM pairs
    UNION ALL SELECT 'forecast', forecast, recent FROM pairs
),
deciles AS (
    SELECT measure, quantile_cont(amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM amounts WHERE NOT recent GROUP BY measure
),
counts AS (
    SELECT measure, range::INT AS bin, count(*) FILTER (own_bin = range AND NOT recent) AS base_rows,
           count(*) FILTER (own_bin = range AND recent) AS recent_rows,
           greatest(base_rows / count(*) FILTER (NOT recent), 0.000001) AS base_share,
           greatest(recent_rows / count(*) FILTER (recent), 0.000001) AS recent_share
    FROM (SELECT *, len([edge FOR edge IN edges IF edge < amount]) AS own_bin
          FROM amounts JOIN deciles USING (measure)), range(10)
    GROUP BY measure, range
)
SELECT measure, bin, base_rows, recent_rows,
       sum((recent_share - base_share) * ln(recent_share / base_share)) OVER (PARTITION BY measure) AS psi
FROM counts
"""

CATEGORY_SALES_CHART = f"""
SELECT categoryid, 'booked' AS kind, date, 0 AS horizon,
       if(abs(sales) >= 1e-9, sales, 0) AS sales, if(abs(forecast) >= 1e-9, forecast, 0) AS forecast
FROM (
    SELECT categoryid, date, sum(sales) FILTER (isfinite(sales)) AS sales,
           sum(forecast) FILTER (isfinite(forecast)) AS forecast
    FROM daily_ledger WHERE itemid IS NOT NULL AND date IS NOT NULL AND categoryid IS NOT NULL GROUP BY ALL
)
UNION ALL SELECT categoryid, 'projected', date, horizon, NULL, forecast FROM ({CATEGORY_FORECAST_14D})
"""

COLD_START_RECS = f"""
WITH items AS (
    SELECT itemid, categoryid, row_number() OVER (ORDER BY coalesce(events, 0) DESC, itemid) AS place
    FROM (SELECT itemid, count(*) AS events FROM ({CLEAN_EVENTS}) GROUP BY ALL)
    FULL JOIN ({ITEM_ATTRIBUTES}) USING (itemid)
),
offers AS (
    SELECT itemid, rec_item, [1, rec_rank] AS turn FROM ({COOCCURRENCE_RECS})
    UNION ALL SELECT own.itemid, other.itemid, [2, other.place]
    FROM items own
    JOIN (FROM items QUALIFY row_number() OVER (PARTITION BY categoryid ORDER BY place) <= 20) other USING (categoryid)
    UNION ALL SELECT own.itemid, other.itemid, [3, other.place] FROM items own, items other WHERE other.place <= 20
)
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY min(turn)))::INT AS rec_rank, rec_item,
       ['cooccurrence', 'category', 'popular'][min(turn)[1]] AS source
FROM offers WHERE rec_item <> itemid GROUP BY itemid, rec_item QUALIFY rec_rank <= 5
"""

EXPLORED_SESSIONS = f"""
SELECT visitorid, session_no, seq_length, item_seq[:10] AS first_items, item_seq[-1] AS last_item,
       coalesce(rec_rank, 0) AS rec_rank, rec_item, confidence, band
FROM ({SESSION_SEQUENCES}) LEFT JOIN ({COOCCURRENCE_RECS}) ON itemid = item_seq[-1]
"""

NAMED_RELATED_ITEMS = f"""
WITH names AS (SELECT item_id, min(nullif(trim(item_name, ' '), '')) AS name FROM product_mapping GROUP BY ALL)
SELECT itemid, coalesce(own.name, itemid::VARCHAR) AS item_name, coalesce(rec_rank, 0) AS rec_rank, rec_item,
       coalesce(other.name, rec_item::VARCHAR) AS rec_name, confidence, band
FROM (SELECT DISTINCT itemid FROM daily_ledger WHERE itemid IS NOT NULL)
LEFT JOIN ({COOCCURRENCE_RECS}) USING (itemid)
LEFT JOIN names own ON own.item_id = itemid
LEFT JOIN names other ON other.item_id = rec_item
"""

DAILY_RECOMMENDER_SCORES = f"""
WITH replayed AS (
    SELECT timestamp::DATE AS date, itemid AS next_item, first_delivered_on IS NOT NULL AS is_new,
           lag(itemid) OVER (PARTITION BY visitorid ORDER BY timestamp, itemid, is_new) AS previous
    FROM ({MERGED_EVENTS})
),
lists AS ({TRANSITION_RECS})
SELECT date, count(*) - count(previous) AS cold_starts, count(previous) AS samples,
       count(previous) FILTER (previous NOT IN (SELECT itemid FROM lists)) AS unanswered, count(rec_rank) AS hits,
       hits / nullif(samples, 0) AS hit_rate, coalesce(sum(1 / log2(rec_rank + 1)), 0) / nullif(samples, 0) AS ndcg,
       hit_rate >= 0.35 AND ndcg >= 0.14 AS passed
FROM replayed LEFT JOIN lists ON lists.itemid = previous AND lists.next_item = replayed.next_item
WHERE is_new GROUP BY date
"""

VISITOR_JOURNEYS = f"""
SELECT visitorid, row_number() OVER journey AS event_no, timestamp, event, itemid, transactionid,
       (epoch_ms(timestamp) - epoch_ms(lag(timestamp) OVER journey)) / 1000 AS gap_seconds,
       count(*) OVER visitor AS visitor_events, count(*) FILTER (event = 'transaction') OVER visitor AS visitor_sales,
       min(timestamp) OVER visitor AS first_seen, max(timestamp) OVER visitor AS last_seen
FROM ({CLEAN_EVENTS})
WINDOW visitor AS (PARTITION BY visitorid),
       journey AS (PARTITION BY visitorid ORDER BY timestamp, itemid, event, transactionid NULLS FIRST)
"""

DAILY_ORDER_KPIS = f"""
SELECT timestamp::DATE AS date, {EVENT_COUNTS}, count(DISTINCT itemid) FILTER (sold) AS selling_items,
       count(*) FILTER (sold AND paid IS NULL) AS unpriced_sales, coalesce(sum(paid), 0) AS revenue,
       count(DISTINCT transactionid) FILTER (sold) AS orders,
       coalesce(sum(paid) FILTER (transactionid IS NOT NULL), 0) / nullif(orders, 0) AS avg_order_value
FROM (
    SELECT *, event = 'transaction' AS sold, if(sold AND isfinite(price), price, NULL) AS paid
    FROM ({EVENTS_ASOF_ATTRIBUTES})
)
GROUP BY 1
"""
