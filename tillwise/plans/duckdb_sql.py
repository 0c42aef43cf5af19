"""DuckDB reference queries used by tests to verify the scheduled pipelines and incrementally maintained tables."""

from tillwise.operators import duckdb_sql as operators
from tillwise.sources import duckdb_sql as sources

REFRESHED_TABLE_SIZES = f"""
SELECT 'clean_events' AS table_name, count(*) AS row_count, count(DISTINCT visitorid) AS distinct_ids
FROM ({sources.CLEAN_EVENTS})
UNION ALL SELECT 'clean_properties', count(*), count(DISTINCT itemid) FROM ({sources.CLEAN_PROPERTIES})
UNION ALL SELECT 'clean_categories', count(*), count(DISTINCT categoryid) FROM ({sources.CLEAN_CATEGORIES})
UNION ALL SELECT 'forecast_features', count(*), count(DISTINCT itemid) FROM ({operators.FORECAST_FEATURES})
UNION ALL SELECT 'reco_sequences', count(*), count(DISTINCT visitorid) FROM ({operators.RECO_SEQUENCES})
UNION ALL SELECT 'item_index', count(*), count(DISTINCT itemid) FROM ({operators.ITEM_INDEX})
"""

DASHBOARD_TABLE_SIZES = f"""
SELECT 'business_insights' AS table_name, 'business' AS tab, count(*) AS row_count FROM ({operators.BUSINESS_INSIGHTS})
UNION ALL SELECT 'daily_sales_trend', 'business', count(*) FROM ({operators.DAILY_SALES_TREND})
UNION ALL SELECT 'filtered_category_ranking', 'business', count(DISTINCT categoryid) FROM ({operators.BOOKINGS})
UNION ALL SELECT 'forecast_accuracy', 'forecast', count(*) FROM ({operators.FORECAST_ACCURACY})
UNION ALL SELECT 'actual_vs_forecast_daily', 'forecast', count(*) FROM ({operators.ACTUAL_VS_FORECAST_DAILY})
UNION ALL SELECT 'forecast_scatter_sample', 'forecast', least(count(*), 500) FROM ({operators.FORECAST_PAIRS})
UNION ALL SELECT 'sequence_kpis', 'recommend', count(*) FROM ({operators.SEQUENCE_KPIS})
UNION ALL SELECT 'trending_items', 'recommend', count(*) FROM ({operators.TRENDING_ITEMS})
UNION ALL SELECT 'cooccurrence_recs', 'recommend', count(*) FROM ({operators.COOCCURRENCE_RECS})
UNION ALL SELECT 'item_deep_dive', 'detail', count(*) FROM ({operators.ITEM_DEEP_DIVE})
UNION ALL SELECT 'item_forecast_14d', 'detail', count(*) FROM ({operators.ITEM_FORECAST_14D})
UNION ALL SELECT 'category_deep_dive', 'detail', count(*) FROM ({operators.CATEGORY_DEEP_DIVE})
UNION ALL SELECT 'category_forecast_14d', 'detail', count(*) FROM ({operators.CATEGORY_FORECAST_14D})
UNION ALL SELECT 'top_products_by_category', 'detail', count(*) FROM ({operators.TOP_PRODUCTS_BY_CATEGORY})
"""

TABLE_METRICS = f"""
WITH features AS ({operators.FORECAST_FEATURES}), sequences AS ({operators.RECO_SEQUENCES})
SELECT 'clean_events' AS table_name, 'rows' AS measure, count(*) AS value FROM ({sources.CLEAN_EVENTS})
UNION ALL SELECT 'clean_properties', 'rows', count(*) FROM ({sources.CLEAN_PROPERTIES})
UNION ALL SELECT 'item_index', 'rows', count(*) FROM ({operators.ITEM_INDEX})
UNION ALL SELECT 'forecast_features', unnest(['rows', 'target_next7', 'views_sum_60d', 'cat_sales_7d']),
    unnest([count(*), sum(target_next7), sum(views_sum_60d), sum(cat_sales_7d)]) FROM features
UNION ALL SELECT 'reco_sequences', unnest(['rows', 'item_seq', 'cat_seq', 'time_seq']),
    unnest([count(*), sum(list_sum(item_seq)), sum(list_sum(cat_seq)), sum(list_sum(time_seq))::BIGINT]) FROM sequences
"""

APPLIED_DELIVERIES_CTES = f"""
merged AS ({sources.MERGED_EVENTS}), upserted AS ({sources.UPSERTED_PROPERTIES}),
extended AS ({sources.EXTENDED_ITEM_INDEX})
"""


def _rewrite_for_updated_tables(query: str) -> str:
    """Rewrite a query to read from the merged events, upserted properties and extended item index."""
    return (
        query.replace(operators.ITEM_INDEX, "SELECT itemid, item_idx FROM extended")
        .replace(
            sources.CLEAN_EVENTS, "SELECT * EXCLUDE (first_delivered_on) FROM merged"
        )
        .replace(
            sources.CLEAN_PROPERTIES,
            "SELECT timestamp, itemid, property, value FROM upserted",
        )
    )


METRICS_BEFORE_AND_AFTER = f"""
WITH {APPLIED_DELIVERIES_CTES}
SELECT table_name, measure,
       coalesce(was.value, 0)::BIGINT AS value_before, coalesce(now.value, 0)::BIGINT AS value_after
FROM ({TABLE_METRICS}) was JOIN ({_rewrite_for_updated_tables(TABLE_METRICS)}) now USING (table_name, measure)
"""

MAINTAINED_FEATURES = f"""
WITH {APPLIED_DELIVERIES_CTES}
SELECT now.*, was.itemid IS NOT NULL AND was.categoryid IS DISTINCT FROM now.categoryid AS moved
FROM ({_rewrite_for_updated_tables(operators.FORECAST_FEATURES)}) now
LEFT JOIN (SELECT DISTINCT itemid, categoryid FROM ({operators.FORECAST_FEATURES})) was ON was.itemid = now.itemid
"""

MAINTAINED_SEQUENCES = f"""
WITH {APPLIED_DELIVERIES_CTES}
SELECT now.*,
       CASE WHEN was.visitorid IS NULL THEN 'inserted'
            WHEN now.item_seq = was.item_seq AND now.cat_seq = was.cat_seq AND now.time_seq = was.time_seq
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({_rewrite_for_updated_tables(operators.RECO_SEQUENCES)}) now
LEFT JOIN ({operators.RECO_SEQUENCES}) was ON was.visitorid = now.visitorid
"""
