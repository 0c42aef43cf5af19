"""Command-line entry point: ``python -m tillwise JOB INPUT_FOLDER [--out-dir FOLDER] [job options]``.

A job's options are the keyword arguments of its function. Cluster settings come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    catalog,
    demand,
    embeddings,
    exploration,
    factors,
    features,
    forecast_quality,
    intervals,
    journeys,
    network_search,
    next_item,
    orders,
    related_items,
    sales,
    sequences,
    serving,
    sessions,
)
from tillwise.plans import maintenance, refresh, retraining
from tillwise.sources import backfill, cleaning, deliveries
from tillwise.streaming import live_tables, timely

JOBS = [
    cleaning.clean_events,
    cleaning.clean_properties,
    cleaning.clean_categories,
    cleaning.clean_all_sources,
    cleaning.quarantine_events,
    deliveries.ingest_event_files,
    deliveries.merge_event_deliveries,
    deliveries.refresh_item_day_features,
    deliveries.extend_item_index,
    deliveries.upsert_item_properties,
    backfill.backfill_events,
    exploration.daily_event_volume,
    exploration.hour_weekday_matrix,
    exploration.visitor_activity_stats,
    exploration.visitor_activity_histogram,
    exploration.event_gap_stats,
    exploration.event_gap_histogram,
    exploration.approx_gap_quantiles,
    exploration.raw_event_overview,
    exploration.event_breakdown,
    exploration.approx_audience_counts,
    exploration.top_items,
    exploration.item_coverage_curve,
    exploration.long_tail_summary,
    exploration.clean_layer_profile,
    exploration.profile_clean_tables,
    sessions.sessionize_events,
    sessions.session_sequences,
    sessions.session_length_histogram,
    sessions.session_funnel,
    sessions.bot_filter,
    sessions.eligible_events_filter,
    journeys.visitor_journeys,
    journeys.read_journeys,
    catalog.item_attributes,
    catalog.events_asof_attributes,
    catalog.category_paths,
    catalog.category_subtree_rollup,
    catalog.catalog_integrity_check,
    features.forecast_features,
    features.build_forecast_features,
    features.past_only_smoothing,
    features.calendar_window_features,
    features.item_conversion_and_share,
    features.daily_price_changes,
    sequences.item_index,
    sequences.category_index,
    sequences.reco_sequences,
    sequences.build_reco_sequences,
    sequences.build_visitor_sequences,
    sequences.sequence_kpis,
    sequences.trending_items,
    sequences.next_item_pairs,
    sequences.next_item_prefix_pairs,
    related_items.cooccurrence_matrix,
    related_items.cooccurrence_recs,
    related_items.visitor_last_item_recs,
    related_items.diversified_recs,
    related_items.cold_start_item_recs,
    related_items.transition_recs,
    related_items.recommender_ranking_metrics,
    next_item.train_next_item_model,
    next_item.fit_next_item_model,
    next_item.tune_next_item_model,
    factors.visitor_factor_recs,
    factors.indexed_factor_recs,
    factors.index_item_factors,
    factors.recommend_from_index,
    embeddings.train_recurrent_recommender,
    network_search.search_recurrent_model,
    network_search.search_networks,
    demand.demand_holdout_split,
    demand.demand_time_folds,
    demand.train_demand_baseline,
    demand.fit_demand_baseline,
    demand.train_demand_trees,
    demand.demand_boosting_curve,
    demand.demand_feature_importance,
    demand.tune_demand_model,
    demand.search_demand_model,
    demand.tune_demand_trees,
    demand.search_demand_trees,
    demand.score_saved_demand_model,
    demand.score_demand_model,
    demand.compare_demand_models,
    sales.business_insights,
    sales.daily_sales_trend,
    orders.daily_order_kpis,
    orders.build_order_kpis,
    sales.ledger_filter_choices,
    sales.filtered_category_ranking,
    sales.winter_category_ranking,
    sales.top_products_by_category,
    sales.named_item_performance,
    sales.item_forecast_14d,
    sales.category_forecast_14d,
    sales.item_sales_chart,
    sales.category_sales_chart,
    sales.item_forecast_backtest,
    sales.item_deep_dive,
    sales.category_deep_dive,
    forecast_quality.forecast_accuracy,
    forecast_quality.category_forecast_gate,
    forecast_quality.actual_vs_forecast_daily,
    forecast_quality.forecast_scatter_sample,
    forecast_quality.forecast_quantile_confusion,
    forecast_quality.mape_by_forecast_quintile,
    forecast_quality.forecast_error_histograms,
    forecast_quality.residual_qq_points,
    forecast_quality.sales_drift,
    serving.served_demand_forecast,
    serving.forecast_demand,
    serving.model_vs_actual_daily,
    intervals.demand_prediction_intervals,
    intervals.forecast_intervals,
    serving.chart_model_forecasts,
    serving.served_next_item_recs,
    serving.recommend_next_items,
    serving.monitor_recommender_daily,
    serving.related_items_lookup,
    serving.session_explorer,
    refresh.full_refresh,
    refresh.daily_refresh,
    refresh.backfill_refresh,
    refresh.dashboard_refresh,
    maintenance.maintain_forecast_features,
    maintenance.maintain_reco_sequences,
    retraining.weekly_retrain,
    retraining.retrain_recommender,
    live_tables.stream_clean_events,
    live_tables.stream_event_volume,
    live_tables.stream_item_counts,
    live_tables.stream_sessions,
    live_tables.stream_visitor_histories,
    live_tables.stream_live_recs,
    live_tables.stream_settled_hours,
    live_tables.stream_late_cutoff,
    timely.stream_timely_events,
    timely.stream_closed_sessions,
    timely.stream_active_items,
]


def option_value(text: str) -> object:
    """Parse a CLI option as a TOML value (number, date, boolean or list), falling back to the raw string."""
    try:
        return tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text


def build_parser(jobs: Sequence[Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, input_dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(input_dir_param.name)
        subparser.add_argument(
            "--out-dir",
            required=True,
            help="folder for the job's tables, models and reports",
        )
        for option in options:
            if option.name != "out_dir":
                required = option.default is option.empty
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=str if option.annotation.startswith("str") else option_value,
                    required=required,
                    default=option.default,
                    help=None if required else f"default: {option.default}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tillwise {job.__name__}")
        # Unlike the default INT96, this type has min/max statistics, which enable data skipping on time-ordered tables.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )

    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, **args)
    else:
        # Jobs without an out_dir parameter only return a DataFrame, so write it under the job's name.
        table_dir = f"{args.pop('out_dir')}/{job.__name__}"
        job(spark, **args).write.mode("overwrite").parquet(table_dir)
        result_df = spark.read.parquet(table_dir)
    result_df.show(25)


if __name__ == "__main__":
    main()
