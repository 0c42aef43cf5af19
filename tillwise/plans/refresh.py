"""Pipeline entry points: full refresh, daily incremental refresh, backfill and dashboard refresh."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import forecast_quality, sales, serving
from tillwise.operators.demand import fit_demand_baseline
from tillwise.operators.features import build_forecast_features
from tillwise.operators.next_item import fit_next_item_model
from tillwise.operators.related_items import recommend_related
from tillwise.operators.sequences import (
    ITEM_INDEX,
    VISITOR_SEQUENCES,
    build_reco_sequences,
    build_visitor_sequences,
    get_most_frequent_items,
    summarize_lengths,
    visitor_sequences,
)
from tillwise.plans.maintenance import FeatureStore, SequenceStore, read_deliveries
from tillwise.settings import CleanSettings, Settings, load_settings
from tillwise.sources.backfill import (
    CHANGED_EVENTS,
    applied_backfills,
    read_correction,
    replace_days,
)
from tillwise.sources.cleaning import (
    CSV_OPTIONS,
    clean_all_sources,
    deduplicate_property_snapshots,
    to_utc_date,
    valid_events,
)
from tillwise.sources.deliveries import LINE_KEY
from tillwise.sources.schemas import (
    CLEAN_CATEGORIES_SCHEMA,
    CLEAN_EVENTS_SCHEMA,
    CLEAN_PROPERTIES_SCHEMA,
    EVENT_COLUMNS,
    RAW_CATEGORIES_SCHEMA,
    RAW_EVENTS_SCHEMA,
    RAW_PROPERTIES_SCHEMA,
)
from tillwise.sources.storage import (
    append_missing_rows,
    checkpoint_with_size_hint,
    ensure_checkpoint_dir,
    compute_files_fingerprint,
    glob_paths,
    find_missing_rows,
    new_run_dir,
    read_json_record,
    read_matching_partitions,
    read_text_file,
    write_json_record,
    write_text_file,
)

log = logging.getLogger(__name__)

# Maps each table reported by a full refresh to the ID column used for its distinct count.
REFRESHED_TABLES = {
    "clean_events": "visitorid",
    "clean_properties": "itemid",
    "clean_categories": "categoryid",
    "forecast_features": "itemid",
    "reco_sequences": "visitorid",
    "item_index": "itemid",
}


class Stage(NamedTuple):
    name: str
    job: Callable[[SparkSession, str, str, str | None], object]
    # Name of the upstream stage, or None if this stage reads the raw exports.
    source: str | None
    # Paths under the output directory that need a _SUCCESS file for the stage to count as complete.
    outputs: list[str]


def _init_feature_store(
    spark: SparkSession, tables_dir: str, out_dir: str, config_file: str | None
) -> None:
    FeatureStore(spark, out_dir, load_settings(config_file).features).start(
        spark.read.parquet(f"{tables_dir}/forecast_features"),
        spark.read.schema(CLEAN_PROPERTIES_SCHEMA).parquet(
            f"{tables_dir}/clean_properties"
        ),
    )


def _init_sequence_store(
    spark: SparkSession, tables_dir: str, out_dir: str, config_file: str | None
) -> None:
    SequenceStore(spark, out_dir, load_settings(config_file).features).start(
        spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(f"{tables_dir}/clean_events"),
        spark.read.schema(CLEAN_PROPERTIES_SCHEMA).parquet(
            f"{tables_dir}/clean_properties"
        ),
        spark.read.schema(CLEAN_CATEGORIES_SCHEMA).parquet(
            f"{tables_dir}/clean_categories"
        ),
        spark.read.schema(ITEM_INDEX).parquet(f"{tables_dir}/item_index"),
        spark.read.parquet(f"{tables_dir}/reco_sequences"),
    )


STAGES = [
    Stage(
        "cleaning",
        clean_all_sources,
        None,
        ["clean_events", "clean_properties", "clean_categories"],
    ),
    Stage("features", build_forecast_features, "cleaning", ["forecast_features"]),
    Stage(
        "numbered_sequences",
        build_reco_sequences,
        "cleaning",
        ["item_index", "reco_sequences"],
    ),
    Stage("sequences", build_visitor_sequences, "cleaning", ["visitor_sequences"]),
    Stage(
        "demand_model",
        fit_demand_baseline,
        "features",
        ["models/demand_baseline/metadata"],
    ),
    Stage(
        "next_item_model",
        fit_next_item_model,
        "sequences",
        ["models/next_item/rules", "next_item_recs"],
    ),
    Stage("feature_store", _init_feature_store, "features", []),
    Stage("sequence_store", _init_sequence_store, "numbered_sequences", []),
]


def _validate_inputs(
    spark: SparkSession, data_dir: str, settings: CleanSettings
) -> list[int]:
    """Fail fast if an export or a required column is missing, and return a file fingerprint for each export."""
    fingerprints = []
    for name, schema, csv_files in (
        ("raw_events", RAW_EVENTS_SCHEMA, settings.events_csv),
        ("raw_properties", RAW_PROPERTIES_SCHEMA, settings.properties_csv),
        ("raw_categories", RAW_CATEGORIES_SCHEMA, settings.categories_csv),
    ):
        path = f"{data_dir}/{csv_files}" if csv_files else f"{data_dir}/{name}.parquet"
        if not glob_paths(spark, path):
            raise FileNotFoundError(
                f"The input {name} is missing: nothing matches {path}."
            )
        source_df = (
            spark.read.options(**CSV_OPTIONS).csv(path)
            if csv_files
            else spark.read.parquet(path)
        )
        missing = [
            column
            for column in StructType.fromDDL(schema).fieldNames()
            if column not in source_df.columns
        ]
        if missing:
            raise ValueError(
                f"The input {name} at {path} lacks the columns {', '.join(missing)}."
            )
        fingerprints.append(compute_files_fingerprint(spark, path))
    return fingerprints


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Run cleaning, features, sequences and both baseline models, and return row and distinct ID counts per table.

    Each stage reads its upstream tables from the output directory and writes a completion marker under ``receipts``.
    A rerun skips completed stages whose markers match the current inputs and settings.
    The last two stages initialize the stores that ``daily_refresh`` updates incrementally.
    """
    settings = load_settings(config_file)
    out_dir = out_dir or new_run_dir(spark, "full_refresh")

    fingerprints = _validate_inputs(spark, data_dir, settings.clean)
    run_signature = repr(
        [
            fingerprints,
            settings.clean,
            settings.features,
            settings.demand,
            settings.next_item,
        ]
    )

    for stage in STAGES:
        outputs_complete = all(
            glob_paths(spark, f"{out_dir}/{output}/_SUCCESS")
            for output in stage.outputs
        )
        if (
            outputs_complete
            and read_text_file(spark, f"{out_dir}/receipts/{stage.name}")
            == run_signature
        ):
            log.info("Skipping the finished stage %s", stage.name)
            continue
        # Invalidate the markers of this stage and its direct dependents before writing any output.
        for affected in [
            stage,
            *[downstream for downstream in STAGES if downstream.source == stage.name],
        ]:
            write_text_file(spark, f"{out_dir}/receipts/{affected.name}", "unfinished")
        if stage.source is None:
            # Discard any interrupted daily update or backfill: it was staged against the tables about to be replaced.
            for marker_name in ("daily_update", "backfill"):
                write_json_record(spark, f"{out_dir}/receipts/{marker_name}", None)
        log.info("Running the stage %s", stage.name)
        stage.job(spark, out_dir if stage.source else data_dir, out_dir, config_file)
        write_text_file(spark, f"{out_dir}/receipts/{stage.name}", run_signature)

    table_counts = [
        spark.read.schema(f"{id_column} bigint")
        .parquet(f"{out_dir}/{table}")
        .agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("distinct_ids"),
        )
        for table, id_column in REFRESHED_TABLES.items()
    ]
    return reduce(DataFrame.union, table_counts)


def _compute_table_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return row counts for the five tables a daily update changes, plus selected column sums for derived tables."""
    sum_exprs_by_table = {
        "clean_events": {},
        "clean_properties": {},
        "item_index": {},
        "forecast_features": {
            name: F.col(name)
            for name in ("target_next7", "views_sum_60d", "cat_sales_7d")
        },
        "reco_sequences": {
            name: F.aggregate(
                F.col(name).cast("array<bigint>"),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            )
            for name in ("item_seq", "cat_seq", "time_seq")
        },
    }
    # Row counts only read Parquet footers. An empty partitioned table has no files to infer a schema from.
    metric_dfs = [
        (spark.read if sum_exprs else spark.read.schema("itemid bigint"))
        .parquet(f"{out_dir}/{table}")
        .agg(
            F.count("*").alias("rows"),
            *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()],
        )
        .fillna(0)
        .unpivot(
            F.lit(table).alias("table_name"), ["rows", *sum_exprs], "measure", "value"
        )
        for table, sum_exprs in sum_exprs_by_table.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def _stage_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str, staging_dir: str
) -> None:
    """Write the delivered changes and pre-update metrics to ``staging_dir`` without modifying the target tables."""
    ensure_checkpoint_dir(spark)
    lines, updates = read_deliveries(spark, data_dir)
    rejected = lines.filter(F.col("status") != "ok").withColumnsRenamed(
        {"status": "reason", "line": "raw_line"}
    )
    snapshots = checkpoint_with_size_hint(
        deduplicate_property_snapshots(updates).withColumn(
            "date", to_utc_date("timestamp")
        )
    )
    existing_snapshots = read_matching_partitions(
        snapshots, f"{out_dir}/clean_properties"
    )
    unchanged_snapshots = existing_snapshots.join(
        snapshots, ["timestamp", "itemid", "property"], "left_anti"
    )
    staged_tables = {
        "measures": _compute_table_metrics(spark, out_dir),
        "events": valid_events(lines)
        .distinct()
        .withColumn("date", to_utc_date("timestamp")),
        "rejected_lines": rejected.select(*LINE_KEY, "reason", "raw_line"),
        "snapshots": snapshots,
        "property_dates": snapshots.unionByName(unchanged_snapshots),
    }
    for name, df in staged_tables.items():
        df.write.parquet(f"{staging_dir}/{name}")


def _apply_staged_update(
    spark: SparkSession, staging_dir: str, out_dir: str, config_file: str | None
) -> None:
    """Apply a staged update to the target tables and rescore. Every step is idempotent, so retries are safe."""
    settings = load_settings(config_file)
    feature_store, sequence_store = (
        cls(spark, out_dir, settings.features) for cls in (FeatureStore, SequenceStore)
    )
    events, rejected, snapshots, property_partitions = (
        spark.read.parquet(f"{staging_dir}/{name}")
        for name in ("events", "rejected_lines", "snapshots", "property_dates")
    )

    backfill_dirs = _apply_pending_backfills(feature_store, sequence_store)

    append_missing_rows(events, f"{out_dir}/clean_events", EVENT_COLUMNS)
    if glob_paths(spark, f"{out_dir}/rejected_lines"):
        existing_rejected = spark.read.schema(rejected.schema).parquet(
            f"{out_dir}/rejected_lines"
        )
        rejected = find_missing_rows(rejected, existing_rejected, LINE_KEY)
    rejected.write.mode("append").parquet(f"{out_dir}/rejected_lines")
    partition_writer = property_partitions.hint("rebalance", "date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    partition_writer.mode("overwrite").partitionBy("date").parquet(
        f"{out_dir}/clean_properties"
    )

    feature_store.update(events, snapshots)
    sequence_store.update(events, snapshots)
    _publish_and_rescore(feature_store, sequence_store, settings, backfill_dirs)


def _apply_pending_backfills(
    feature_store: FeatureStore, sequence_store: SequenceStore
) -> list[str]:
    """Update the stores with backfills not yet reflected in the published tables, and return their directories."""
    spark = feature_store.spark
    if backfill_dirs := applied_backfills(spark, feature_store.out_dir):
        changes = spark.read.schema(CHANGED_EVENTS).parquet(
            *[f"{path}/changes" for path in backfill_dirs]
        )
        empty_snapshots = spark.createDataFrame([], CLEAN_PROPERTIES_SCHEMA).limit(0)
        feature_store.update(changes, empty_snapshots)
        sequence_store.update(
            changes.filter(F.col("change") > 0),
            empty_snapshots,
            changes.filter(F.col("change") < 0),
        )
    return backfill_dirs


def _publish_and_rescore(
    feature_store: FeatureStore,
    sequence_store: SequenceStore,
    settings: Settings,
    backfill_dirs: Sequence[str],
) -> None:
    """Publish the model input tables from the stores, score them, and only then mark the backfills as complete."""
    spark = feature_store.spark
    out_dir = feature_store.out_dir
    sequences = sequence_store.read()
    output_tables = {
        "forecast_features": feature_store.read(),
        "item_index": sequence_store.item_index.read(sequence_store.version()),
        "reco_sequences": sequences.drop("events"),
        "visitor_sequences": sequences.select(
            "visitorid", F.col("events.itemid").alias("item_seq")
        ),
    }
    for name, df in output_tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    models = settings.serving
    # No demand model exists if the shop has no sales yet.
    if glob_paths(spark, f"{out_dir}/models/demand_*"):
        serving.forecast_demand(
            spark, out_dir, out_dir, f"{out_dir}/models/{models.demand_model}"
        )
    serving.recommend_next_items(
        spark, out_dir, out_dir, f"{out_dir}/models/{models.next_item_model}"
    )
    for backfill_dir in backfill_dirs:
        write_json_record(spark, f"{backfill_dir}/status", "carried through")


def _is_fully_refreshed(spark: SparkSession, out_dir: str) -> bool:
    markers = [
        read_text_file(spark, f"{out_dir}/receipts/{stage.name}") for stage in STAGES
    ]
    return all(markers) and "unfinished" not in markers


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Incrementally apply deliveries to the tables of a full refresh and rescore with its models, without retraining.

    ``out_dir`` is the output directory of ``full_refresh``, which runs first if it has not completed there. New items
    get the next available indices, and malformed lines go to ``rejected_lines``. Returns row counts and column sums
    for the five tables before and after the update.

    Only the affected date partitions of the stored events and properties are read. Features and sequences are
    updated through their stores, which also apply any backfills made since the last run.

    Changes are staged under ``updates`` before any table is modified, and the ``receipts/daily_update`` marker points
    to them until they are fully applied. A run that finds this marker completes the pending update first, so an
    interruption causes no data loss or duplicates.
    """
    out_dir = out_dir or new_run_dir(spark, "daily_refresh")
    if not _is_fully_refreshed(spark, out_dir):
        full_refresh(spark, data_dir, out_dir, config_file)

    marker_path = f"{out_dir}/receipts/daily_update"
    fingerprint = compute_files_fingerprint(
        spark, f"{data_dir}/{{event_lines,property_updates}}.parquet"
    )
    pending_update = read_json_record(spark, marker_path)
    if pending_update and pending_update["deliveries"] != fingerprint:
        _apply_staged_update(spark, pending_update["staging_dir"], out_dir, config_file)
        pending_update = None
    if not pending_update:
        pending_update = {
            "deliveries": fingerprint,
            "staging_dir": f"{out_dir}/updates/{uuid.uuid4().hex}",
        }
        _stage_deliveries(spark, data_dir, out_dir, pending_update["staging_dir"])
        write_json_record(spark, marker_path, pending_update)
    _apply_staged_update(spark, pending_update["staging_dir"], out_dir, config_file)
    write_json_record(spark, marker_path, None)

    before = spark.read.parquet(
        f"{pending_update['staging_dir']}/measures"
    ).withColumnRenamed("value", "value_before")
    after = _compute_table_metrics(spark, out_dir).withColumnRenamed(
        "value", "value_after"
    )
    return before.join(after, ["table_name", "measure"])


def backfill_refresh(
    spark: SparkSession,
    export_path: str,
    out_dir: str,
    dates: Sequence[dt.date],
    config_file: str | None = None,
) -> DataFrame:
    """Backfill the given UTC dates from a corrected export (Parquet or ``*.csv``) and update the derived tables."""
    return backfill_dates(
        read_correction(spark, export_path), dates, out_dir, config_file
    )


def backfill_dates(
    corrected_events: DataFrame,
    dates: Sequence[dt.date],
    out_dir: str,
    config_file: str | None = None,
) -> DataFrame:
    """Replace the events on ``dates`` with the raw ``corrected_events`` in the clean layer, features and sequences.

    ``out_dir`` is the output directory of a completed ``full_refresh``. Afterwards the derived tables match a full
    rebuild, except that items keep their indices, and have been rescored with the saved models. No delivery is
    required. Returns the number of events added and removed per date.

    Features are recomputed from the changed dates only. Sequences that lose an event are refilled with older events,
    which takes one filtered scan of the history. Any interrupted daily update is completed first, or it would later
    reinsert events that the correction deletes. If this job is interrupted, a rerun or the next ``daily_refresh``
    completes it.
    """
    spark = corrected_events.sparkSession
    settings = load_settings(config_file)
    if not _is_fully_refreshed(spark, out_dir):
        raise FileNotFoundError(f"There is no finished full refresh in {out_dir}.")
    # Fail before modifying any partition if the stores were built with different settings.
    feature_store, sequence_store = (
        cls(spark, out_dir, settings.features) for cls in (FeatureStore, SequenceStore)
    )
    for store in (feature_store, sequence_store):
        store.version()

    if pending_update := read_json_record(spark, f"{out_dir}/receipts/daily_update"):
        _apply_staged_update(spark, pending_update["staging_dir"], out_dir, config_file)
        write_json_record(spark, f"{out_dir}/receipts/daily_update", None)
    report = replace_days(corrected_events, dates, out_dir)
    _publish_and_rescore(
        feature_store,
        sequence_store,
        settings,
        _apply_pending_backfills(feature_store, sequence_store),
    )
    return report


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
    sequences_dir: str | None = None,
) -> DataFrame:
    """Write the 14 dashboard tables to ``dashboard/<tab>/<table>`` and return their row counts.

    The configured date range and categories filter the ledger, which the recommendation tab does not use.
    ``sequences_dir`` is the output directory of a full refresh. If omitted, sequences are built from the raw events.
    """
    settings = load_settings(config_file)
    filters = settings.dashboard
    out_dir = out_dir or new_run_dir(spark, "dashboard_refresh")

    def load_sequences() -> DataFrame:
        if sequences_dir is None:
            events = valid_events(
                spark.read.schema(RAW_EVENTS_SCHEMA).parquet(
                    f"{data_dir}/raw_events.parquet"
                )
            ).distinct()
            sequences = visitor_sequences(events, settings.features.max_sequence_length)
            sequences.write.mode("overwrite").parquet(f"{out_dir}/visitor_sequences")
        return spark.read.schema(VISITOR_SEQUENCES).parquet(
            f"{sequences_dir or out_dir}/visitor_sequences"
        )

    def publish_table(tab: str, name: str, build: Callable[[], DataFrame]) -> dict:
        observation = Observation()
        df = build().observe(observation, F.count("*").alias("row_count"))
        df.write.mode("overwrite").parquet(f"{out_dir}/dashboard/{tab}/{name}")
        return {"table_name": name, "tab": tab, **observation.get}

    # Most of these jobs end in a few small tasks, so run them concurrently to keep the cluster utilized. Use one thread
    # per table so that none queues behind those blocked on the sequences, which take longest and are submitted first.
    with ThreadPoolExecutor(16) as pool:
        get_sequences = pool.submit(
            inheritable_thread_target(spark)(load_sequences)
        ).result

        # The ledger is an external input that may store dates as strings, so infer its schema from the files.
        ledger = spark.read.parquet(f"{data_dir}/daily_ledger.parquet")
        ledger = ledger.withColumn("date", F.col("date").try_cast("date"))
        ledger = sales.filter_bookings(
            ledger, [], filters.start, filters.end, filters.categories
        ).persist()
        bookings = sales.filter_bookings(ledger, ["sales"])
        pairs = sales.filter_bookings(ledger, ["sales", "forecast"])
        items, categories = (
            sales.summarize_series(bookings, key).persist()
            for key in ("itemid", "categoryid")
        )

        tabs = {
            "recommend": {
                "cooccurrence_recs": lambda: recommend_related(get_sequences()),
                "sequence_kpis": lambda: summarize_lengths(
                    get_sequences().select(F.size("item_seq").alias("seq_length"))
                ),
                "trending_items": lambda: get_most_frequent_items(
                    get_sequences().select(F.explode("item_seq").alias("itemid")), 10
                ),
            },
            "business": {
                "filtered_category_ranking": lambda: sales.rank_categories(bookings),
                "business_insights": lambda: sales.summarize_business(bookings),
                "daily_sales_trend": lambda: sales.aggregate_daily_sales(bookings),
            },
            "detail": {
                "item_deep_dive": lambda: sales.summarize_items(items),
                "category_deep_dive": lambda: sales.summarize_categories(
                    categories, bookings
                ),
                "top_products_by_category": lambda: sales.get_top_items_by_category(
                    bookings
                ),
                "item_forecast_14d": lambda: sales.project_sales(
                    items, "itemid", sales.ITEM_SEASONAL_AMPLITUDE
                ),
                "category_forecast_14d": lambda: sales.project_sales(
                    categories, "categoryid", sales.CATEGORY_SEASONAL_AMPLITUDE
                ),
            },
            "forecast": {
                "forecast_scatter_sample": lambda: forecast_quality.sample_pairs(pairs),
                "forecast_accuracy": lambda: forecast_quality.compute_accuracy_metrics(
                    pairs
                ),
                "actual_vs_forecast_daily": lambda: forecast_quality.compare_by_day(
                    ledger
                ),
            },
        }
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(publish_table), tab, name, build
            )
            for tab, tables in tabs.items()
            for name, build in tables.items()
        ]
    for cached_df in (items, categories, ledger):
        cached_df.unpersist()
    return spark.createDataFrame(
        pa.Table.from_pylist([future.result() for future in futures])
    )
