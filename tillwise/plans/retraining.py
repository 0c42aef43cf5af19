"""Weekly retraining: promote a new recommender only if it outperforms the serving model on the latest deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import serving
from tillwise.operators.next_item import GATE, hit_rank, learn_and_save
from tillwise.operators.related_items import compute_ranking_metrics
from tillwise.operators.sequences import recent_events, visitor_sequences
from tillwise.settings import load_settings
from tillwise.sources.deliveries import MERGED_EVENTS_SCHEMA, merge_event_deliveries
from tillwise.sources.schemas import EVENT_LINES_SCHEMA
from tillwise.sources.storage import (
    ensure_checkpoint_dir,
    glob_paths,
    new_run_dir,
    read_json_record,
    write_report,
)

HOLDOUT_DAYS = 7


def retrain_recommender(
    spark: SparkSession,
    events_dir: str,
    out_dir: str,
    model_dir: str,
    config_file: str | None = None,
    last_delivery: dt.date | None = None,
) -> DataFrame:
    """Train a candidate on ``merged_events``, evaluate it against the serving model, and promote it if it is better.

    Events first delivered in the week up to ``last_delivery`` (default: the latest delivery) are held out. Both models
    predict the last item for each visitor whose sequence ends in a holdout event. The candidate is always saved as a
    new version in ``model_dir``, and is promoted if it has a higher NDCG and passes the quality gate. Existing
    versions are not modified. Writes ``retraining_comparison`` and a report.
    """
    settings = load_settings(config_file)
    max_length = settings.features.max_sequence_length
    ensure_checkpoint_dir(spark)
    events = spark.read.schema(MERGED_EVENTS_SCHEMA).parquet(
        f"{events_dir}/merged_events"
    )
    last_delivery = last_delivery or events.agg(F.max("first_delivered_on")).first()[0]
    days_ago = F.datediff(F.lit(last_delivery), "first_delivered_on")
    events = events.withColumn(
        "held_out", F.coalesce(days_ago < HOLDOUT_DAYS, F.lit(False))
    )

    holdout_samples = (
        recent_events(events, max_length, "held_out")
        .groupBy("visitorid")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("recency", "itemid", "held_out")), asc=False
            ).alias("steps")
        )
        .withColumns(
            {"last": F.element_at("steps", -1), "history_length": F.size("steps") - 1}
        )
        .filter(F.col("last.held_out") & (F.col("history_length") > 0))
        .withColumn("item_seq", F.slice("steps.itemid", 1, F.col("history_length")))
        .select(
            "visitorid",
            F.col("last.itemid").alias("label"),
            "history_length",
            "item_seq",
        )
        .checkpoint()
    )
    current_model_dir = serving.serving_version(spark, model_dir)
    current_recs = serving.recommend_with_saved_model(
        holdout_samples, current_model_dir
    )

    existing_versions = [
        int(path.rsplit("/", 1)[1])
        for path in glob_paths(spark, f"{model_dir}/versions/[0-9]*")
    ]
    version = f"versions/{max(existing_versions, default=0) + 1}"
    train_sequences = visitor_sequences(
        events.filter(~F.col("held_out")), max_length
    ).checkpoint()
    learn_and_save(train_sequences, settings.next_item, f"{model_dir}/{version}")
    candidate_recs = serving.recommend_with_saved_model(
        holdout_samples, f"{model_dir}/{version}"
    )

    comparison = (
        holdout_samples.drop("item_seq")
        .join(current_recs.withColumnRenamed("recs", "current_recs"), "visitorid")
        .join(candidate_recs.withColumnRenamed("recs", "candidate_recs"), "visitorid")
    )
    comparison.write.mode("overwrite").parquet(f"{out_dir}/retraining_comparison")
    comparison = spark.read.schema(comparison.schema).parquet(
        f"{out_dir}/retraining_comparison"
    )
    current_metrics, candidate_metrics = (
        compute_ranking_metrics(
            comparison.withColumnRenamed(column, "recs").withColumn(
                "hit_rank", hit_rank()
            )
        ).first()
        for column in ("current_recs", "candidate_recs")
    )

    should_promote = (
        bool(candidate_metrics.passed) and candidate_metrics.ndcg > current_metrics.ndcg
    )
    sections = {
        "Decision": {"gate": GATE, "promoted": should_promote},
        "Serving model": {"folder": current_model_dir, **current_metrics.asDict()},
        "Candidate": {"folder": f"{model_dir}/{version}", **candidate_metrics.asDict()},
    }
    write_report(
        spark, f"{out_dir}/reports/retraining.md", "Weekly retraining", sections
    )
    if should_promote:
        serving.promote(spark, model_dir, version)
    ndcg_scores = {
        "current_ndcg": current_metrics.ndcg,
        "candidate_ndcg": candidate_metrics.ndcg,
    }
    ndcg_scores = {
        name: F.lit(ndcg).cast("double") for name, ndcg in ndcg_scores.items()
    }
    return comparison.withColumns({**ndcg_scores, "promoted": F.lit(should_promote)})


def weekly_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Merge the deliveries and retrain ``models/next_item_served``, first training it on the export if missing."""
    settings = load_settings(config_file)
    out_dir = out_dir or new_run_dir(spark, "weekly_retrain")
    model_dir = f"{out_dir}/models/next_item_served"

    events = merge_event_deliveries(spark, data_dir, out_dir)
    if not read_json_record(
        spark, f"{serving.serving_version(spark, model_dir)}/settings.json"
    ):
        export_events = events.filter(F.col("first_delivered_on").isNull())
        train_sequences = visitor_sequences(
            export_events, settings.features.max_sequence_length
        ).checkpoint()
        learn_and_save(train_sequences, settings.next_item, model_dir)

    lines = spark.read.schema(EVENT_LINES_SCHEMA).parquet(
        f"{data_dir}/event_lines.parquet"
    )
    last_delivery = lines.agg(F.max("delivered_on")).first()[0]
    return retrain_recommender(
        spark, out_dir, out_dir, model_dir, config_file, last_delivery
    )
