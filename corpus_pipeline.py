"""Build packed training sequences from raw documents: filter by quality, deduplicate, decontaminate and pack.

Each stage takes the previous stage's output and ``sf_dir``, the directory containing the input tables. All stages
except the last return the retained documents with their columns unchanged. Rows with a null id cannot be evaluated
and are dropped, as are rows with null or blank text; duplicate rows are reduced to one. Texts are never truncated, and
empty input produces empty output. The ids to drop are broadcast when the set is small, to avoid shuffling the texts.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import find_benchmark_leaks
from tillwise.llm.duplicates import group_near_duplicates, stream_exact_duplicates
from tillwise.llm.quality import score_quality
from tillwise.llm.training_examples import DOCUMENT_LIMITS, pack_examples
from tillwise.sources.storage import (
    checkpoint_with_size_hint,
    compute_files_fingerprint,
    glob_paths,
    new_scratch_dir,
    read_json_record,
    clone_session,
    write_json_record,
)

TEXTS_PER_ARROW_BATCH = 500


def _with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Return ``docs`` bound to a cloned session with a smaller Arrow batch size.

    Spark's default of 10,000 rows per Arrow batch suits numeric data. With full document texts, the buffers on both
    sides of a Python worker would use hundreds of megabytes of off-heap memory.
    """
    arrow_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_PER_ARROW_BATCH)
    }
    session = clone_session(docs.sparkSession, arrow_conf)
    view_name = f"documents_{uuid.uuid4().hex}"
    docs.createGlobalTempView(view_name)
    docs = session.table(
        f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    ).select("*")
    session.catalog.dropGlobalTempView(view_name)
    return docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected_ids = (
        score_quality(_with_small_arrow_batches(docs), labels)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    docs = docs.filter(F.col("doc_id").isNotNull())
    return docs.join(
        checkpoint_with_size_hint(rejected_ids, for_join=True), "doc_id", "left_anti"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    # The streaming state references source files, so stage the input as Parquet: it may be any DataFrame.
    work_dir = new_scratch_dir(spark, "exact_copies")
    docs.select("doc_id", "text").write.parquet(f"{work_dir}/documents")
    duplicates_df = checkpoint_with_size_hint(
        stream_exact_duplicates(spark, f"{work_dir}/documents", work_dir)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1)),
        for_join=True,
    )
    unique_docs = docs.join(duplicates_df.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates_df.filter(F.col("kept")).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    # A duplicate row shares its id with the retained row, so an anti join on the id cannot remove just the duplicate.
    return unique_docs.unionByName(
        docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest id per connected component."""
    duplicate_ids = (
        group_near_duplicates(_with_small_arrow_batches(docs))
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(
        checkpoint_with_size_hint(duplicate_ids, for_join=True), "doc_id", "left_anti"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contaminated_ids = find_benchmark_leaks(docs, benchmark).select("doc_id")
    return docs.join(
        checkpoint_with_size_hint(contaminated_ids, for_join=True),
        "doc_id",
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4096 tokens."""
    packed_df = pack_examples(_with_small_arrow_batches(docs), limits=DOCUMENT_LIMITS)
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a subdirectory of ``out_dir`` and reading it back.

    A rerun with the same ``out_dir`` skips stages that already completed on the same input files.
    """
    out_dir = out_dir or new_scratch_dir(spark, "corpus")
    fingerprint = compute_files_fingerprint(
        spark, f"{sf_dir}/{{documents,labels,benchmark}}.parquet"
    )
    progress = read_json_record(spark, f"{out_dir}/finished_stages.json")
    num_completed = (
        progress["stages"] if progress and progress["inputs"] == fingerprint else 0
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for index, (name, stage) in enumerate(STAGES):
        if index >= num_completed or not glob_paths(
            spark, f"{out_dir}/{name}/_SUCCESS"
        ):
            num_completed = index
            write_json_record(
                spark,
                f"{out_dir}/finished_stages.json",
                {"inputs": fingerprint, "stages": index},
            )
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(
                f"{out_dir}/{name}"
            )
            write_json_record(
                spark,
                f"{out_dir}/finished_stages.json",
                {"inputs": fingerprint, "stages": index + 1},
            )
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out_dir", help="where each stage writes its result")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(),
        arguments.input_dir,
        arguments.out_dir,
    )
