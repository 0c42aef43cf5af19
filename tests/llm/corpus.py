"""Test helpers for generating synthetic documents and running SQL against the sample corpus."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the jobs use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = "kept score size node words start key spans findings host path rule part label item prompt".split()


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, with null metadata and ``CLASHING_COLUMNS`` added."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(
        spark.createDataFrame(
            [(*row, None, None, None) for row in rows], schema
        ).coalesce(3)
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))
