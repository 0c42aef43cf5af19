import hashlib
import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_words, run_corpus_sql
from tests.support import assert_same_rows
from tillwise.llm import duplicates
from tillwise.llm.duplicates import SetSketch
from tillwise.sources import storage


def brute_force_components(
    texts: dict[int, str | None], threshold: float
) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and Fraction(
            overlap, len(shingles[left_id] | shingles[right_id])
        ) >= Fraction(str(threshold)):
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


# Exact duplicates


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    result = duplicates.exact_duplicates(spark, medium_dir).toArrow()

    assert_same_rows(
        result, run_corpus_sql(duplicates.EXACT_DUPLICATES_SQL, medium_dir)
    )


def test_state_recovers_after_crash_and_key_collisions_do_not_merge_groups(
    spark, tmp_path
):
    input_dir = f"{tmp_path}/in box"
    out_dir = tmp_path / "out"
    # 40 texts with only 16 possible keys guarantee hash collisions.
    batch1 = [(i, f"text {i}") for i in range(40)] + [
        (50, None),
        (51, "É"),
        (52, "x" * 2_000_000),
    ]
    batch2 = [(100 + i, f"TEXT {i}") for i in range(0, 40, 2)] + [
        (-5, "Text 1"),
        (None, "text 3"),
    ]
    batch2 += [
        (150, ""),
        (151, "é"),
        (152, "X" * 2_000_000),
        (160, "twice"),
        (160, "twice"),
    ]

    create_documents_df(spark, batch1).write.parquet(input_dir)
    duplicates.stream_exact_duplicates(spark, input_dir, str(out_dir), key_length=1)
    for commit in (out_dir / "progress" / "commits").iterdir():
        commit.unlink()
    create_documents_df(spark, batch2).write.mode("append").parquet(input_dir)
    rows = duplicates.stream_exact_duplicates(
        spark, input_dir, str(out_dir), key_length=1
    ).collect()

    normalized = [
        (doc_id, (text or "").encode().lower())
        for doc_id, text in batch1 + batch2
        if doc_id is not None
    ]
    expected = []
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        expected.append(
            (
                doc_id,
                max(group),
                len(group),
                doc_id == max(group),
                hashlib.sha256(text).hexdigest(),
            )
        )
    assert sorted(rows) == sorted(expected)
    assert "RocksDB" in (out_dir / "progress" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_rereads_only_files_with_matching_keys(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    out_dir = f"{tmp_path}/out"

    def write_batch(name, rows):
        create_documents_df(spark, rows).coalesce(1).write.parquet(
            f"{input_dir}/{name}"
        )
        return next((input_dir / name).glob("*.parquet"))

    matching_file = write_batch("a", [(1, "one"), (2, "two")])
    unrelated_file = write_batch("b", [(3, "three")])
    duplicates.stream_exact_duplicates(spark, str(input_dir), out_dir)
    # Deliberately corrupt this file so that any attempt to reread it fails.
    unrelated_file.write_bytes(b"damaged")
    write_batch("c", [(4, "ONE")])
    monkeypatch.setattr(duplicates, "MAX_BROADCAST_LOCATOR_BYTES", 0)
    result = duplicates.stream_exact_duplicates(spark, str(input_dir), out_dir)

    assert dict(result.select("doc_id", "keep_id").collect()) == {
        1: 4,
        2: 2,
        3: 3,
        4: 4,
    }

    matching_file.unlink()
    unrelated_file.unlink()
    write_batch("d", [(5, "two")])
    with pytest.raises(StreamingQueryException, match="are gone from"):
        duplicates.stream_exact_duplicates(spark, str(input_dir), out_dir)


def test_skewed_key_comparisons_are_split_across_tasks(spark, spark_conf, tmp_path):
    spark_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    text = F.when(F.col("id") % 3 == 0, "one and the same text").otherwise(
        F.col("id").cast("string")
    )
    documents = spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    documents.write.parquet(f"{tmp_path}/in")

    result = duplicates.stream_exact_duplicates(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )

    assert dict(result.groupBy("group_size").count().collect()) == {
        1: 40_000,
        20_000: 20_000,
    }
    hot_key_df = spark.read.parquet(f"{tmp_path}/out/checked").filter(
        F.col("first_id") == 0
    )
    assert (
        max(dict(hot_key_df.groupBy("_metadata.file_name").count().collect()).values())
        < 10_000
    )


# Near-duplicates


def test_sketches_merge_by_elementwise_maximum():
    sketch = SetSketch()
    elements = np.random.default_rng(1).integers(2**64, size=3000, dtype=np.uint64)

    merged = np.maximum(
        sketch.registers(elements[:2000]), sketch.registers(elements[1500:])
    )

    assert (merged == sketch.registers(elements)).all()


@pytest.mark.parametrize(
    ("own", "shared"), [(0, 500), (1, 8), (50, 400), (250, 500), (500, 0)]
)
def test_joint_similarity_estimate_is_accurate_with_no_false_negatives(own, shared):
    sketch = SetSketch()
    similarity = shared / (shared + 2 * own)
    pools = np.random.default_rng(2).integers(
        2**64, size=(300, shared + 2 * own), dtype=np.uint64
    )
    left = np.array([sketch.registers(pool[: shared + own]) for pool in pools])
    right = np.array([sketch.registers(pool[own:]) for pool in pools])
    sizes = np.full(len(pools), shared + own)

    estimates, is_candidate = sketch.estimate(left, right, sizes, sizes)

    assert estimates.mean() == pytest.approx(similarity, abs=0.02)
    assert estimates.std() < 0.04
    assert is_candidate.all() if similarity >= 0.8 else not is_candidate.any()


def test_sample_near_duplicates_match_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()

    rows = duplicates.near_duplicates(spark, small_dir).collect()

    expected = brute_force_components(dict(zip(table["doc_id"], table["text"])), 0.85)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected
    assert (
        0
        < sum(not row.kept for row in rows)
        == sum(row.doc_id != row.component_id for row in rows)
    )


@pytest.mark.parametrize(
    ("crowded_above", "broadcast_rows"), [(2, 0), (1000, 1_000_000)]
)
def test_hot_buckets_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, crowded_above, broadcast_rows
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    base = generate_words(1, 120)
    passage = generate_words(2, 70)
    chain = generate_words(3, 400)
    texts = [
        [f"edit{rng.randrange(3)}" if rng.random() < 0.025 else word for word in base]
        for _ in range(120)
    ]
    texts += [
        passage[rng.randrange(8) :] + generate_words(10 + n, rng.randrange(25))
        for n in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    # Boundary cases: 8 of 10 shared shingles is exactly at the threshold; 7 of 9 is below it.
    texts += [
        generate_words(4, 14),
        generate_words(4, 12),
        generate_words(5, 13),
        generate_words(5, 11),
    ]
    texts += [generate_words(6, 60_000), generate_words(6, 59_000)]
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB ",
        "É",
        "é",
        "a\xa0b",
        "x " * 99,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    documents = create_documents_df(spark, [*rows, rows[0], (None, texts[0])])
    result = duplicates.group_near_duplicates(
        documents, crowded_above=crowded_above
    ).collect()

    assert len(result) == len(rows) + 1
    actual = {row.doc_id: (row.n_shingles, row.component_id) for row in result}
    assert actual == brute_force_components(dict(rows), 0.8)


def test_connected_components_handles_long_chain_and_star_with_large_hub_id(spark):
    storage.ensure_checkpoint_dir(spark)
    chain = random.Random(4).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(400, 600)
    ]

    labels = duplicates.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()

    assert dict(labels) == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(401, 600), 999], 400
    )
