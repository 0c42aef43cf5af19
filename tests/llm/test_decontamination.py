import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, generate_words, with_clashing_columns
from tillwise.llm import decontamination
from tillwise.llm.decontamination import find_benchmark_leaks, find_leaks_exhaustively


def brute_force_leaks(
    documents: dict, items: dict
) -> dict[tuple[int, int], tuple[int, float]]:
    """Map each leaked ``(doc_id, item_id)`` to its earliest best-match offset and similarity, checking every window."""

    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    item_frequency = Counter(
        shingle for words in items.values() for shingle in get_shingles(words)
    )

    def sum_idf(shingles):
        return sum(
            math.log1p(len(items) / item_frequency.get(shingle, 1))
            for shingle in shingles
        )

    leaks = {}
    for item_id, item in items.items():
        item_shingles = get_shingles(item)
        for doc_id, words in documents.items():
            if item_shingles.isdisjoint(get_shingles(words)):
                continue
            windows = (
                get_shingles(words[start : start + len(item)])
                for start in range(len(words))
            )
            scores = [
                round(
                    sum_idf(window & item_shingles) / sum_idf(window | item_shingles), 9
                )
                for window in windows
            ]
            if (best_score := max(scores)) >= 0.5:
                leaks[doc_id, item_id] = (
                    scores.index(best_score),
                    pytest.approx(best_score),
                )
    return leaks


def test_sample_leaks_match_substring_search(spark, medium_dir):
    def read_normalized_texts(table, id_col):
        rows = pq.read_table(f"{medium_dir}/{table}.parquet").to_pylist()
        return {
            row[id_col]: " ".join(
                ["", *re.findall(r"[^\W_]+", row["text"].lower()), ""]
            )
            for row in rows
        }

    documents = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")

    leaks = (
        decontamination.benchmark_leaks(spark, medium_dir)
        .select("doc_id", "item_id")
        .collect()
    )

    assert (
        sorted(leaks)
        == [
            (doc, item)
            for doc in documents
            for item in items
            if items[item] in documents[doc]
        ]
        != []
    )


def assert_recall(search, leaks: list, expected: dict) -> None:
    """Assert that all reported leaks are exact, with 100% recall for exhaustive search and at least 90% for SimHash."""
    actual = {
        (row.doc_id, row.item_id): (row.first_word, row.similarity) for row in leaks
    }
    assert (
        len(actual)
        == len(leaks)
        >= len(expected) * (1 if search is find_leaks_exhaustively else 0.9)
    )
    assert actual == {pair: expected.get(pair) for pair in actual}


@pytest.mark.parametrize(
    ("search", "seed", "broadcast_rows", "index_rows"),
    [
        (find_leaks_exhaustively, 7, 2_000_000, 2_000_000),
        (find_leaks_exhaustively, 10, 0, 250),
        (find_benchmark_leaks, 10, 0, 150_000),
    ],
)
def test_detects_leaks_at_any_offset(
    spark, monkeypatch, caplog, search, seed, broadcast_rows, index_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(seed)
    items = {
        length: generate_words(length, length)
        for length in (3, 6, 7, 14, 15, 22, 30, 31, 59, 100, 400)
    }
    documents, verbatim_offsets = {}, {}
    for length, item in items.items():
        for variant in range(12):
            edited = [
                f"edit{pos}" if variant > 3 and rng.random() < 0.06 else word
                for pos, word in enumerate(item)
            ]
            head = generate_words(
                1000 + len(documents), [0, 1, 4090, rng.randrange(50)][min(variant, 3)]
            )
            if variant <= 3:
                verbatim_offsets[len(documents), length] = len(head)
            documents[len(documents)] = (
                head + edited + generate_words(2000 + len(documents), variant)
            )
    rows = [(doc_id, " ,\n".join(words).upper()) for doc_id, words in documents.items()]
    item_rows = [(item_id, " ".join(words)) for item_id, words in items.items()]
    item_rows += [item_rows[0], (None, None), (1, ""), (2, "too short")]

    leaks = search(
        create_documents_df(
            spark,
            [
                *rows,
                rows[0],
                (None, rows[0][1]),
                (-1, None),
                (-2, ""),
                (-3, "too short"),
            ],
        ),
        with_clashing_columns(
            spark.createDataFrame(item_rows, "item_id long, text string")
        ),
        index_rows_per_pass=index_rows,
    ).collect()

    leaks_by_pair = {(row.doc_id, row.item_id): row for row in leaks}
    assert len(leaks_by_pair) == len(leaks) > 0.8 * len(documents)
    assert {
        pair: leaks_by_pair[pair].first_word for pair in verbatim_offsets
    } == verbatim_offsets
    assert_recall(search, leaks, brute_force_leaks(documents, items))
    assert "3 benchmark items have fewer than 3 words" in caplog.text


@pytest.mark.parametrize("search", [find_benchmark_leaks, find_leaks_exhaustively])
def test_detects_edited_items_that_meet_similarity_threshold(spark, search):
    # The items and their corrupted variants are synthetic. Some items share a prefix or contain repeated text.
    rng = random.Random(3)
    items = {
        length: generate_words(length, length)
        for length in (8, 15, 22, 31, 45, 59, 130)
    }
    items |= {
        200 + n: generate_words(200, 30) + generate_words(201 + n, 2 + 5 * n)
        for n in range(3)
    }
    items[300] = generate_words(300, 9) * 3
    documents = {}
    for item in items.values():
        for variant in range(24):
            edited = list(item)
            for edit in range(1 + variant // 8):
                num_removed, num_added = [
                    (1, 1),
                    (1, 0),
                    (0, 1),
                    (len(item) // 5, len(item) // 5),
                ][variant % 4]
                pos = rng.randrange(1, len(edited))
                edited[pos : pos + num_removed] = [
                    f"edit{edit}x{n}" for n in range(num_added)
                ]
            head, tail = (
                generate_words(seed + len(documents), rng.randrange(40))
                for seed in (1000, 2000)
            )
            documents[len(documents)] = head + edited + tail

    leaks = search(
        create_documents_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in documents.items()]
        ),
        spark.createDataFrame(
            [(key, " ".join(words)) for key, words in items.items()],
            "item_id long, text string",
        ),
    ).collect()

    expected = brute_force_leaks(documents, items)
    assert len(expected) > 200
    assert_recall(search, leaks, expected)


def test_ignores_instructions_shared_by_all_items(spark):
    instructions = generate_words(1, 30)
    items = [
        (item_id, " ".join(instructions + generate_words(100 + item_id, 12)))
        for item_id in range(30)
    ]
    documents = create_documents_df(
        spark, [(1, " ".join(instructions + generate_words(2, 40))), (2, items[7][1])]
    )

    leaks = decontamination.find_benchmark_leaks(
        documents, spark.createDataFrame(items, "item_id long, text string")
    )

    assert leaks.collect() == [(2, 7, 0, 42, 1.0)]


def test_searches_long_text_without_truncation_and_handles_empty_benchmark(spark):
    item = " ".join(generate_words(1, 20))
    documents = create_documents_df(spark, [(1, "filler " * 300_000 + item)])
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")

    assert find_benchmark_leaks(documents, benchmark).collect() == [
        (1, 5, 300_000, 20, 1.0)
    ]
    assert find_benchmark_leaks(documents, benchmark.limit(0)).isEmpty()
