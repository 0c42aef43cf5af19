import random
import re
import string
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, with_clashing_columns
from tillwise.llm import spelling


def brute_force_variants(texts: list[str | None]) -> list[tuple]:
    """Compute the expected spelling variants by enumerating every single-character edit of each word."""
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    counts = Counter(
        token.translate(ascii_lower)
        for text in texts
        for token in re.findall(spelling.WORD_PATTERN, text or "")
    )
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    letters = ["", *set("".join(counts))]

    neighbours, forms = {}, {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), letters, (0, 1))
        neighbours[word] = counts.keys() & (
            word[:pos] + letter + word[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        )
        neighbours[word].discard(word)
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return sorted(
        (w, forms[w], find_root(w), n, len(neighbours[w]), counts.get(forms[w]))
        for w, n in counts.items()
    )


def test_sample_variants_match_brute_force(spark, medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()

    rows = spelling.spelling_variants(spark, medium_dir).collect()

    assert sorted(rows) == brute_force_variants(texts)
    assert any(row.form not in (None, row.root) for row in rows)


def test_chains_ties_and_edge_cases_match_brute_force(spark):
    # The misspellings are synthetic.
    counts = {"b" * edits + "a" * (9 - edits): 3 * 2**edits for edits in range(8)}
    counts |= {
        "tiesa": 6,
        "tiesé": 6,
        "tiesÉ": 6,
        "TIESZ": 3,
        "tiesaa": 4,
        "ties": 50,
        "teisa": 30,
        "rarer": 2,
    }
    counts |= {
        "x" * 3000: 9,
        "x" * 3001: 3,
        "x" * 1500 + "y" + "x" * 1499: 3,
        "yy" + "x" * 2998: 3,
    }
    texts = [" ".join([word] * n) for word, n in counts.items()]
    texts += [
        None,
        "",
        "12 ... 日本語",
        *["twice, twice"] * 2,
        "filler " * 200_000 + "filled-filled_filled",
    ]

    words = spelling.split_words(
        create_documents_df(
            spark, [(i % 7 or None, text) for i, text in enumerate(texts)]
        )
    )
    rows = spelling.group_spelling_variants(
        with_clashing_columns(words).withColumn("n", F.lit("extra"))
    ).collect()

    assert sorted(rows) == brute_force_variants(texts)
    actual = {row.word: (row.form, row.root) for row in rows}
    assert actual["a" * 9] == ("b" + "a" * 8, "b" * 7 + "aa")
    assert actual["tiesz"] == ("tiesa", "tiesa") and actual["filled"] == (
        "filler",
        "filler",
    )


@pytest.mark.parametrize("block_words", [4, 10_000])
def test_finds_each_near_pair_exactly_once_for_any_block_size(spark, block_words):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("a\U0001f600", repeat=length)
    ]
    words += ["\0", "a\0", "abc", "acb", "ab"]

    pairs = spelling.find_near_word_pairs(
        spark.createDataFrame([(w, 1) for w in words], "word string, n long"),
        block_words,
    )

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(
            longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
        )

    expected = [
        sorted(pair)
        for pair in combinations(sorted(words, key=len), 2)
        if is_one_edit_apart(*pair)
    ]
    assert sorted(sorted([row.word, row.other]) for row in pairs.collect()) == sorted(
        expected
    )


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    rng = random.Random(1)
    words = {
        ("commonstem" * 2 + "".join(rng.choices(string.ascii_lowercase, k=6)), 1)
        for _ in range(5000)
    }

    blocks = spelling._assign_blocks(
        spark.createDataFrame(list(words), "word string, n long"), block_words=100
    )

    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] <= 100


def test_empty_input_returns_no_variants(spark):
    variants = spelling.group_spelling_variants(
        spelling.split_words(create_documents_df(spark, []))
    )

    assert (
        variants.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants.isEmpty()
    )
