"""Test chat formatting and sequence packing. All inline conversations and examples are synthetic."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_words, with_clashing_columns
from tillwise.llm import training_examples
from tillwise.llm.training_examples import (
    SequenceLimits,
    audit_chat_examples,
    format_conversations,
    pack_examples,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_sequence(chunks: list) -> list[list]:
    """Group chunks by sequence ID and assert that offsets are contiguous within each sequence."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


# Chat formatting


@pytest.mark.parametrize("turns_per_segment", [2, None])
def test_formatting_round_trips_arbitrary_turns(spark, small_dir, turns_per_segment):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>",
        "</s>",
        "[INST]",
        "INST]",
        "s>",
        *"<|\\\\[/\n$😀a",
    ]
    roles = ["user", "assistant", "assistant", None, "to<|im_sep|>ol\n<"]
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/conversations.parquet").to_pylist()
    ]
    for conv_id in range(-150, 0):
        for turn in rng.choices([None, -3, *range(6)], k=5):
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    "".join(rng.choices(fragments, k=rng.randrange(9))) or None,
                )
            )
    rows += [*rows[-20:], (None, 0, "assistant", "long " * 400_000)]
    turns = with_clashing_columns(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )

    examples = format_conversations(turns, turns_per_segment=turns_per_segment)

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (float("inf") if turn is None else turn, role or "", text or "")
        )
    audit_rows = audit_chat_examples(examples).collect()
    assert len(audit_rows) == len(conversations)
    for row in audit_rows:
        sorted_turns = sorted(conversations[row.conv_id])
        loss_text = "".join(
            text for _, role, text in sorted_turns if role == "assistant"
        )
        digest = sha256("".join(f"{role}\n{text}\n" for _, role, text in sorted_turns))
        assert row[1:5] == (
            len(sorted_turns),
            digest,
            len(loss_text),
            sha256(loss_text),
        )
    segments = examples.collect()
    segment_counts = Counter(row.conv_id for row in segments)
    for row in segments:
        assert row.n_segments == segment_counts[row.conv_id]
        assert row.formatted.count("<|") == 3 * row.n_turns
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_segments_conversations_by_turn_position_only_when_requested(spark):
    turns = spark.createDataFrame(
        [(1, turn, "user", "hi") for turn in (-1, 1023, 1024, 10**12, None)],
        TURNS_SCHEMA,
    )

    unsegmented, segmented = (
        format_conversations(turns, turns_per_segment=size)["segment", "n_turns"]
        for size in (None, 3)
    )

    assert unsegmented.collect() == [(0, 5)]
    assert sorted(segmented.collect()) == [(0, 3), (1, 2)]


def test_attachments_become_numbered_placeholders(spark):
    fields = ", ".join(
        f"{name} {dtype}" for name, dtype in training_examples.PART_FIELDS.items()
    )
    question = [
        {"type": "text", "text": "Compare <|image_1|>"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 30},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "Done"},
        {"type": "video", "uri": "d.mp4"},
    ]
    rows = [
        (1, 0, "user", question),
        (1, 1, "assistant", answer),
        (1, 2, "user", []),
        (1, 3, "user", None),
    ]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, content array<struct<{fields}>>"
    )

    (example,) = format_conversations(turns, "content").collect()

    assert example.formatted == (
        "<|im_start|>user<|im_sep|>Compare <\\|image_1|>\n<|image_1|>\n<|audio_2|><|im_end|>"
        "<|im_start|>assistant<|im_sep|><|document_3|>\nDone\n<|file_4|><|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|><|im_start|>user<|im_sep|><|im_end|>"
    )
    token_counts = [
        (attachment.uri, attachment.tokens) for attachment in example.attachments
    ]
    assert token_counts == [("a.png", 4), ("b.wav", 38), ("c.pdf", 512), ("d.mp4", 256)]
    assert all(
        example.formatted.startswith(f"<|{a.kind}_{a.number}|>", a.start)
        for a in example.attachments
    )
    assert [
        example.formatted[span.start : span.end] for span in example.loss_spans
    ] == ["Done"]
    assert example.expanded_tokens == 6 + 4 + 38 + 512 + 1 + 256
    assert audit_chat_examples(
        format_conversations(turns.limit(0), "content")
    ).isEmpty()


def test_formatting_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    training_examples.chat_examples(spark, small_dir).explain()

    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas|RDD", plan)


# Packing


def test_packing_covers_each_token_once_with_minimal_padding(spark, medium_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    encodings = tokenizer.encode_batch(table["text"], add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(table["doc_id"], encodings)
    }

    chunks = sorted(training_examples.packed_documents(spark, medium_dir).collect())

    covered = dict.fromkeys(token_ids, 0)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            covered[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        covered[chunk.doc_id] += chunk.length
    assert covered == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_by_sequence(chunks)
    ]
    assert max(lengths) <= 4096
    assert np.mean(lengths) > 0.99 * 4096


@pytest.mark.parametrize("tokenizer_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, tokenizer_name):
    rng = random.Random(2)
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{tokenizer_name}"
    fragments = [
        "<|endoftext|>",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "Word",
        *"   \n\t\x1c\x85\xa0\u0301İßÿÉ×µ中😀7.,'<!_e",
    ]
    texts = [
        None,
        "",
        "long " * 50_000,
        "x" * 20_000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]

    chunks = pack_examples(
        create_documents_df(spark, list(enumerate(texts))), tokenizer_path
    ).collect()

    actual_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for chunk in sorted(chunks):
        actual_ids[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        assert actual_ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ], repr(text)
    assert max(map(len, group_by_sequence(chunks))) <= SequenceLimits().segments


def test_instruction_packing_respects_all_limits_regardless_of_row_order(spark):
    rng = random.Random(3)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    rows = [
        (n, "ask " * rng.randrange(120), " ".join(generate_words(n, rng.randrange(25))))
        for n in range(600)
    ]
    rows += [rows[0], (None, None, None), (600, "ask " * 300, "say " * 300)]
    schema = "doc_id long, question string, text string"
    input_dfs = [
        spark.createDataFrame(ordering, schema).coalesce(1)
        for ordering in (rows, rng.sample(rows, len(rows)))
    ]

    chunks, reordered_chunks = (
        pack_examples(df, None, limits, "question", pool_size=200).collect()
        for df in input_dfs
    )

    assert chunks == reordered_chunks
    loads = np.array(
        [
            np.sum([(c.length, 1, c.loss_tokens) for c in sequence], 0)
            for sequence in group_by_sequence(chunks)
        ]
    )
    assert (loads <= limits).all()
    assert len(loads) <= 1.1 * (loads.sum(axis=0) / limits).max()
    assert sum(chunk.loss_tokens for chunk in chunks if chunk.doc_id == 600) == 301
    assert sum(chunk.start == 0 for chunk in chunks) == len(rows)
    assert pack_examples(spark.createDataFrame([], schema)).isEmpty()


def test_packs_very_short_documents_into_full_sequences(spark, tmp_path):
    create_documents_df(spark, [(n, "a b c") for n in range(4096)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/documents.parquet")

    assert (
        len(
            group_by_sequence(
                training_examples.packed_documents(spark, str(tmp_path)).collect()
            )
        )
        == 4
    )


def test_fast_path_requires_tokenizer_that_encodes_words_independently():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    assert training_examples._make_text_encoder(tokenizer).__name__ == "encode_by_word"

    tokenizer.add_tokens(["new york"])
    assert training_examples._make_text_encoder(tokenizer).__name__ == "encode"


def test_token_cache_stores_rare_words_compactly():
    words = [b"word%d" % i for i in range(150_000)]

    tracemalloc.start()
    cache = training_examples._WordTokenCache(lambda word: word[::-1] + b"\n\t")
    assert all(cache[word] for word in words)
    allocated_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()

    assert allocated_bytes < 60 * len(words)
    cache.encode = pytest.fail
    assert all(cache[word] == word[::-1] + b"\n\t" for word in words)


def test_token_cache_returns_same_ids_after_eviction(monkeypatch):
    monkeypatch.setattr(training_examples._WordTokenCache, "MAX_WORDS", 3)
    monkeypatch.setattr(training_examples._WordTokenCache, "BUCKETS", 1)
    cache = training_examples._WordTokenCache(bytes.upper)

    for word in random.Random(4).choices(
        [b"", b"a", b"ab", b"b", b"QQ==", b"x" * 40], k=300
    ):
        assert cache[word] == word.upper()
        assert len(cache) <= cache.words <= 3


def test_bin_packing_heuristic_is_near_optimal():
    def compute_optimal_bin_count(demands):
        """Return the minimum bin count by running next-fit on every permutation; at least one is optimal."""
        bin_counts = []
        for ordering in permutations(demands):
            loads = [(0, 0, 0)]
            for demand in ordering:
                new_load = tuple(map(sum, zip(loads[-1], demand)))
                loads[-1:] = (
                    [new_load]
                    if all(map(int.__le__, new_load, capacity))
                    else [loads[-1], demand]
                )
            bin_counts.append(len(loads))
        return min(bin_counts)

    rng = random.Random(1)
    capacity = (100, 3, 50)
    extra_bins = []
    for _ in range(40):
        demands = [
            (length, 1, rng.randint(0, min(length, 40)))
            for length in rng.choices(range(10, 80), k=6)
        ]
        extra_bins.append(
            len(training_examples.pack_vectors(np.array(demands), np.array(capacity)))
            - compute_optimal_bin_count(demands)
        )

    assert set(extra_bins) <= {0, 1} and np.mean(extra_bins) < 0.2
