"""Final preprocessing steps for LLM training: chat template formatting and sequence packing."""

from __future__ import annotations

import json
import os
import re
from array import array
from binascii import a2b_base64, b2a_base64
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
# Matches the first character of this template's control tokens, and of <s>, </s>, [INST] and [/INST] from other
# templates. Escaping inserts one more backslash after that character, so it is reversible even for escaped text.
CONTROL_TOKEN_START_PATTERN = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


class AttachmentCosts(NamedTuple):
    """Model-specific token costs per attachment type, with a fallback for attachments of unknown size."""

    image_patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256
    unknown_size_tokens: int = 256


def estimate_tokens(text: Column) -> Column:
    """Count words, digits and punctuation runs as an approximate lower bound on the subword token count."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"))


def render_content_part(
    part: Column, costs: AttachmentCosts, count_tokens: Callable[[Column], Column]
) -> Column:
    """Convert a content part to a ``kind, text, tokens`` struct based on its type. Unknown types map to ``file``."""
    text = F.coalesce(part["text"], F.lit(""))
    patches = F.ceil(part["width"] / costs.image_patch_pixels) * F.ceil(
        part["height"] / costs.image_patch_pixels
    )
    tokens_by_type = {
        "text": count_tokens(text),
        "image": patches,
        "audio": F.ceil(part["seconds"] * costs.audio_tokens_per_second),
        "document": part["pages"].cast("long") * costs.tokens_per_page,
    }
    part_type = F.coalesce(part["type"], F.lit("text"))
    token_counts = [
        F.when(part_type == kind, count) for kind, count in tokens_by_type.items()
    ]
    return F.struct(
        F.when(part_type.isin(*tokens_by_type), part_type)
        .otherwise("file")
        .alias("kind"),
        F.regexp_replace(text, CONTROL_TOKEN_START_PATTERN, r"$1\\").alias("text"),
        F.coalesce(*token_counts, F.lit(costs.unknown_size_tokens))
        .cast("long")
        .alias("tokens"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations for training, with their loss masks."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def format_conversations(
    turns: DataFrame,
    parts_column: str | None = None,
    costs: AttachmentCosts = AttachmentCosts(),
    turns_per_segment: int | None = None,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Apply the chat template to turns (``conv_id, turn, role`` and content parts), giving one text per conversation.

    ``parts_column`` names an array of structs with the ``PART_FIELDS``; if omitted, ``text`` is each turn's only part.
    A turn is rendered as ``<|im_start|>role<|im_sep|>parts<|im_end|>``, with newlines between parts. Texts and roles
    are escaped reversibly, and non-text parts become sequentially numbered placeholders such as ``<|image_2|>``.

    Returns ``conv_id, segment, n_turns, formatted``; ``loss_spans``, which cover the assistant's text; ``attachments``,
    with each placeholder's start offset, URI and token count; and ``expanded_tokens``, where text is measured with
    ``count_tokens``. Spans are in code points, end exclusive. By default each conversation is one example, regardless
    of length. If that is too large for a row, ``turns_per_segment`` splits it into consecutive segments of at most
    that many turns, each a separate example; ``n_segments`` holds the segment count.

    Null texts and roles are treated as empty, and a turn without parts has empty text. Null turn numbers sort last,
    ties are broken by role and content, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    text_part = {"type": F.lit("text"), "text": F.col("text")}
    default_parts = F.array(
        F.struct(
            *[
                text_part.get(n, F.lit(None)).cast(t).alias(n)
                for n, t in PART_FIELDS.items()
            ]
        )
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    example_keys = (
        ["conv_id", "segment", "n_segments"] if turns_per_segment else ["conv_id"]
    )
    segment_window = Window.partitionBy(*example_keys)
    running_window = segment_window.orderBy("turn", "part_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_text = F.col("part.kind") == "text"

    turns = turns.select(
        "conv_id",
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        (F.col(parts_column) if parts_column else default_parts).alias("parts"),
    )
    if turns_per_segment:
        turns = _assign_segments(turns, turns_per_segment)
    parts = (
        turns.withColumn(
            "turn", F.row_number().over(segment_window.orderBy("turn", "role", "parts"))
        )
        .select("*", F.posexplode_outer("parts").alias("part_number", "source"))
        .withColumn("part", render_content_part(F.col("source"), costs, count_tokens))
        .withColumn("number", F.count_if(~is_text).over(running_window))
    )

    header = F.concat(
        F.lit(TURN_START),
        F.regexp_replace("role", CONTROL_TOKEN_START_PATTERN, r"$1\\"),
        F.lit(ROLE_END),
    )
    placeholder = F.format_string("<|%s_%d|>", "part.kind", "number")
    rendered_parts = (
        parts.withColumns(
            {
                "before": F.when(F.col("part_number") > 0, "\n").otherwise(header),
                "body": F.when(is_text, F.col("part.text")).otherwise(placeholder),
                "after": F.when(
                    F.col("part_number") < F.size("parts") - 1, ""
                ).otherwise(TURN_END),
            }
        )
        .withColumn("piece", F.concat("before", "body", "after"))
        .withColumn(
            "end", F.sum(F.length("piece")).over(running_window) - F.length("after")
        )
        .withColumn("start", F.col("end") - F.length("body"))
    )

    loss_span = F.when(
        is_text & (F.col("role") == "assistant"), F.struct("start", "end")
    )
    attachment = F.when(
        ~is_text, F.struct("number", "part.kind", "source.uri", "start", "part.tokens")
    )
    examples = rendered_parts.groupBy(*example_keys).agg(
        F.max("turn").cast("long").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        F.sort_array(F.collect_list(attachment)).alias("attachments"),
        F.sum("part.tokens").alias("expanded_tokens"),
    )
    if turns_per_segment:
        return examples
    return examples.withColumns(
        {"segment": F.lit(0).cast("long"), "n_segments": F.lit(1).cast("long")}
    )


def _assign_segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Assign each turn a ``segment`` by position, ranking per turn-number range so no task sorts all the turns."""
    turns = turns.withColumn(
        "range", F.struct("conv_id", F.shiftright("turn", 10).alias("number"))
    )
    conversation_window = Window.partitionBy("range.conv_id")
    ranges = turns.groupBy("range").agg(F.count("*").alias("turns"))
    ranges = ranges.select(
        "range",
        (
            F.sum("turns").over(conversation_window.orderBy("range.number"))
            - F.col("turns")
        ).alias("earlier"),
        F.ceil(F.sum("turns").over(conversation_window) / turns_per_segment).alias(
            "n_segments"
        ),
    )
    position = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy("range").orderBy("turn", "role", "parts")
        )
        - 1
    )
    return turns.join(ranges, "range").withColumn(
        "segment", F.floor(position / turns_per_segment)
    )


def audit_chat_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash the content a trainer would see, for reconciliation with the source.

    Returns ``conv_id, n_turns, turns_sha256`` (over each turn's role and text, each followed by a newline),
    ``loss_chars, loss_sha256`` (over the unescaped text under the loss mask) and ``formatted_chars``. Partial SHA-256
    digests cannot be merged, so unlike formatting, the audit collects all segments of a split conversation into one
    row. Single-segment conversations are hashed in the partition that formatted them, so their text is not reshuffled.
    """
    escaped_pattern = CONTROL_TOKEN_START_PATTERN + r"\\"

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(ROLE_END), F.lit(position)) for position in (1, 2)
        )
        lines = F.concat(
            F.substr(role, F.lit(len(TURN_START) + 1)), F.lit("\n"), text, F.lit("\n")
        )
        return F.regexp_replace(lines, escaped_pattern, "$1")

    def extract_span(span: Column) -> Column:
        return F.regexp_replace(
            F.substr("formatted", span["start"] + 1, span["end"] - span["start"]),
            escaped_pattern,
            "$1",
        )

    turns = F.array_remove(F.split("formatted", rf"\Q{TURN_END}\E"), "")
    segments = examples.select(
        "conv_id",
        "segment",
        "n_segments",
        F.size(turns).cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(F.transform(turns, parse_turn), "").alias("turns"),
        F.array_join(F.transform("loss_spans", extract_span), "").alias("loss"),
    )

    def compute_digest(turns_text: Column, loss_text: Column) -> Column:
        return F.struct(
            F.unhex(F.sha2(turns_text, 256)).alias("turns"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.unhex(F.sha2(loss_text, 256)).alias("loss"),
        )

    is_single_segment = F.col("n_segments") == 1
    multi_segment_digest = compute_digest(
        F.array_join("segments.turns", ""), F.array_join("segments.loss", "")
    )
    return (
        segments.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.first(
                F.when(is_single_segment, compute_digest(F.col("turns"), F.col("loss")))
            ).alias("digest"),
            F.sort_array(
                F.collect_list(
                    F.when(~is_single_segment, F.struct("segment", "turns", "loss"))
                )
            ).alias("segments"),
        )
        .withColumn("digest", F.coalesce("digest", multi_segment_digest))
        .select(
            "conv_id",
            "n_turns",
            F.lower(F.hex("digest.turns")).alias("turns_sha256"),
            "digest.loss_chars",
            F.lower(F.hex("digest.loss")).alias("loss_sha256"),
            "formatted_chars",
        )
    )


# Matches Latin-1 letters, which Unicode normalization does not change, and any trailing ASCII punctuation.
PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@]*)")
# Configuration of a tokenizer that drops whitespace, lowercases text and splits letters from punctuation.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class SequenceLimits(NamedTuple):
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


# Plain documents can be very short, so raise the segment limit to let them fill a sequence.
DOCUMENT_LIMITS = SequenceLimits(segments=2048)


class ExampleChunk(NamedTuple):
    """A contiguous slice of one example's tokens. The last ``loss_tokens`` tokens contribute to the loss."""

    doc_id: int
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    token_ids: bytes


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per chunk, with a checksum of its token IDs."""
    chunks = pack_examples(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        tokenizer_file,
        DOCUMENT_LIMITS,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    eos_token_id: int = 2,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, subject to limits on tokens, segments and loss tokens.

    An example consists of an optional prompt, its ``text`` and ``eos_token_id``; the prompt is excluded from the loss.
    An example is split into chunks only if it does not fit in an empty sequence. Each task packs its own partition,
    ``pool_size`` chunks at a time, and carries each pool's least-filled sequence over to the next pool. No shuffle is
    needed, and memory use does not grow with the input. The tokenizer defaults to ``word_bpe_49k.json`` in the
    directory set by ``TOKENIZER_DIR``.

    Returns one row per chunk: ``doc_id, start, length, loss_tokens, doc_tokens``, ``token_ids`` as little-endian
    32-bit integers, ``sequence_id``, the ``offset`` within that sequence, and ``padded_length`` (the sequence length if
    it is a power of two, otherwise the token limit). Null texts and prompts are treated as empty. All rows are packed,
    including duplicates and rows with a null ID. Ties between chunks are broken by the smaller ID. Other columns are
    ignored, and empty input returns no rows.
    """
    if min(limits) < 1:
        raise ValueError(f"Every limit must be at least 1: {limits}")
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    tokenizer_bc = examples.sparkSession.sparkContext.broadcast(
        {"tokenizer": Path(tokenizer_file).read_text("utf-8")}
    )
    columns = [*ExampleChunk._fields, "sequence", "offset", "used"]
    schema = pa.schema(
        [(name, pa.binary() if name == "token_ids" else pa.int64()) for name in columns]
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[ExampleChunk]:
        # A Python worker retains its copy of a broadcast, so later tasks reuse the encoder and its warm word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _make_text_encoder(
                Tokenizer.from_str(tokenizer_bc.value["tokenizer"])
            )
        encode = tokenizer_bc.value["encoder"]
        for batch in batches:
            for doc_id, prompt, text in zip(*batch.columns):
                prompt_ids = encode(prompt.as_py())
                ids = (
                    prompt_ids
                    + encode(text.as_py())
                    + eos_token_id.to_bytes(4, "little")
                )
                start, doc_tokens = 0, len(ids) // 4
                while start < doc_tokens:
                    loss_start = max(start, len(prompt_ids) // 4)
                    end = min(
                        doc_tokens,
                        start + limits.tokens,
                        loss_start + limits.loss_tokens,
                    )
                    loss_tokens = max(end - loss_start, 0)
                    yield ExampleChunk(
                        doc_id.as_py(),
                        start,
                        end - start,
                        loss_tokens,
                        doc_tokens,
                        ids[4 * start : 4 * end],
                    )
                    start = end

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, sequence_index = tokenize_and_chunk(batches), 0
        pool = list(islice(chunks, pool_size))
        while pool:
            demands = np.array([(chunk.length, 1, chunk.loss_tokens) for chunk in pool])
            sequences = sorted(
                pack_vectors(demands, np.array(limits)),
                key=lambda indices: -demands[indices, 0].sum(),
            )
            next_pool = list(islice(chunks, pool_size))
            if next_pool:
                next_pool += [pool[i] for i in sequences.pop()]
            rows = []
            for indices in sequences:
                ends = np.cumsum(demands[indices, 0]).tolist()
                rows += [
                    (*pool[i], sequence_index, end - pool[i].length, ends[-1])
                    for i, end in zip(indices, ends)
                ]
                sequence_index += 1
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
            pool = next_pool

    prompt = F.coalesce(prompt_column, F.lit("")) if prompt_column else F.lit("")
    return (
        examples.select(
            "doc_id",
            prompt.alias("prompt"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        # Sort for determinism: a retried task must build the same sequences regardless of input row order.
        .sortWithinPartitions("doc_id", "prompt", "text")
        .mapInArrow(
            pack_partition,
            ", ".join(
                f"{name} {'binary' if name == 'token_ids' else 'long'}"
                for name in columns
            ),
        )
        .select(
            *ExampleChunk._fields,
            (
                F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("sequence")
            ).alias("sequence_id"),
            "offset",
            F.when(F.bit_count("used") == 1, F.col("used"))
            .otherwise(limits.tokens)
            .alias("padded_length"),
        )
    )


def pack_vectors(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Return the row indices in each bin, packed with the dot-product heuristic (Panigrahy et al., 2011).

    Bins are filled one at a time. Among the items that still fit, each step picks the one whose demand has the largest
    dot product with the bin's remaining capacity. Each dimension is weighted by its mean demand, so the scarcest
    resource has the most influence.
    """
    weighted_demands = demands / capacity * demands.mean(axis=0) / capacity
    demands_by_dimension = np.ascontiguousarray(demands.T)
    unassigned = np.ones(len(demands), bool)
    bins = []
    while unassigned.any():
        remaining_capacity = capacity.copy()
        fits = unassigned.copy()
        bin_indices = []
        while fits.any():
            best_index = int(
                np.where(
                    fits, weighted_demands @ (remaining_capacity / capacity), -1
                ).argmax()
            )
            bin_indices.append(best_index)
            remaining_capacity -= demands[best_index]
            unassigned[best_index] = False
            fits &= unassigned & (
                demands_by_dimension <= remaining_capacity[:, None]
            ).all(axis=0)
        bins.append(bin_indices)
    return bins


class _WordTokenCache(dict):
    """Two-tier cache of token IDs for short words. All entries are evicted when it reaches ``MAX_WORDS``.

    A dict entry uses several times the memory of its word and IDs, and most words are rare. All cached words are
    therefore stored in hash buckets of raw bytes, one line per word: the word, a tab and its Base64-encoded IDs
    (neither field contains whitespace). Only the first ``MAX_RECURRING_WORDS`` words to recur are also promoted to the
    dict, where a hit is a direct lookup.
    """

    MAX_WORDS = 650_000
    MAX_WORD_BYTES = 32
    MAX_RECURRING_WORDS = 85_000
    BUCKETS = 2**16

    __slots__ = ("buckets", "encode", "words")

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.buckets, self.words = [b"\n"] * self.BUCKETS, 0

    def __missing__(self, word: bytes) -> bytes:
        bucket_index = hash(word) % self.BUCKETS
        if bucket_tail := self.buckets[bucket_index].partition(b"\n%b\t" % word)[2]:
            ids = a2b_base64(bucket_tail.partition(b"\n")[0])
            if len(self) < self.MAX_RECURRING_WORDS:
                self[word] = ids
            return ids
        ids = self.encode(word)
        if len(word) <= self.MAX_WORD_BYTES:
            if self.words >= self.MAX_WORDS:
                self.clear()
            self.buckets[bucket_index] += b"%b\t%b" % (word, b2a_base64(ids))
            self.words += 1
        return ids


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Build a function that encodes text to token IDs, serialized as 32-bit integers.

    A tokenizer that drops whitespace, lowercases text and splits letters from punctuation encodes each word
    independently. In that case token IDs are cached per word and plain words are passed directly to the BPE model,
    which produces the same IDs several times faster. Any other tokenizer falls back to encoding the full text.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    normalizer, pre_tokenizer = (
        json.loads(step.__getstate__()) if step else {}
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        normalizer.get("normalizers") != WORDWISE_NORMALIZERS
        or pre_tokenizer.get("pretokenizers") != WORDWISE_PRE_TOKENIZERS
        or not all(re.fullmatch(r"<\|\w+\|>", token) for token in added_tokens)
        or getattr(model, "dropout", None)
    ):
        return encode
    # The BPE model expects lowercase letters in the pre-tokenizer's byte-level representation.
    letters = filter(PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
    byte_level_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter.lower())[0][0]
        for letter in letters
    }

    def encode_word(word: bytes) -> bytes:
        match = PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if not match:
            return encode(word.decode())
        # A word with uppercase letters or trailing punctuation reuses the cached IDs of its normalized form.
        if (normalized_word := match[1].lower().encode()) != word:
            return cache[normalized_word] + cache[match[2].encode()]
        return array(
            "I",
            [token.id for token in model.tokenize(match[1].translate(byte_level_map))],
        ).tobytes()

    cache = _WordTokenCache(encode_word)

    def encode_by_word(text: str) -> bytes:
        return b"".join(map(cache.__getitem__, text.encode().split()))

    return encode_by_word
