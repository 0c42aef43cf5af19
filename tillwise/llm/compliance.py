"""Compliance checks for training data: URL filtering, license detection and PII detection."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.llm.license_templates import LICENSE_TEMPLATES

# Rule tables up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20

# The default policy, as (verdict, host, path) tuples.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, using the default policy or a CSV file of ``verdict,host,path`` rules."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    if rules_file:
        rules = spark.read.csv(
            rules_file, schema="verdict string, host string, path string", header=True
        )
    else:
        rule_structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
        rules = (
            spark.range(1, numPartitions=1)
            .select(F.inline(rule_structs))
            .toDF("verdict", "host", "path")
        )
    return apply_url_rules(pages, rules)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Match URLs against ``verdict, host, path`` rules with an equi-join that scales to any number of rules.

    A rule matches its host and all subdomains when the URL's path starts with the rule's path. Each URL is exploded
    into host-suffix/path-prefix lookup keys, limited to the host depths and path lengths present in the rules. The
    join key is the first ``prefix_bytes`` of each key's SHA-256, and the full digest confirms the match. The longest
    rule takes precedence; ties go to the longer host, then to ``block``.

    Returns ``page_id, host, path, rule, verdict`` per page. Unmatched pages get a null rule and the ``default``
    verdict. A URL that is null or lacks ``://`` has an empty host and path. Rows are deduplicated and extra columns are
    ignored. A rule without a path matches every path; rules without a host or a known verdict are ignored.
    """
    lower_host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = (
        rules.where((F.col("host") != "") & F.col("verdict").isin("allow", "block"))
        .groupBy(
            lower_host.alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .where((F.col("rule_path") == "") | F.col("rule_path").startswith("/"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_digest", F.unhex(F.sha2("rule", 256)))
        .withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes))
    )
    # Collects one row per distinct (host depth, path length), regardless of the number of rules.
    rule_stats = (
        rules.groupBy(
            F.size(F.split("rule_host", r"\.")).alias("depth"),
            F.length("rule_path").alias("length"),
        )
        .agg(F.sum(2 * F.octet_length("rule") + 128).alias("bytes"))
        .collect()
    )
    # Rebalance rules too large to broadcast: a separate shuffle lets the join split partitions skewed by a hot host.
    rules = rules.hint(
        "broadcast"
        if sum(row.bytes for row in rule_stats) <= MAX_BROADCAST_BYTES
        else "rebalance"
    )

    url = F.coalesce("url", F.lit(""))
    lookup_keys = [
        F.concat(
            F.substring_index("host", ".", -row.depth),
            F.substring("path", 1, row.length),
        )
        for row in rule_stats
    ]
    precedence = F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")
    return (
        pages.select(
            "page_id",
            F.regexp_extract(url, "://([^/?#]*)", 1).alias("host"),
            F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        )
        .withColumn("host", lower_host)
        .withColumn(
            "expression",
            F.explode_outer(
                F.array_distinct(F.array(*lookup_keys).cast("array<string>"))
            ),
        )
        .withColumn("digest", F.unhex(F.sha2("expression", 256)))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
        .join(rules, "prefix", "left")
        .groupBy("page_id", "host", "path")
        .agg(
            F.max(F.when(F.col("digest") == F.col("rule_digest"), precedence)).alias(
                "winner"
            )
        )
        .select(
            "page_id",
            "host",
            "path",
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )


# Every template contains one of these cue keywords, so only text near a cue needs to be scanned.
LICENSE_CUES = (
    "licens",
    "licenc",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
)
# Matches a negating phrase directly before a license mention.
NEGATION = re.compile(
    r"\b(?:not|never|no longer|formerly|previously)(?: (?:\w+ed|available))?(?: under)?$"
)
# Versions, negations and words that distinguish related licenses. A difference in any of these rejects the match.
DECISIVE_WORD = re.compile(
    r"[0-9.]+|not?|never|nc|nd|sa|noncommercial|noderivatives|sharealike|lesser|library|affero|gnu|apache|mit|mozilla"
)
LICENSE_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")
LIST_NUMBER = re.compile(r"^[ \t*#/]*[0-9][.)](?= +[A-Z])", re.MULTILINE)
FINDINGS_TYPE = (
    "array<struct<start long, end long, license string, saved_bytes long, similarity double,"
    " missing_words array<string>, added_words array<string>>>"
)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices in each document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    cues: Sequence[str] = LICENSE_CUES,
    min_similarity: float = 0.85,
    winners: int = 6,
) -> DataFrame:
    """Detect license notices using compression-based similarity to license templates.

    At each cue keyword, a block of text just wide enough for the template is compressed with and without that template
    as a raw zstandard dictionary. Templates are ranked by bytes saved relative to an exact match, and the top
    ``winners`` are shortlisted. Compression cannot distinguish version 2 from version 3, so a word-level diff verifies
    each candidate: at least ``min_similarity`` of the words must match, and no difference may be a ``DECISIVE_WORD``.
    If several pass, the one that accounts for the most words is chosen, with ties broken alphabetically.

    Returns ``doc_id``, the sorted distinct ``licenses`` and the ``findings`` in text order for each row. A finding has
    a span (code points, end exclusive), the bytes saved and the missing and added words. Case, punctuation, line breaks
    and negated mentions are ignored. Texts are never truncated, and null or empty texts have no findings. Rows are
    neither filtered nor deduplicated, empty input gives empty output, and extra columns are ignored.
    """
    tokenized = [
        (name, LICENSE_WORD.findall(text.lower()))
        for name, texts in templates.items()
        for text in texts
    ]
    if without_cue := [
        name
        for name, words in tokenized
        if not any(cue in " ".join(words) for cue in cues)
    ]:
        raise ValueError(
            f"These templates hold no cue and would never be found: {without_cue}"
        )
    radius = 2 * max(len(" ".join(words)) for _, words in tokenized)
    cue_pattern = re.compile(
        "|".join(r"\W+".join(map(re.escape, cue.split())) for cue in cues),
        re.IGNORECASE,
    )
    arrow_type = to_arrow_type(DataType.fromDDL(FINDINGS_TYPE))

    @F.arrow_udf(FINDINGS_TYPE)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _NoticeMatcher(tokenized, cue_pattern, min_similarity, winners)
        for texts in batches:
            findings = []
            for text in (value.as_py() or "" for value in texts):
                blocks = _candidate_blocks(text, cue_pattern, radius)
                findings.append(
                    _remove_overlaps(
                        [
                            match
                            for block in blocks
                            for match in matcher.find(text, *block)
                        ]
                    )
                )
            yield pa.array(findings, arrow_type)

    # Prefilter in the JVM so that texts without a cue (nearly all of them) are never serialized to Python.
    lower_text, cue_predicates = F.lower("text"), []
    for cue in map(str.split, cues):
        longest = max(cue, key=len)
        cue_predicates.append(
            lower_text.contains(longest)
            if len(longest) > 3
            else lower_text.rlike(r"\W+".join(cue))
        )
    has_cue = F.array_contains(F.array(*cue_predicates), True)
    return documents.select(
        "doc_id", find_notices(F.when(has_cue, F.col("text"))).alias("findings")
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


def _candidate_blocks(
    text: str, cue_pattern: re.Pattern, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield bounded-size blocks covering all text within ``radius`` of a cue, so each notice fits entirely in one."""
    covered_until = -1
    for cue in cue_pattern.finditer(text):
        if cue.start() > covered_until:
            covered_until = cue.start() + radius
            yield max(cue.start() - radius, 0), covered_until + radius


def _remove_overlaps(findings: list[dict]) -> list[dict]:
    """Deduplicate full or partial repeats from adjacent blocks, preferring the earliest, then longest, span."""
    deduplicated = []
    for finding in sorted(
        findings, key=lambda finding: (finding["start"], -finding["end"])
    ):
        if not deduplicated or finding["start"] >= deduplicated[-1]["end"]:
            deduplicated.append(finding)
    return deduplicated


@dataclass(frozen=True, eq=False)
class _LicenseTemplate:
    """A tokenized license, its dictionary compressor, and the word window ``before`` and ``after`` a cue."""

    name: str
    words: list[str]
    primed: zstandard.ZstdCompressor
    before: int
    after: int


class _NoticeMatcher:
    """Match text against license templates, using one compressor per template initialized once per task."""

    def __init__(
        self,
        tokenized: list[tuple[str, list[str]]],
        cues: re.Pattern,
        min_similarity: float,
        winners: int,
    ):
        self.cues = cues
        self.min_similarity = min_similarity
        self.winners = winners
        # Fast compression levels miss short matches. Small tables keep the lazy strategy cheap on small blocks.
        zstd_params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            min_match=4,
            window_log=14,
            hash_log=10,
            chain_log=10,
            search_log=3,
        )
        self.plain = zstandard.ZstdCompressor(compression_params=zstd_params)
        self.saved_bytes = lru_cache(maxsize=10_000)(self._saved_bytes)
        self.vocabulary = {word for _, words in tokenized for word in words}
        self.full_savings = {}
        for name, words in sorted(tokenized):
            template_text = " ".join(words)
            content = f"{'<' * 8} {template_text} {'>' * 8}".encode()
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=zstd_params)
            indices = [
                template_text.count(" ", 0, cue.start())
                for cue in cues.finditer(template_text)
            ]
            margin = 1 + len(words) // 5
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=zstd_params
            )
            template = _LicenseTemplate(
                name,
                words,
                compressor,
                max(indices) + margin,
                len(words) - min(indices) + margin,
            )
            self.full_savings[template] = max(
                self.saved_bytes(template, template_text), 1
            )

    def find(self, text: str, start: int, end: int) -> Iterator[dict]:
        block = LIST_NUMBER.sub(lambda match: " " * len(match[0]), text[start:end])
        tokens = list(LICENSE_WORD.finditer(block))
        words = [token[0].lower().replace("licenc", "licens") for token in tokens]
        normalized_text = " ".join(words)
        for cue_index in (
            normalized_text.count(" ", 0, cue.start())
            for cue in self.cues.finditer(normalized_text)
        ):
            # Confirmed notices are masked out, so their remaining cues are skipped.
            if words[cue_index] and (confirmed := self._confirm(words, cue_index)):
                *_, first, last, finding = min(confirmed, key=lambda entry: entry[:2])
                yield {
                    "start": start + tokens[first].start(),
                    "end": start + tokens[last - 1].end(),
                    **finding,
                }
                words[first:last] = [""] * (last - first)

    def _confirm(self, words: list[str], cue_index: int) -> list[tuple]:
        """Verify the top-ranked templates at a cue. Each returned match starts with its sort key (lowest is best)."""
        confirmed = []
        for template, saved_bytes in self._rank(words, cue_index):
            # Include a few preceding words, which may negate the notice.
            offset = max(cue_index - template.before - 4, 0)
            match = self._compare(
                template.words,
                words[offset : cue_index + template.after],
                cue_index - offset,
            )
            if match:
                first, last, diff = match
                cost = (
                    len(diff["added_words"])
                    + len(diff["missing_words"])
                    - (last - first)
                )
                finding = {"license": template.name, "saved_bytes": saved_bytes, **diff}
                confirmed.append(
                    (cost, template.name, offset + first, offset + last, finding)
                )
        return confirmed

    def _rank(
        self, words: list[str], cue_index: int
    ) -> list[tuple[_LicenseTemplate, int]]:
        """Return the top ``(template, bytes saved)`` pairs at a cue, ranked by savings relative to an exact match."""
        savings = {}
        for template in self.full_savings:
            block = words[
                max(cue_index - template.before, 0) : cue_index + template.after
            ]
            # Drop out-of-vocabulary words, which cannot save any bytes and would only add noise.
            savings[template] = self.saved_bytes(
                template, " ".join(filter(self.vocabulary.__contains__, block))
            )
        return sorted(
            savings.items(), key=lambda entry: -entry[1] / self.full_savings[entry[0]]
        )[: self.winners]

    def _saved_bytes(self, template: _LicenseTemplate, block: str) -> int:
        """Return the bytes saved by compressing a block with the template dictionary rather than without it."""
        # Pad the block because zstandard does not start a match in the last bytes of its input, and stores a block
        # uncompressed if the gain is small.
        padded = f"# {block} {'#' * 64}".encode()
        return len(self.plain.compress(padded)) - len(template.primed.compress(padded))

    def _compare(
        self, expected: list[str], words: list[str], cue: int
    ) -> tuple[int, int, dict] | None:
        """Align template and text on their longest common run. Return the matching range and diff at the cue, if any."""
        anchor = SequenceMatcher(
            None, expected, words, autojunk=False
        ).find_longest_match()
        margin = 1 + len(expected) // 5
        offset = max(anchor.b - anchor.a - margin, 0)
        window = words[offset : anchor.b - anchor.a + len(expected) + margin]
        matches = SequenceMatcher(
            None, expected, window, autojunk=False
        ).get_matching_blocks()[:-1]
        if not matches:
            return None
        first = matches[0].b
        last = matches[-1].b + matches[-1].size
        if not first <= cue - offset < last:
            # The match belongs to an adjacent notice with its own cues. Mask it and retry.
            return self._compare(
                expected,
                words[: offset + first]
                + [""] * (last - first)
                + words[offset + last :],
                cue,
            )
        matched_in_template = {
            position
            for match in matches
            for position in range(match.a, match.a + match.size)
        }
        matched_in_text = {
            position
            for match in matches
            for position in range(match.b, match.b + match.size)
        }
        missing = [
            word
            for position, word in enumerate(expected)
            if position not in matched_in_template
        ]
        added = [
            window[position]
            for position in range(first, last)
            if position not in matched_in_text
        ]
        similarity = len(matched_in_text) / max(len(expected), last - first)
        if similarity < self.min_similarity or any(
            map(DECISIVE_WORD.fullmatch, missing + added)
        ):
            return None
        if NEGATION.search(" ".join(words[: offset + first][-4:])):
            return None
        return (
            offset + first,
            offset + last,
            {"similarity": similarity, "missing_words": missing, "added_words": added},
        )


def passes_luhn(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def passes_mod_97(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def has_octets(candidate: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in candidate.split(".")
    )


def has_phone_length(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15


def is_issued_ssn(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(candidate: str) -> bool:
    """Check for letters, digits and many distinct characters, to tell generated keys from placeholders and names."""
    return (
        len(set(candidate)) >= 10
        and any(map(str.isdigit, candidate))
        and any(map(str.isalpha, candidate))
    )


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type: its regex pattern, validator, base score and supporting context words."""

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str


# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# (*SKIP) resumes the search after a run that failed to match. Results are the same, but long runs take linear time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        "email mail contact kontakt courriel correo",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        has_octets,
        0.75,
        "ip host server client address adresse",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        passes_luhn,
        0.8,
        "card credit visa mastercard karte carte tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        has_phone_length,
        0.75,
        "phone tel call mobile fax telefon",
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z][A-Z][0-9])(?:{IBAN})\b",
        passes_mod_97,
        0.85,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_issued_ssn,
        0.4,
        "ssn social security",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{3,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
        has_phone_length,
        0.3,
        "phone tel call mobile fax telefon téléphone teléfono",
    ),
    # A long value in an assignment. Only reported if the context, such as the variable name, indicates a secret.
    Recognizer(
        "secret",
        r"""[=:] *(?:Bearer )?["']?\K[A-Za-z0-9_+/-]{16,}+=*""",
        looks_random,
        0.4,
        "key apikey secret token password passwd authorization credential",
    ),
)
# Negative context words, which suggest that a nearby number is not PII.
IMPERSONAL_CONTEXT = frozenset(
    "version release build order invoice serial isbn sku tracking dummy sample".split()
)
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25
# These PII types score high enough that negative context never drops them below the default threshold.
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind string, start long, end long, score double>>"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and offsets for each document, without exposing the matched values.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` is the hash of that list restricted to the four
    context-independent ``BASE_KINDS``, so that two runs can be compared cheaply.
    """
    pii_df = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base_spans = F.filter("spans", lambda span: span.kind.isin(*BASE_KINDS))
    base_spans_csv, all_spans_csv = (
        F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )
        for spans in (base_spans, F.col("spans"))
    )
    counts = {
        f"n_{kind}": F.size("spans") - F.size(F.array_remove("spans.kind", kind))
        for kind in BASE_KINDS
    }
    return pii_df.select(
        "doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        F.sha2(base_spans_csv, 256).alias("base_sha256"),
        all_spans_csv.alias("spans"),
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect and redact PII in full texts using regex patterns, validators and context-based scoring.

    Matches for each type are leftmost and non-overlapping; a match that fails validation is dropped and not retried.
    A supporting context word within 40 characters adds 0.25 to the score, and a negative one such as "version"
    subtracts 0.25. Spans scoring below ``min_score`` are dropped, so low-confidence patterns are reported only with
    supporting context, and only where they do not overlap a span from an earlier recognizer.

    Returns ``doc_id``, the ``spans`` (kind, start, end, score; code points, end exclusive; in recognizer order, then by
    start) and the ``redacted_text``, with spans replaced by ``<KIND>``, for each row. Null text is treated as empty,
    and runtime is linear in text length. Rows are neither filtered nor deduplicated, empty input gives empty output,
    and extra columns are ignored. No shuffle is needed.
    """
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))
    patterns = [
        (recognizer, regex.compile(recognizer.pattern)) for recognizer in recognizers
    ]

    def detect_spans(text: str) -> list[dict]:
        spans, span_mask = [], bytearray(len(text))
        for recognizer, pattern in patterns:
            for match in pattern.finditer(text):
                start, end = match.span()
                if not recognizer.is_valid(match[0]) or (
                    recognizer.score < min_score and any(span_mask[start:end])
                ):
                    continue
                context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                tokens = set(re.findall(r"[^\W_]+", context_text.lower()))
                evidence = bool(tokens.intersection(recognizer.context.split())) - bool(
                    tokens & IMPERSONAL_CONTEXT
                )
                score = min(round(recognizer.score + CONTEXT_WEIGHT * evidence, 6), 1.0)
                if score >= min_score:
                    spans.append(
                        {
                            "kind": recognizer.kind,
                            "start": start,
                            "end": end,
                            "score": score,
                        }
                    )
                    span_mask[start:end] = b"\x01" * (end - start)
        return spans

    def redact(text: str, spans: list[dict]) -> str:
        segments, position = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= position:
                segments += [
                    text[position : span["start"]],
                    f"<{span['kind'].upper()}>",
                ]
            position = max(position, span["end"])
        return "".join([*segments, text[position:]])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, 1000) for start in range(0, len(batch), 1000)
            ):
                texts = chunk["text"].to_pylist()
                spans = [detect_spans(text) for text in texts]
                columns = [
                    chunk["doc_id"],
                    pa.array(spans, spans_type),
                    pa.array(map(redact, texts, spans)),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "spans", "redacted_text"]
                )

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(scan_batches, f"doc_id long, spans {SPANS_TYPE}, redacted_text string")
