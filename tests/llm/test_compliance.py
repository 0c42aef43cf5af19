import hashlib
import random
import re
import textwrap

import pyarrow.parquet as pq

from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillwise.llm import compliance
from tillwise.llm.__main__ import JOBS, main
from tillwise.llm.license_templates import LICENSE_TEMPLATES

RULE_SCHEMA = "verdict string, host string, path string"


# URL filtering


def test_url_verdicts_match_reference_sql_without_python_udfs(
    spark, medium_dir, capsys
):
    verdicts = compliance.url_verdicts(spark, medium_dir)

    assert_same_rows(
        verdicts.toArrow(), run_corpus_sql(compliance.URL_VERDICTS_SQL, medium_dir)
    )
    verdicts.explain()
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", capsys.readouterr().out)


def test_cli_accepts_rules_file(spark, small_dir, tmp_path):
    (tmp_path / "rules.csv").write_text("verdict,host,path\nblock,Example.ORG,\n")

    main(
        [
            "url_verdicts",
            small_dir,
            "--out-dir",
            str(tmp_path),
            "--rules-file",
            f"{tmp_path}/rules.csv",
        ],
        JOBS,
    )

    rows = spark.read.parquet(f"{tmp_path}/url_verdicts").collect()
    assert {(row.host.endswith(".example.org"), row.verdict) for row in rows} == {
        (True, "block"),
        (False, "allow"),
    }


def test_parses_and_classifies_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "http://É.internet/": ("É.internet", "/", None, "allow"),
        f"x://{'a.' * 9999}org/fr/{'b/' * 9999}": (
            f"{'a.' * 9999}org",
            f"/fr/{'b/' * 9999}",
            "org/fr/",
            "allow",
        ),
    }
    pages = spark.createDataFrame(
        list(enumerate(expected)) * 2, "page_id long, url string"
    )
    rules = spark.createDataFrame(
        [*compliance.URL_RULES, (None, None, None)], RULE_SCHEMA
    )

    rows = compliance.apply_url_rules(with_clashing_columns(pages), rules).collect()

    assert [row[1:] for row in sorted(rows)] == list(expected.values())
    assert {
        row.verdict
        for row in compliance.apply_url_rules(pages, rules.limit(0), "block").collect()
    } == {"block"}
    assert compliance.apply_url_rules(pages.limit(0), rules).isEmpty()


def test_prefix_collisions_and_overlapping_rules_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(compliance, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices("abcde", k=rng.randint(1, 4))
        path_chars = rng.choices("xy/", k=rng.randrange(5))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    pages = spark.createDataFrame(
        list(enumerate(f"s://{h}{p}" for h, p in url_parts)), "page_id long, url string"
    )

    rows = compliance.apply_url_rules(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), prefix_bytes=1
    ).collect()

    for row, (host, path) in zip(sorted(rows), url_parts, strict=True):
        matches = [
            (len(h + p), len(h), h + p, v)
            for v, h, p in rules
            if host.endswith(h) and path.startswith(p)
        ]
        assert (row.rule, row.verdict) == max(matches, default=(0, 0, None, "allow"))[
            2:
        ]


# License detection


def test_detects_every_template_when_rewrapped_inside_other_text(spark):
    notices = [
        (name, " ".join(text.split()))
        for name, texts in LICENSE_TEMPLATES.items()
        for text in texts
    ]
    head, tail = (" of the ".join(generate_words(seed, 300)) for seed in (1, 2))
    texts = [
        f"{head}\n{textwrap.fill(notice.upper(), 30, subsequent_indent=' * ')}\n{tail}"
        for _, notice in notices
    ]
    texts += [notice for _, notice in notices]

    rows = sorted(
        compliance.scan_licenses(
            create_documents_df(spark, list(enumerate(texts)))
        ).collect()
    )

    assert [row.licenses for row in rows] == [[name] for name, _ in notices] * 2
    assert [row.findings[0].start for row in rows] == [len(head) + 1] * len(notices) + [
        0
    ] * len(notices)
    assert all(
        row.findings[0].saved_bytes > 0 and row.findings[0].similarity == 1
        for row in rows
    )


def test_detects_short_notices_inside_long_english_texts(spark, medium_dir):
    notices = {
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
    }
    sample = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    texts = [
        row["text"] for row in sample if row["lang"] == "en" and row["n_chars"] >= 3000
    ]
    texts = [
        text
        for text in texts
        if not any(cue in text.lower() for cue in compliance.LICENSE_CUES)
    ]
    # Build synthetic documents by inserting a license notice into each sample text.
    licensed_texts = [
        f"{text[:999]} {notice} {text[999:]}"
        for text in texts
        for notice in notices.values()
    ]

    rows = sorted(
        compliance.scan_licenses(
            create_documents_df(spark, list(enumerate(licensed_texts)))
        ).collect()
    )

    actual = [
        [(finding.license, finding.start) for finding in row.findings] for row in rows
    ]
    assert actual == [[(name, 1000)] for name in notices] * len(texts) != []
    assert all(
        row.findings[0].saved_bytes > 0 and row.findings[0].similarity == 1
        for row in rows
    )


def test_license_detection_handles_wording_variants_and_negation(spark):
    expected = {
        None: [],
        "": [],
        "She renewed her driving license and asked for permission.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        "This file is not licensed under the MIT License.": [],
        "This code is licenced under the GNU General Public Licence, version 2": [
            "GPL-2.0"
        ],
        "All rights reserved. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "word " * 300_000 + "Released under the MIT License.\n" * 200: ["MIT"],
        "The logo is not licensed under the MIT License. The code is licensed under the MIT License.": [
            "MIT"
        ],
        "It is no longer licensed under the MIT License, and not licensed under CC BY 4.0.": [],
        "// SPDX-License-Identifier: GPL-3.0-or-later\n// SPDX-License-Identifier: MIT": [
            "GPL-3.0",
            "MIT",
        ],
        "This work is CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    }
    documents = create_documents_df(spark, list(enumerate(expected)) * 2)

    rows = sorted(compliance.scan_licenses(documents).collect())[::2]

    assert [row.licenses for row in rows] == list(expected.values())
    assert (rows[5].findings[0].missing_words, rows[5].findings[0].added_words) == (
        ["work"],
        ["code"],
    )
    assert len(rows[7].findings) == 200
    assert compliance.scan_licenses(documents.limit(0)).isEmpty()


def test_compression_based_candidate_selection_matches_brute_force(monkeypatch):
    # Corrupt the notices by randomly replacing about one word in 15.
    rng, texts = random.Random(4), []
    for notice in [
        notice for notices in LICENSE_TEMPLATES.values() for notice in notices
    ] * 3:
        edited = ["edit" if rng.random() < 1 / 15 else word for word in notice.split()]
        texts.append(
            " ".join(
                [
                    *generate_words(len(texts), 30),
                    *edited,
                    *generate_words(len(texts) + 1, 30),
                ]
            )
        )
    templates = [
        (name, compliance.LICENSE_WORD.findall(notice.lower()))
        for name, notices in LICENSE_TEMPLATES.items()
        for notice in notices
    ]

    def detect_licenses(top_k):
        matcher = compliance._NoticeMatcher(
            templates, re.compile("|".join(compliance.LICENSE_CUES)), 0.85, top_k
        )
        return [
            [
                (match["license"], match["start"])
                for match in matcher.find(text, 0, len(text))
            ]
            for text in texts
        ]

    expected = detect_licenses(top_k=len(templates))
    assert detect_licenses(top_k=6) == expected
    assert sum(map(bool, expected)) > 0.6 * len(texts)

    monkeypatch.setattr(compliance._NoticeMatcher, "_saved_bytes", lambda *_: 0)
    assert sum(map(bool, detect_licenses(top_k=6))) < 0.2 * len(texts)


def test_identical_templates_break_ties_by_license_name(spark):
    templates = {name: ["Shared under the house license."] for name in ("B", "A")}

    (row,) = compliance.scan_licenses(
        create_documents_df(spark, [(1, templates["A"][0])]), templates
    ).collect()

    assert row.licenses == ["A"]


def test_sample_licenses_match_substring_search(spark, medium_dir):
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    rows = sorted(compliance.license_findings(spark, medium_dir).collect())

    expected = [
        sorted(
            name for name, notices in LICENSE_TEMPLATES.items() if notices[0] in text
        )
        for text in texts
    ]
    assert [row.licenses for row in rows] == expected
    assert any(expected)


# PII detection. All addresses and numbers below are synthetic.


def find_baseline_spans(text: str) -> list[str]:
    def get_digits(value):
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number):
        return (
            sum(
                map(
                    int,
                    "".join(
                        str(int(d) * (1 + i % 2))
                        for i, d in enumerate(reversed(number))
                    ),
                )
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(get_digits(m)) <= 19 and passes_luhn(get_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(get_digits(m)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        "4111 1111 1111 1111",
        "10.0.0.1",
        "a@b.example",
        "+1 (555) 010-0100",
        "version",
        "😀",
        "0255",
        "256",
    ]
    tokens += list("@@...   --+(1٣x")
    texts = [None, "", *("".join(rng.choices(tokens, k=25)) for _ in range(1500))]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = sorted(compliance.personal_data_report(spark, str(tmp_path)).collect())

    for row, text in zip(rows, texts, strict=True):
        expected = find_baseline_spans(text or "")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in compliance.BASE_KINDS
        )
        assert row.spans.startswith(",".join(expected))


def test_redaction_uses_checksums_and_context(spark):
    long_runs = "a" * 500_000 + " " + "7" * 500_000
    expected = {
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to <IBAN> now",
        "Pay to GB83 WEST 1234 5698 7654 32 now": None,
        "BE68 5390 0754 7034 250 EUR": "<IBAN> 250 EUR",
        "AT61 1904 3002 3457 3201 BANK": "<IBAN> BANK",
        'api_key = "q7Lm2Xv9Rt4Zp1Ks8Wd3"': 'api_key = "<SECRET>"',
        'api_key = "put-your-own-key-here"': None,
        "commit: 9f2c41d7ab05e8c3d6174b": None,
        "4111111111111112": None,
        "SSN 123-45-6789": "SSN <SSN>",
        "part 123-45-6789": None,
        "call (555) 010-0100 or +1 (555) 010-0100": "call <LOCAL_PHONE> or <PHONE>",
        f"{long_runs} a@b.example": f"{long_runs} <EMAIL>",
        "server 10.0.0.1": "server <IP>",
        "version 10.0.0.1": "version <IP>",
    }
    documents = create_documents_df(spark, list(enumerate(expected)) * 2)

    rows = sorted(compliance.find_personal_data(documents).collect())[::2]

    assert [row.redacted_text for row in rows] == [
        redacted or text for text, redacted in expected.items()
    ]
    assert [row.spans[0].score for row in rows[-2:]] == [1.0, 0.5]
    assert compliance.find_personal_data(documents.limit(0)).isEmpty()
