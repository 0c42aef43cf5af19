"""Test the two ML operators, the quality classifier and the main-text extractor, on held-out rows."""

import html
import logging
import random
import re
import subprocess
import sys
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_words, with_clashing_columns
from tillwise.llm import extraction, quality

# A synthetic article and the page boilerplate that surrounds it.
ARTICLE = [
    "Tides & tables",
    "The harbour master keeps two books, one for the boats and one for the weather, and trusts neither of them fully.",
    "On calm days the first book fills quickly. On rough days it is the second, and the café does better business.",
    "Nobody has asked to read them yet.",
]
BODY = (
    "<h1>Tides &amp; tables</h1><p>The harbour master keeps <a href='/b'>two books</a>, one for the boats and one for"
    " the weather,\n and trusts <i>neither</i> of them fully.<p>On calm days the first book fills quickly. On rough"
    " days it is the second, and the caf&eacute; does better business.<br>Nobody has asked to read them yet.</p>"
)
LINKS = "<a href='/'>Home</a> <a href='/n'>News</a> <a href='/c'>Contact</a>"
COMMENT_TEXT = (
    "I have lived by that harbour for years, and I can say that the weather book is the better read by far. "
    * 3
)
LAYOUTS = [
    f"<header>{LINKS}</header><main><article>{BODY}</article><aside><p>{COMMENT_TEXT}</aside></main><footer>2020</footer>",
    f"<nav>{LINKS}</nav><article>{BODY}<section id='comments'><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</section></article>",
    f"<div class='cookieNotice'>{COMMENT_TEXT}</div><div class='post-body'>{BODY}<div class='ad'>Buy now.</div></div>",
    f"<div>{LINKS}</div><div>{BODY}</div><div><ul><li>{LINKS}<li>{LINKS}</ul></div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<td><h3>More</h3>{LINKS}</table><div class='x1'>Harbour News, 2020.</div>",
    f"<div>{LINKS}</div><div>{BODY}</div><div><h3>2 replies</h3>{f'<div><b>ann</b><p>{COMMENT_TEXT}</div>' * 2}</div>",
    f"<form><div class='menu'>{LINKS}</div><div id='content'>{BODY}</div><div class='footer'>2020</div></form>",
    f"<title>T</title><script>a = '<p>x</p>'</script><article>{BODY}<form><p>Sign up.<input></form><![odd]></article>",
    f"<nav>{LINKS}</nav><div class='content no-sidebar'><article>{BODY}</article></div><footer>2020</footer>",
    f"<nav>{LINKS}</nav><article>{BODY}</article><h2>3 Comments</h2><article><p>{COMMENT_TEXT}</article>",
    # The last four class attributes do not appear in any training page.
    *[
        f"<nav>{LINKS}</nav><{tag} class='{class_names}'>{BODY}</{tag}><footer>2020</footer>"
        for tag, class_names in [
            ("article", "post has-comments"),
            ("article", "post category-social"),
            ("article", "post category-legal"),
            ("article", "allows-comments"),
            ("article", "hentry desk-legal wide"),
            ("div", "story rubric-social"),
            ("main", "layout--sidebar-left"),
        ]
    ],
    *[
        f"<nav>{LINKS}</nav><article>{BODY.replace(' fully.', f' fully. {noise}')}{noise}</article>"
        for noise in [
            "<ins class='ad'>Buy now.</ins>",
            "<span class='advert'>Buy <span>boats</span> now.</span>",
            "<cookie-notice>We use cookies, as everyone does.</cookie-notice>",
            "<span hidden>Not shown.</span>",
        ]
    ],
    f"<article>{BODY.replace('harbour', 'har<span class=big>bo</span>ur')}</article>",
]


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory):
    model_path = f"{tmp_path_factory.mktemp('extraction')}/model"
    extraction.train_extractor(
        extraction.build_training_pages(
            spark.read.parquet(f"{small_dir}/pages.parquet")
        ),
        model_path,
    )
    return model_path


def test_classifies_held_out_documents_from_few_labels(spark, medium_dir, caplog):
    caplog.set_level(logging.INFO, logger="tillwise")
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    edge_cases = create_documents_df(
        spark, [(-1, None), (-2, " \n"), *[(-3, "buy!! " * 300_000)] * 2, (None, "a")]
    )
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    train_labels = labels.where(F.col("doc_id") % 3 == 0)

    scores = quality.score_quality(
        documents.unionByName(edge_cases, allowMissingColumns=True),
        train_labels.union(train_labels).union(
            train_labels.withColumn("quality", F.lit(None))
        ),
    )

    held_out = scores.join(labels.where(F.col("doc_id") % 3 != 0), "doc_id").toPandas()
    assert held_out.kept[held_out.quality == 1].mean() > 0.98
    assert held_out.kept[held_out.quality == 0].mean() < 0.15
    # Source and language do not predict quality in the sample, so only the text view produces pseudo-labels.
    n_labels_for_text, n_labels_for_metadata = caplog.records[-1].args
    assert n_labels_for_text == 0 and n_labels_for_metadata > 0.5 * train_labels.count()
    assert scores.count() == documents.count() + 5
    assert not any(row.kept for row in scores.where(F.col("doc_id") < 0).collect())


def test_cotraining_with_predictive_sources_generalizes_to_unlabelled_vocabulary(spark):
    # Synthetic texts on 40 topics, each with its own vocabulary. Odd-numbered topics are high quality,
    # and only four topics are labelled.
    rng = random.Random(1)
    topics = [generate_words(topic, 30) for topic in range(40)]
    rows = [
        (n, " ".join(rng.sample(topics[n // 40], 20)), "en", f"site{n // 40 % 2}", 100)
        for n in range(1600)
    ]
    ids = rng.sample(range(1600), 1600)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame(
        [(ids[n], *row) for n, *row in rows], schema
    ).coalesce(2)
    # One document also has a conflicting negative label; the higher label takes precedence.
    labels = [(ids[n], n // 40 % 2) for n in range(160)] + [(ids[40], 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1)

    def compute_text_accuracy(rounds):
        scores = dict(
            quality.score_quality(documents, labels, exchanges=rounds)[
                "doc_id", "text_score"
            ].collect()
        )
        assert scores[ids[40]] > 0.5
        return np.mean(
            [(scores[ids[n]] > 0.5) == n // 40 % 2 for n in range(160, 1600)]
        )

    assert (
        compute_text_accuracy(rounds=0) < 0.75 < 0.9 < compute_text_accuracy(rounds=1)
    )


@pytest.mark.parametrize("rows", [[], [(1, 0)], [(1, 0), (1, 1)]])
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, rows):
    labels = spark.createDataFrame(rows, "doc_id long, quality int")

    scores = quality.score_quality(
        create_documents_df(spark, [(1, "one"), (2, "two"), (3, "")]), labels
    )

    assert sorted(scores.select("doc_id", "kept").collect()) == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_extracts_exact_article_text_from_unseen_pages(spark, medium_dir, model_dir):
    pages = (
        pq.read_table(f"{medium_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )

    rows = sorted(extraction.main_texts(spark, medium_dir, model_dir).collect())

    articles = [
        re.sub("<[^>]*>", " ", page.split("<article>")[1].split("</article>")[0])
        for page in pages
    ]
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_extraction_handles_other_layouts_and_edge_cases(spark, model_dir):
    expected = dict.fromkeys(LAYOUTS, " ".join(ARTICLE)) | {
        None: "",
        "": "",
        "no markup at all": "no markup at all",
        f"<nav>{LINKS}</nav><footer>2020</footer>": "",
        f"<article><p>Hi.</article><div class='ad'>{COMMENT_TEXT}</div>": "Hi.",
        f"<nav>{LINKS}</nav><article>{BODY}<p><a href='/b'>See the books.</a>": " ".join(
            [*ARTICLE, "See the books."]
        ),
        f"<nav>{LINKS}</nav><article>{BODY * 3000}</article>": " ".join(ARTICLE * 3000),
        f"<nav>{LINKS}</nav>{'<div>' * 5000}<article>{BODY}": " ".join(ARTICLE),
    }
    rows = [(page_id, None, page) for page_id, page in enumerate(expected)] * 2
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    texts = (
        extraction.extract_main_text(pages, model_dir).orderBy("page_id").collect()[::2]
    )

    assert [row.text for row in texts] == list(expected.values())
    assert extraction.extract_main_text(pages.limit(0), model_dir).isEmpty()
    assert extraction.build_training_pages(pages.limit(0), composed=7).count() == 7


def test_exported_tree_margins_match_mllib(spark, model_dir):
    features = extraction.extract_node_features(
        extraction.parse_page(extraction.generate_synthetic_page(random.Random(-1)))
    )
    model = GBTClassificationModel.load(model_dir)

    margins = extraction._TreeEnsemble.load(spark, model_dir).margins(
        np.array(features)
    )

    assert margins == pytest.approx(
        [model.predictRaw(Vectors.dense(row))[1] for row in features]
    )


def test_decoding_excludes_descendants_of_dropped_nodes():
    nodes = extraction.parse_page("<div><p>saved</p></div><aside><p>stray</p></aside>")
    for node, gain in zip(nodes[1:], [0, -1, 2, 2, -5, 1, 1], strict=True):
        node.gain = gain

    assert [node.text or node.tag for node in extraction.decode_hierarchy(nodes)] == [
        "body",
        "div",
        "p",
        "saved",
    ]


def test_decoding_matches_brute_force_optimum():
    rng = random.Random(6)
    for _ in range(200):
        nodes = [extraction.Node("document", None)]
        for _ in range(8):
            nodes.append(
                extraction.Node("div", rng.choice(nodes), gain=rng.randint(-4, 3))
            )
        gains = {node: node.gain for node in nodes[1:]}
        subsets = (
            {node for node, selected in zip(gains, mask) if selected}
            for mask in product([0, 1], repeat=len(gains))
        )
        valid_subsets = [
            subset
            for subset in subsets
            if all(node.parent in {*subset, nodes[0]} for node in subset)
        ]

        decoded = set(extraction.decode_hierarchy(nodes))

        assert decoded == max(
            valid_subsets,
            key=lambda subset: (sum(map(gains.get, subset)), -len(subset)),
        )


def test_pickled_parser_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['tillwise'] = None; pickle.load(sys.stdin.buffer)('<p class=a>text')"

    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(extraction.parse_page),
        check=True,
    )
