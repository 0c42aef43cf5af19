"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.storage import ensure_checkpoint_dir, new_scratch_dir

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol li dl dt dd".split())
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BLOCK_TAGS = frozenset(
    "main article section div p pre blockquote figure figcaption address center details summary fieldset".split()
).union(HEADING_TAGS, LIST_TAGS, TABLE_TAGS, BOILERPLATE_TAGS)
SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe object select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that a start tag implicitly closes, where HTML end tags are optional. Any block also closes a <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tokens commonly used in class, id and role attributes.
CONTENT_TOKENS = frozenset(
    "article content entry main post story text body prose".split()
)
BOILERPLATE_TOKENS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination tags share social".split(),
    "header": "header masthead topbar banner".split(),
    "footer": "footer contentinfo copyright legal colophon".split(),
    "sidebar": "sidebar side aside widget related complementary recommended teaser".split(),
    "notice": "cookie cookies consent gdpr notice alert modal popup disclaimer".split(),
    "advert": "ad ads advert advertisement promo sponsor sponsored".split(),
    "form": "form search login newsletter subscribe signup".split(),
    "comments": "comment comments discussion reply replies responses".split(),
}
ALL_BOILERPLATE_TOKENS = frozenset().union(*BOILERPLATE_TOKENS.values())
# Tokens showing that a name describes a state or topic, as in "has-comments", rather than the element's role.
QUALIFIER_TOKENS = frozenset(
    "has no with without category tag topic open closed enabled disabled".split()
)
# Feature hashing distinguishes tokens that are in none of these lists.
TOKEN_BUCKETS = 8
EMPTY_HINTS = (0.0,) * (5 + TOKEN_BUCKETS)
# Matches the heading of a reader comment thread.
COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ |one |leave a |reader )?(?:comments?|repl(?:y|ies)|responses|kommentare?|commentaires?|comentarios?)"
    r"(?: \(?\d+\)?)?:?",
    re.IGNORECASE,
)


def main_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract the main text of every page with the model in ``model_dir``, or train a model first if none is given."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    if model_dir is None:
        model_dir = new_scratch_dir(spark, "extraction_model")
        train_extractor(build_training_pages(pages), model_dir)
    return extract_main_text(pages, model_dir)


def build_training_pages(
    pages: DataFrame, max_crawled: int = 200, composed: int = 1200
) -> DataFrame:
    """Build a labelled training set without manual annotation.

    A deterministic sample of at most ``max_crawled`` crawled pages with a single ``<article>`` is weakly labelled by
    that tag. On its own it would only teach the model to find the tag, so ``composed`` synthetic pages add layouts with
    and without such hints.
    """
    crawled = (
        pages.select("html")
        .filter(F.regexp_count("html", F.lit(r"<article[\s>]")) == 1)
        .orderBy(F.xxhash64("html"))
        .limit(max_crawled)
        .select(
            F.regexp_replace("html", r"<article(?=[\s>])", "<article data-main").alias(
                "html"
            )
        )
    )

    @F.arrow_udf("string")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                generate_synthetic_page(random.Random(seed))
                for seed in seeds.to_pylist()
            ],
            pa.string(),
        )

    seeds = pages.sparkSession.range(composed, numPartitions=4)
    return seeds.select(generate_pages("id").alias("html")).unionByName(crawled)


def train_extractor(
    labelled_pages: DataFrame, model_dir: str, n_trees: int = 12, max_depth: int = 7
) -> None:
    """Train and save a classifier that predicts whether a DOM node contains main text.

    In the ``html`` of a labelled page, the ``data-main`` attribute marks the element with the main text. Descendants
    marked ``data-noise`` are excluded.
    """
    ensure_checkpoint_dir(labelled_pages.sparkSession)

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels = [], []
            for html in batch["html"]:
                nodes = parse_page(html.as_py() or "")
                for node in nodes[1:]:
                    node.main = node.marked == "main" or (
                        node.parent.main and not node.marked
                    )
                positive_nodes = {node for node in nodes if node.main and node.text}
                for node in reversed(nodes[1:]):
                    if node in positive_nodes:
                        positive_nodes.add(node.parent)
                features += list(np.array(extract_node_features(nodes), float))
                labels += [float(node in positive_nodes) for node in nodes[1:]]
            columns = [
                pa.array(features, pa.list_(pa.float64())),
                pa.array(labels, pa.float64()),
            ]
            yield pa.record_batch(columns, names=["features", "label"])

    samples = (
        labelled_pages.select("html")
        .checkpoint()
        .mapInArrow(label_nodes, "features array<double>, label double")
        .withColumn("features", array_to_vector("features"))
        .checkpoint()
    )
    model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, minInstancesPerNode=5, seed=1
    ).fit(samples)
    model.write().save(model_dir)


def extract_main_text(pages: DataFrame, model_dir: str) -> DataFrame:
    """Score every DOM node with the saved model, and keep the highest-scoring set of nodes consistent with the DOM.

    Inference runs in the same UDF as parsing, so there is no shuffle. Character references are decoded, whitespace
    within a block collapses to one space, and the selected blocks are joined by one space in document order.

    Returns ``page_id, url, text, n_chars`` per row. A page that is null, empty or has no main text yields an empty
    string. Pages of any length and depth are parsed in full, and malformed markup is tolerated. A node whose gain is
    exactly zero is dropped. Rows are neither filtered nor deduplicated, an empty input returns no rows, and other
    columns are ignored.
    """
    ensemble = _TreeEnsemble.load(pages.sparkSession, model_dir)

    @F.arrow_udf("string")
    def extract_text(pages_html: pa.Array) -> pa.Array:
        # Class names repeat across pages. Create the cache here, because it cannot be serialized with the task.
        texts = []
        read_names = lru_cache(maxsize=50_000)(_extract_name_features)
        for start in range(0, len(pages_html), 200):
            parsed = [
                parse_page(html or "", read_names)
                for html in pages_html.slice(start, 200).to_pylist()
            ]
            margins = ensemble.margins(
                np.array(
                    [row for nodes in parsed for row in extract_node_features(nodes)],
                    float,
                )
            )
            for node, margin in zip(
                (node for nodes in parsed for node in nodes[1:]), margins.tolist()
            ):
                node.gain = margin
            texts += [join_texts(decode_hierarchy(nodes)) for nodes in parsed]
        return pa.array(texts, pa.string())

    return pages.select(
        "page_id", "url", extract_text("html").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def decode_hierarchy(nodes: list[Node]) -> list[Node]:
    """Select the nodes that maximize total ``gain``, such that no kept node has a dropped ancestor.

    A bottom-up pass adds each child's positive gain to its parent. A top-down pass keeps a node if that sum is positive
    and its parent is kept. A low-scoring wrapper is therefore kept if its paragraphs score well, and an isolated
    sentence in a sidebar is dropped with the sidebar.
    """
    for node in reversed(nodes[1:]):
        node.parent.gain += max(node.gain, 0)
    nodes[0].main = True
    for node in nodes[1:]:
        node.main = node.parent.main and node.gain > 0
    return [node for node in nodes[1:] if node.main]


def join_texts(nodes: list[Node]) -> str:
    """Join text runs with one space, unless only inline markup separated them."""
    parts, prev_gaps = [], None
    for node in nodes:
        if node.text:
            parts += [node.text] if prev_gaps in (None, node.gaps) else [" ", node.text]
            prev_gaps = node.gaps
    return "".join(parts)


@dataclass(frozen=True)
class _TreeEnsemble:
    """The nodes of saved MLlib trees as arrays, one row per tree. A leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> _TreeEnsemble:
        weights = {
            tree: weight
            for tree, _, weight in spark.read.parquet(
                f"{model_dir}/treesMetadata"
            ).collect()
        }
        nodes = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        shape = (len(weights), max(node.id for node in nodes) + 1)
        ensemble = cls(
            np.zeros(shape, int),
            np.zeros(shape),
            np.zeros((*shape, 2), int),
            np.zeros(shape),
        )
        for node in nodes:
            idx = (node.treeID, node.id)
            ensemble.value[idx] = node.prediction * weights[node.treeID]
            ensemble.children[idx] = node.id
            if node.leftChild >= 0:
                ensemble.children[idx] = (node.leftChild, node.rightChild)
                ensemble.feature[idx] = node.split.featureIndex
                ensemble.threshold[idx] = node.split.leftCategoriesOrThreshold[0]
        return ensemble

    def margins(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, threshold, children, value in zip(
            self.feature, self.threshold, self.children, self.value
        ):
            idx = np.zeros(len(features), int)
            prev_idx = np.full(len(features), -1)
            while (idx != prev_idx).any():
                idx, prev_idx = (
                    children[
                        idx, (features[rows, feature[idx]] > threshold[idx]).astype(int)
                    ],
                    idx,
                )
            total += value[idx]
        return total


@dataclass(eq=False, slots=True)
class Node:
    """A block element, an inline element with informative attributes, or a text run. Counts cover the whole subtree."""

    tag: str
    parent: Node | None
    text: str = ""
    # Cumulative count of separators (whitespace or block boundaries) between text runs, up to this one.
    gaps: int = 0
    # Overall signal from the tag and attributes: 1 for content, -1 for boilerplate, -2 for hidden elements.
    cue: int = 0
    hints: tuple[float, ...] = EMPTY_HINTS
    marked: str = ""
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    blocks: int = 0
    controls: int = 0
    titles: int = 0
    content_cues: int = 0
    children: list[Node] = field(default_factory=list, repr=False)
    gain: float = 0.0
    main: bool = False


class _PageParser(HTMLParser):
    """Builds the node tree. Inline markup without informative attributes contributes only its text."""

    def __init__(self, read_names: Callable):
        super().__init__(convert_charrefs=True)
        self.read_names = read_names
        # As in a browser, every page has exactly one body, whether or not the markup declares it.
        self.current = Node("body", Node("document", None))
        self.nodes = [self.current.parent, self.current]
        # The open elements, each with the node that was current before it.
        self.stack: list[tuple[str, Node]] = []
        self.open_tags = Counter()
        self.open_blocks = ["body"]
        self.run = []
        self.run_link_chars = 0
        self.gaps = 0
        self.in_link = False
        self.unread_tag, self.unread_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread_depth:
            self.unread_depth += tag == self.unread_tag
        elif tag in ("br", "hr"):
            self.run.append(" ")
        elif tag in SKIPPED_TAGS or tag in VOID_TAGS:
            self.current.controls += tag in ("input", "button", "select", "textarea")
            self.unread_tag, self.unread_depth = tag, int(tag in SKIPPED_TAGS)
        elif tag == "body":
            self.nodes[1].marked = "main" if "data-main" in dict(attrs) else ""
        elif tag not in ("html", "head"):
            self.enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self.unread_depth:
            self.unread_depth -= tag == self.unread_tag
        elif tag in BLOCK_TAGS:
            self.run.append(" ")
            while self.open_tags[tag] and self.leave() != tag:
                pass
        else:
            # An inline end tag never closes a block element.
            while (
                self.open_tags[tag]
                and self.stack[-1][0] not in BLOCK_TAGS
                and self.leave() != tag
            ):
                pass
            self.in_link &= tag != "a"

    def handle_data(self, data: str) -> None:
        if not self.unread_depth:
            self.run.append(data)
            self.run_link_chars += self.in_link * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def enter(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.run.append(" ")
            while self.open_blocks[-1] == "p" or self.open_blocks[
                -1
            ] in IMPLIED_END_TAGS.get(tag, ()):
                self.leave()
            self.open_blocks.append(tag)
        self.stack.append((tag, self.current))
        self.open_tags[tag] += 1
        if tag == "a":
            self.in_link = "href" in attributes

        names = " ".join(
            [
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            ]
        )
        cue, hints = self.read_names(tag, names)
        style = attributes.get("style", "").replace(" ", "").lower()
        if (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "display:none" in style
        ):
            cue = -2
        label = (
            "main"
            if "data-main" in attributes
            else "noise" if "data-noise" in attributes else ""
        )
        if is_block or cue or names or label or "-" in tag:
            self.end_run()
            self.current = Node(
                tag,
                self.current,
                cue=cue,
                hints=hints,
                marked=label,
                titles=int(tag == "h1"),
            )
            self.nodes.append(self.current)

    def leave(self) -> str:
        tag, outer_node = self.stack.pop()
        self.open_tags[tag] -= 1
        self.in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self.run.append(" ")
            self.open_blocks.pop()
        if outer_node is not self.current:
            self.end_run()
            self.current = outer_node
        return tag

    def end_run(self) -> None:
        raw_text = "".join(self.run)
        self.gaps += raw_text[:1].isspace()
        if text := " ".join(raw_text.split()):
            link_chars = min(self.run_link_chars, len(text))
            n_punct = text.count(".") + text.count(",")
            node = Node(
                "text",
                self.current,
                text,
                self.gaps,
                chars=len(text),
                link_chars=link_chars,
                stops=n_punct,
                blocks=1,
            )
            self.nodes.append(node)
        self.gaps += raw_text[-1:].isspace()
        self.run, self.run_link_chars = [], 0


def _extract_name_features(tag: str, names: str) -> tuple[int, tuple[float, ...]]:
    """Count an element's attribute names by category, and hash their tokens. A custom element's tag counts as a name.

    A name is pure boilerplate ("sidebar"), partial boilerplate ("share-buttons"), a qualifier ("no-sidebar"), content
    or other. Returns the overall cue, plus the counts and hash buckets, from which the model can learn to override it.
    """
    category_counts = Counter()
    buckets = [0.0] * TOKEN_BUCKETS
    for name in [*names.split(), *[tag] * ("-" in tag)]:
        tokens = {token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for token in tokens:
            buckets[zlib.crc32(token.encode()) % TOKEN_BUCKETS] = 1.0
        if tokens & ALL_BOILERPLATE_TOKENS:
            other_tokens = tokens - ALL_BOILERPLATE_TOKENS
            category_counts[
                (
                    "qualifier"
                    if other_tokens & QUALIFIER_TOKENS
                    else "partly" if other_tokens else "only"
                )
            ] += 1
        else:
            category_counts["content" if tokens & CONTENT_TOKENS else "other"] += 1

    is_content = tag in ("article", "main") or category_counts["content"] > 0
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or category_counts["only"]
        or (category_counts["partly"] and not category_counts["content"])
    )
    counts = [
        float(category_counts[category])
        for category in ("only", "partly", "qualifier", "content", "other")
    ]
    return -1 if is_boilerplate else int(is_content), (*counts, *buckets)


def parse_page(html: str, read_names: Callable = _extract_name_features) -> list[Node]:
    """Return the document root and all nodes that contain text, in document order, with aggregated subtree counts."""
    parser = _PageParser(read_names)
    # A numeric character reference this long is treated as invalid, as Python may refuse to convert it to an int.
    parser.feed(re.sub("&#[0-9]{100,};?", "\ufffd", html))
    parser.close()
    parser.end_run()
    for node in reversed(parser.nodes[1:]):
        parent = node.parent
        parent.controls += node.controls
        if node.chars:
            # An article with a headline is not boilerplate, regardless of its attribute names.
            if node.cue == -1 and node.tag in ("article", "main") and node.titles:
                node.cue = 1
            node.content_cues += node.cue > 0
            parent.children.append(node)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.stops += node.stops
            parent.blocks += node.blocks
            parent.titles += node.titles
            parent.content_cues += node.content_cues * (node.cue >= 0)
    return [parser.nodes[0], *(node for node in parser.nodes[1:] if node.chars)]


def extract_node_features(nodes: list[Node]) -> list[list[float]]:
    """Return a feature vector per non-root node: tag type, attribute cues, depth, subtree densities and siblings."""
    page = nodes[0]
    # Depth, nearest cue, ancestor content cues, page share of the nearest boilerplate ancestor, hidden, under a title.
    inherited = {page: (0, 0, 0, 2.0, False, False)}
    child_stats = {
        node: (
            max(child.chars - child.link_chars for child in node.children),
            Counter(c.tag for c in node.children),
        )
        for node in nodes
        if node.children
    }
    has_headline = any(node.tag == "h1" and not node.link_chars for node in nodes)
    # A comment heading starts a thread that extends to the end of its parent. Children are stored in reverse order.
    comment_nodes = set()
    for node in nodes:
        if node.tag in HEADING_TAGS and node.chars < 30 and node not in comment_nodes:
            if COMMENT_HEADING_PATTERN.fullmatch(
                " ".join(child.text for child in node.children[::-1]).strip()
            ):
                comment_nodes.update(
                    node.parent.children[: node.parent.children.index(node) + 1]
                )
        if node in comment_nodes:
            comment_nodes.update(node.children)
    features, chars_before = {}, 0
    for node in nodes[1:]:
        parent = node.parent
        if node.text and len(parent.children) == 1:
            # A text node that is its parent's only child reuses the parent's features.
            features[node] = features[parent]
        else:
            (
                depth,
                nearest_cue,
                content_ancestors,
                boilerplate_share,
                hidden,
                under_title,
            ) = inherited[parent]
            inherited[node] = (
                depth + 1,
                node.cue or nearest_cue,
                content_ancestors + (node.cue > 0),
                node.chars / page.chars if node.cue < 0 else boilerplate_share,
                hidden or node.cue == -2,
                under_title
                or any(child.titles == child.blocks == 1 for child in node.children),
            )
            max_non_link_chars, tag_counts = child_stats[parent]
            tag_flags = [
                node.tag == "text",
                node.tag == "p",
                node.tag == "h1",
                node.tag in ("article", "main"),
            ]
            tag_flags += [
                node.tag in tags
                for tags in (
                    HEADING_TAGS,
                    LIST_TAGS,
                    TABLE_TAGS,
                    BOILERPLATE_TAGS,
                    BLOCK_TAGS,
                )
            ]
            cues = [
                node.cue,
                node.content_cues,
                page.content_cues > 0,
                node.titles,
                page.titles > 0,
                node.controls,
            ]
            # Distinguish boilerplate that wraps the whole page, as a form can, from boilerplate next to marked content.
            cues.append(
                (node.cue < 0 or boilerplate_share <= 1) and page.content_cues > 0
            )
            cues += [
                has_headline and not node.titles and not under_title,
                node in comment_nodes,
                *node.hints,
            ]
            subtree = [
                node.chars,
                node.chars / page.chars,
                node.blocks,
                node.chars / node.blocks,
            ]
            subtree += [node.link_chars / node.chars, node.stops / node.chars]
            sibling_features = [
                len(parent.children),
                tag_counts[node.tag],
                tag_counts["p"],
                tag_counts["h1"],
                node.chars / parent.chars,
                (node.chars - node.link_chars) / max(max_non_link_chars, 1),
                parent.link_chars / parent.chars,
                parent.chars / page.chars,
                parent.content_cues - node.content_cues,
            ]
            position = [
                chars_before / page.chars,
                1 - (chars_before + node.chars) / page.chars,
            ]
            features[node] = [
                *tag_flags,
                *cues,
                *inherited[node],
                *subtree,
                *sibling_features,
                *position,
            ]
        chars_before += len(node.text)
    return list(features.values())


def generate_synthetic_page(rng: random.Random) -> str:
    """Generate a labelled page with an article and typical boilerplate, in semantic, class-named or bare markup.

    The features depend on lengths and punctuation but hardly on vocabulary, so filler words work as well as real ones.
    """
    style = rng.choices(["semantic", "named", "bare"], [4, 3, 3])[0]
    typical_words = rng.choice([3, 15, 40, 40, 90])

    def words(count: int) -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(count))

    def prose(mean_words: int) -> str:
        count = 1 + int(rng.expovariate(1 / mean_words))
        return (
            " ".join(
                words(1) + rng.choices(["", ",", "."], [12, 1, 1])[0]
                for _ in range(count)
            )
            + "."
        )

    def link(max_words: int = 2) -> str:
        return f'<a href="/">{words(rng.randint(1, max_words))}</a>'

    def links(max_words: int) -> str:
        entries = [link(max_words) for _ in range(rng.randint(2, 8))]
        return rng.choice([f"<ul><li>{'<li>'.join(entries)}</ul>", " | ".join(entries)])

    def add_class_noise(name: str) -> str:
        """Randomly add realistic extra classes: layout classes, and states or topics containing a boilerplate token."""
        token = rng.choice(sorted(ALL_BOILERPLATE_TOKENS))
        extras = [
            "".join(rng.choices("abcdefg", k=4)),
            f"{rng.choice([*sorted(QUALIFIER_TOKENS), 'xx'])}-{token}",
        ]
        return " ".join(
            [name, *(extra for extra in extras[: 1 + bool(name)] if rng.random() < 0.3)]
        )

    def inline() -> str:
        name = rng.choice(BOILERPLATE_TOKENS[rng.choice(["advert", "notice"])])
        tag, attribute = rng.choice(
            [
                ("span", f'data-noise class="{add_class_noise(name)}"'),
                ("span", "data-noise hidden"),
                (f"{name}-{rng.choice(['box', 'notice'])}", "data-noise"),
                ("span", f'class="{rng.choice(["xx", "yy", "zz", "text"])}"'),
                ("xx-yy", ""),
            ]
        )
        return (
            f"<{tag} {attribute}>{rng.choice([words(1), prose(10), link(5)])}</{tag}>"
        )

    def comment_heading() -> str:
        tag = rng.choice(["h2", "h3"])
        return f"<{tag} data-noise>{rng.randint(2, 9)} comments</{tag}>"

    def boilerplate(kind: str, allow_unwrapped: bool = True) -> str:
        if kind == "comments" and allow_unwrapped and rng.random() < 0.25:
            tag = "article" if style == "semantic" else "div"
            return (
                comment_heading()
                + f"<{tag} data-noise><p>{prose(40)}</p></{tag}>" * rng.randint(1, 4)
            )
        template = rng.choice(
            [
                "<div>{}<p>{}</p></div>",
                '<article><b>{}</b><div class="text">{}</div></article>',
            ]
        )
        author = rng.choice([link(), words(2)])
        heading = rng.choice(["", f"<h3>{words(2)}</h3>", comment_heading()])
        comments = "".join(
            template.format(author, prose(40)) for _ in range(rng.randint(1, 7))
        )
        tag, content = {
            "menu": ("nav", links(2)),
            "header": (
                "header",
                rng.choice(
                    [f"<h1>{link()}</h1>", f"{link()}<p>{words(5)}</p>", words(3)]
                )
                + links(1),
            ),
            "footer": (
                "footer",
                rng.choice([prose(10), f"<p>{prose(20)}</p>{links(2)}"]),
            ),
            "sidebar": (
                "aside",
                f"<h3>{words(2)}</h3>"
                + rng.choice([links(8), f"<p>{prose(40)}</p>{links(4)}"]),
            ),
            "notice": (
                "div",
                rng.choice([prose(20), f"<p>{prose(25)}</p><button>ok</button>"]),
            ),
            "advert": (
                "div",
                rng.choice([prose(15), link(10), f"<p>{prose(25)} {link()}</p>"]),
            ),
            "form": ("form", f"<p>{prose(10)}</p><label>{words(2)}</label><input>"),
            "comments": ("section", heading + comments),
        }[kind]
        tag = tag if style == "semantic" else "div"
        is_named = (
            style != "bare" and tag not in BOILERPLATE_TAGS and rng.random() < 0.95
        )
        name = (
            rng.choice(BOILERPLATE_TOKENS[kind]) + rng.choice(["", "", "-box"])
            if is_named
            else ""
        )
        return f'<{tag} data-noise class="{add_class_noise(name)}">{content}</{tag}>'

    def block() -> str:
        block_weights = {
            f"<p>{prose(typical_words)}</p>": 20,
            f"<p>{prose(typical_words)} {link(4)} {prose(10)}</p>": 4,
            f"<p>{words(rng.randint(1, 60))}</p>": 2,
            f"<p>{link(12)}</p>": 1.5,
            f"<p>{prose(typical_words)} {inline()}{rng.choice(['', ' ' + prose(10)])}</p>": 4,
            inline(): 1.5,
            f"<h2>{words(4)}</h2>": 2,
            f"<ul><li>{prose(6)}<li>{prose(6)}<li>{words(3)}</ul>": 1,
            f"<blockquote><p>{prose(25)}</p></blockquote>": 1,
            f"<table><tr><td>{words(1)}<td>{words(2)}<tr><td>{words(1)}<td>{prose(5)}</table>": 1,
            f"<section><h2>{words(3)}</h2><p>{prose(typical_words)}</p></section>": 1,
            rng.choice(["<pre>{}</pre>", "<div>{}</div>", "{}<br>"]).format(
                prose(typical_words)
            ): 2,
            f"<div data-noise hidden>{prose(30)}</div>": 0.5,
        }
        if style != "bare" and rng.random() < 0.08:
            return boilerplate(
                rng.choice(list(BOILERPLATE_TOKENS)), allow_unwrapped=False
            )
        return rng.choices(list(block_weights), list(block_weights.values()))[0]

    title = f"<h1>{words(rng.randint(1, 10))}</h1>" * (rng.random() < 0.85)
    body = "".join(block() for _ in range(1 + int(rng.expovariate(1 / 6))))
    if style == "bare" and rng.random() < 0.12:
        return f"<body data-main>{rng.choice([title + body, prose(typical_words), words(3)])}"
    is_stub = style == "semantic" and rng.random() < 0.3
    if is_stub:
        title, body = "", f"<p>{words(1)}</p>"
    tag = rng.choice(["article", "article", "main"]) if style == "semantic" else "div"
    is_named = rng.random() < {"semantic": 0.4, "named": 0.8, "bare": 0}[style]
    name = add_class_noise(rng.choice(sorted(CONTENT_TOKENS)) if is_named else "")
    if not is_stub:
        body = rng.choice(
            [
                body,
                body,
                body,
                f"<div>{body}</div>",
                f"<div>{body}</div><div>{block()}{block()}</div>",
            ]
        )
        title = rng.choice([title] * 5 + [f"<div>{title}</div>"])
    page = f'<{tag} data-main class="{name}">{title}{body}</{tag}>'
    if style != "bare" and rng.random() < 0.03:
        page = ""
    wrappers = ["{}", "{}", "{}", "<div>{}</div>", "<table><tr><td>{}</table>"]
    inner_wrappers = (
        wrappers
        if style == "bare"
        else [*wrappers, "<main>{}</main>", '<div id="content">{}</div>']
    )
    outer_wrappers = [
        *wrappers,
        *wrappers,
        "<form>{}</form>",
        '<div class="with-sidebar">{}</div>',
    ]
    prob = 0.15 if is_stub else rng.choice([0, 0.3, 0.5, 0.5, 0.7, 0.7])
    for before, after, templates in [
        (["advert"], ["advert", "comments", "sidebar"], inner_wrappers),
        (["notice", "header", "menu"], ["sidebar", "form", "footer"], outer_wrappers),
    ]:
        prefix, suffix = (
            "".join(boilerplate(k) for k in kinds if rng.random() < prob)
            for kinds in (before, after)
        )
        page = rng.choice(templates).format(prefix + page + suffix)
    return page
