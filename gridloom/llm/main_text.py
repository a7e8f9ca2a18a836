"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu 2013).

An article's text blocks share a few tag paths and tend to be long and heavily punctuated. Each path
therefore gets four features: character count and punctuation count, both in total and per block.
The features are smoothed over the path tree, so a heading or short list benefits from adjacent
paragraphs. A path's score is the geometric mean of its features, and paths scoring close to the
page's maximum are classified as content.

Features are weighted by semantic markup: menus, adverts and comment sections get zero weight,
while text inside an ``article`` or next to the headline is boosted.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.llm.arrays import sliced_udf
from gridloom.llm.documents import sanitize_text
from gridloom.llm.tag_paths import FLOW_TAGS, Page, TagPath, is_boilerplate
from gridloom.schema import require_columns

# Minimum score for a content path, as a fraction of the page's best score.
CONTENT_THRESHOLD = 0.5
# Fraction of a feature that propagates into or out of a container element.
CONTAINER_DECAY = 0.15
ARTICLE_WEIGHT = 10.0
HEADLINE_WEIGHT = 2.5
# A path with a higher fraction of link text is treated as a link list.
MAX_LINK_DENSITY = 2 / 3

Features = tuple[float, float, float, float]


def _find_article_paths(paths: list[TagPath]) -> set[TagPath]:
    article_paths = set()
    for path in paths:
        if path.tag == "article" or path.parent in article_paths:
            article_paths.add(path)
    return article_paths


def _with_ancestors(paths: list[TagPath], selected: set[TagPath]) -> set[TagPath]:
    selected = set(selected)
    for path in reversed(paths):
        if path in selected:
            selected.add(path.parent)
    return selected


def _compute_path_weights(
    paths: list[TagPath], article_paths: set[TagPath]
) -> dict[TagPath, float]:
    """Compute each path's weight. Main content wrappers are never boilerplate, whatever their name."""
    headlines = {path for path in paths if path.tag == "h1"}
    content_anchors = headlines & article_paths | {
        path for path in paths if path.tag == "main"
    }
    wrappers = _with_ancestors(paths, content_anchors)
    wrappers |= {
        path
        for path in _with_ancestors(paths, headlines)
        if path and path.tag == "form"
    }
    headline_parents = {path.parent for path in headlines}
    weights = {None: 1.0}
    for path in paths:
        weight = weights[path.parent]
        if not weight or is_boilerplate(path.tag, path.words) and path not in wrappers:
            weight = 0.0
        elif path.tag in ("article", "main"):
            has_headline = path.tag == "article" and path in wrappers
            weight = ARTICLE_WEIGHT * (HEADLINE_WEIGHT if has_headline else 1)
        elif path in headline_parents:
            weight = min(weight, ARTICLE_WEIGHT) * HEADLINE_WEIGHT
        weights[path] = weight
    return weights


def _compute_path_features(path: TagPath, weight: float) -> Features:
    chars = weight * (path.n_chars - path.n_link_chars)
    punctuation = weight * (path.n_marks + 1)
    return chars, chars / path.n_blocks, punctuation, punctuation / path.n_blocks


def _smooth_features(
    paths: list[TagPath],
    raw_features: dict[TagPath, Features],
    article_paths: set[TagPath],
) -> dict[TagPath, Features]:
    """Propagate features up and down the path tree with decay, keeping each feature's maximum."""

    def get_decay_factor(path: TagPath) -> float:
        is_paragraph = (
            path.tag in FLOW_TAGS or path.n_elements > 1 and path.n_blocks > 1
        )
        is_part_of_article = path.parent in article_paths and path.tag != "article"
        return 1.0 if is_paragraph or is_part_of_article else CONTAINER_DECAY

    downward_edges = [(path.parent, path, get_decay_factor(path)) for path in paths[1:]]
    upward_edges = [
        (child, parent, decay) for parent, child, decay in reversed(downward_edges)
    ]
    features = dict.fromkeys(paths, (0.0,) * 4) | raw_features
    for source, target, decay in upward_edges + downward_edges:
        features[target] = tuple(
            map(max, features[target], (decay * f for f in features[source]))
        )
    return features


def select_content_paths(
    paths: list[TagPath], threshold: float = CONTENT_THRESHOLD
) -> set[TagPath]:
    """Return the tag paths whose blocks make up the page's main text."""
    article_paths = _find_article_paths(paths)
    weights = _compute_path_weights(paths, article_paths)
    raw_features = {
        path: _compute_path_features(path, weights[path])
        for path in paths
        if path.n_blocks and weights[path]
        if path.n_link_chars <= MAX_LINK_DENSITY * path.n_chars or path.tag == "h1"
    }
    smoothed = _smooth_features(paths, raw_features, article_paths)
    scores = {path: math.prod(smoothed[path]) ** (1 / 4) for path in raw_features}
    best_score = max(scores.values(), default=0.0)
    content_paths = {
        path for path, score in scores.items() if score >= threshold * best_score > 0
    }
    # The headline is often just outside the content container, so it gets a lower threshold.
    headline = max(
        (path for path in raw_features if path.tag == "h1"),
        key=scores.get,
        default=None,
    )
    if headline and scores[headline] >= CONTAINER_DECAY * threshold * best_score > 0:
        content_paths.add(headline)
    return content_paths


def extract_page_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Return a page's content blocks in document order, one per line."""
    page = Page(html)
    content_paths = select_content_paths(page.paths, threshold)
    return "\n".join(text for path, text in page.blocks if path in content_paths)


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``, without a shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages yield an empty string. Paths with equal scores are kept or
    dropped together. All rows, including duplicates, are preserved with their other columns, and
    empty input gives empty output. Each page is parsed in full by one task, regardless of length.
    """
    require_columns(pages, ["html"], "pages")

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html, threshold) for html in html_batch.to_pylist()),
            pa.string(),
        )

    return pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(sanitize_text("html"))
    )
