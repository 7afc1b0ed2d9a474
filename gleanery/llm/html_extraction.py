"""Extract the main text of web pages using a minimum cut.

A logistic classifier scores each block with its log-odds of being content, which become the
capacity between the block and the source or sink. Edges between blocks that are adjacent, or close
in the document tree, penalize labelling them differently. The cut therefore keeps a short line
within an article and drops a well-formed sentence surrounded by menus.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.html_blocks import (
    ARTICLE,
    HINTED,
    MAIN,
    UNMARKED,
    Block,
    Element,
    extract_text_blocks,
)
from gleanery.llm.min_cut import source_side
from gleanery.llm.tasks import (
    add_text_metrics,
    repartition_small_corpus,
    map_text_partitions,
    sanitize_text,
)

# Log-odds offsets from the page's markup. Not learned, as landmarks also label the training blocks.
LANDMARK_WEIGHTS = {
    "article": 7.0,
    "unmarked": 0.0,
    "beside_article": -7.0,
    "furniture": -14.0,
}
MIN_ARTICLE_SHARE = 1 / 3
# Block feature weights before training, in log-odds.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "log_words": 0.8,
    "link_share": -5.0,
    "ends_sentence": 0.8,
    "is_paragraph": 1.2,
    "is_heading": 2.0,
    "is_headline": 2.5,
    "page_share": 3.5,
    "has_copyright": -3.0,
}
PRIOR_STRENGTH = 0.2
NEWTON_STEPS = 8
BLOCKS_PER_EXAMPLE = 32
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SENTENCE_ENDS = tuple('.!?…。"”')

# Capacities are integers, in hundredths of a log-odds unit.
COST_SCALE = 100
ADJACENT_COST = 40
SIBLING_COST = 110
COUSIN_COST = 40


def _flag_boilerplate(blocks: Sequence[Block]) -> list[bool]:
    """Flag the blocks that are inside a boilerplate element, such as a menu or footer.

    A boilerplate element that contains the headline and most of the text is a page wrapper, such as
    a form, and is not flagged. The headline in an article's own header is part of the article.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element.furniture] += len(block.text)
    half_total = char_counts.total() / 2
    with_headline = {
        block.element.furniture for block in blocks if block.element.name == "h1"
    } - {None}
    exempt = {
        None,
        *(
            el
            for el in with_headline
            if char_counts[el] > half_total and el.name != "header"
        ),
    }

    def is_article_headline(element: Element) -> bool:
        return (
            element.name == "h1"
            and element.mark > HINTED
            and element.furniture.mark > HINTED
        )

    elements = (block.element for block in blocks)
    return [
        el.furniture not in exempt and not is_article_headline(el) for el in elements
    ]


def _assign_landmarks(blocks: Sequence[Block]) -> list[str]:
    """Assign each block a `LANDMARK_WEIGHTS` key based on the markup.

    The article is identified by the highest-confidence mark that covers more than
    `MIN_ARTICLE_SHARE` of all marked text. Unmarked text is then `beside_article`, unless the only
    mark is a class name on a small part of the page.
    """
    boilerplate_flags = _flag_boilerplate(blocks)
    char_counts = [0] * (ARTICLE + 1)
    for block, is_boilerplate in zip(blocks, boilerplate_flags):
        char_counts[block.element.mark] += 0 if is_boilerplate else len(block.text)
    marked_chars = sum(char_counts[HINTED:])
    eligible_marks = (
        mark
        for mark in (ARTICLE, MAIN)
        if sum(char_counts[mark:]) > MIN_ARTICLE_SHARE * marked_chars
    )
    article_mark = next(eligible_marks, HINTED)
    is_trusted = article_mark > HINTED or marked_chars > MIN_ARTICLE_SHARE * sum(
        char_counts
    )

    def get_landmark(element: Element) -> str:
        if element.mark >= article_mark or element.mark and element.name == "h1":
            return "article"
        return (
            "beside_article" if is_trusted and element.mark == UNMARKED else "unmarked"
        )

    with_flags = zip(blocks, boilerplate_flags)
    return [
        "furniture" if is_boilerplate else get_landmark(b.element)
        for b, is_boilerplate in with_flags
    ]


def _extract_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Return each block's feature vector, in the order of `PRIOR_WEIGHTS`."""
    page_size = sum(len(block.text) for block in blocks)
    return [
        (
            1.0,
            min(math.log(text.count(" ") + 1), 5.0),
            link_density,
            text.endswith(SENTENCE_ENDS),
            element.name in ("p", "pre", "blockquote"),
            element.name in HEADINGS,
            element.name == "h1",
            len(text) / page_size,
            "©" in text,
        )
        for text, link_density, element in blocks
    ]


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Connect each block to the previous one, and to the last with the same parent or grandparent."""
    last_child, last_grandchild = {}, {}
    for i, block in enumerate(blocks):
        parent = block.element.parent.block
        grandparent = parent.parent.block
        if i:
            yield i - 1, i, ADJACENT_COST
        if parent in last_child:
            yield last_child[parent], i, SIBLING_COST
        elif grandparent in last_grandchild:
            yield last_grandchild[grandparent], i, COUSIN_COST
        last_child[parent] = last_grandchild[grandparent] = i


def main_text(html: str, weights: Mapping[str, float] = PRIOR_WEIGHTS) -> str:
    blocks = extract_text_blocks(html)
    if not blocks:
        return ""
    log_odds = np.array(_extract_features(blocks)) @ [
        weights[name] for name in PRIOR_WEIGHTS
    ]
    log_odds += [LANDMARK_WEIGHTS[landmark] for landmark in _assign_landmarks(blocks)]
    content_indices = source_side(
        np.rint(log_odds * COST_SCALE).astype(int).tolist(), _smoothness_edges(blocks)
    )
    return " ".join(blocks[i].text for i in content_indices)


def _sample_labelled_blocks(parts: Iterator[pa.Array]):
    """Yield features and landmark labels for evenly spaced blocks of pages with a marked article."""
    for html in (html for part in parts for html in part.to_pylist()):
        blocks = extract_text_blocks(html)
        landmarks, stride = (
            _assign_landmarks(blocks),
            len(blocks) // BLOCKS_PER_EXAMPLE + 1,
        )
        if "article" in landmarks:
            features = np.array(_extract_features(blocks))[::stride]
            yield features.tolist(), [
                landmark == "article" for landmark in landmarks[::stride]
            ]


def train_classifier(
    pages: DataFrame, max_examples: int = 500, html_col: str = "html"
) -> dict[str, float]:
    """Fit the content classifier's weights on at most `max_examples` pages of this crawl.

    Pages with article markup supply the labels, so the classifier can be applied to pages without
    it. The fit is regularized towards the prior weights, which are returned if no page is marked.
    """
    hashed = pages.select(sanitize_text(html_col).alias("html")).withColumn(
        "draw", F.xxhash64("html")
    )
    hashed = hashed.filter(F.pmod("draw", F.lit(max(pages.count(), 1))) < max_examples)
    sample = hashed.orderBy("draw").limit(max_examples)
    rows = map_text_partitions(
        sample, "html", _sample_labelled_blocks, "look array<double>, label boolean"
    ).collect()
    if not rows:
        return dict(PRIOR_WEIGHTS)
    features, labels = map(np.array, zip(*rows))
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    l2_strength = PRIOR_STRENGTH * len(rows)
    for _ in range(NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probabilities - labels) + l2_strength * (
            weights - prior
        )
        # The sigmoid's derivative is at most 1/4, which bounds the Hessian, so steps never overshoot.
        hessian_bound = features.T @ features / 4 + l2_strength * np.eye(len(prior))
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    html_col: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's content blocks, space-separated in document order.

    Null, empty and all-boilerplate pages produce an empty string. Pages are never truncated, blocks
    tied between content and boilerplate are dropped, and duplicate rows are processed separately.
    """

    def extract_batch(htmls: pa.Array):
        return [[main_text(html, weights) for html in htmls.to_pylist()]]

    return add_text_metrics(
        repartition_small_corpus(pages),
        sanitize_text(html_col),
        extract_batch,
        "text string",
    )
