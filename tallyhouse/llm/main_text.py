"""Extract the main content of web pages using a minimum cut over each page's text blocks.

Each block is a node. A classifier's log odds that the block is content become the capacity of an
edge from the source, or to the sink if negative. Adjacent and sibling blocks are connected by
smoothness edges, weighted more heavily the closer they are in the DOM. The minimum cut gives the
lowest-cost labeling (Greig et al., "Exact Maximum A Posteriori Estimation for Binary Images", 1989).

The classifier has two parts. Markup signals have fixed weights. Text feature weights are learned
from the input pages, using the blocks that the markup clearly labels as content or boilerplate.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tallyhouse.llm.core.flow import FlowNetwork
from tallyhouse.llm.core.ragged import flatten_lists
from tallyhouse.llm.corpus import read_pages
from tallyhouse.llm.html_blocks import Block, Element, Page

# Initial weights for the features in ``_extract_features``. Training regularizes toward them.
PRIOR_WEIGHTS = (-3.5, 0.8, -4.0, 1.0, 1.0, 0.5, -0.5)

# Content log odds for each markup signal, and the cap on the magnitude of the text feature score.
_BOILERPLATE_LOG_ODDS = -15.0
_IN_MARKED_CONTENT = 2.0
_BESIDE_MARKED_CONTENT = -3.0
_IN_CONTAINER, _BESIDE_CONTAINER = 3.0, -2.0
_HEADLINE_LOG_ODDS = 4.0
_LINK_ONLY_LOG_ODDS = -5.0
_MAX_FEATURE_LOG_ODDS = 2.5

# Penalty for assigning different labels to two connected blocks, in log odds.
_ADJACENT_EDGE_WEIGHT = 1.5
_SIBLING_EDGE_WEIGHT = 0.5
_CAPACITY_PER_LOG_ODD = 100

_EXAMPLES_PER_PAGE = 64
_PRIOR_STRENGTH = 0.02
_NEWTON_STEPS = 25


class _MarkupContext(NamedTuple):
    """The page sections that enclose a block, according to the markup."""

    in_furniture: bool = False
    in_article: bool = False
    in_marked_content: bool = False


def _extract_features(block: Block) -> tuple[float, ...]:
    tag = block.element.box.tag
    return (
        1.0,
        math.log(len(block.text)),
        block.link_share,
        block.text[-1] in '.!?"”。',
        tag in ("p", "blockquote", "pre"),
        tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        tag in ("li", "dd", "dt"),
    )


def _propagate_markup_context(page: Page) -> dict[Element, _MarkupContext]:
    """Propagate each element's markup flags to its descendants.

    The boilerplate flag is ignored on elements that wrap the article, such as a page-wide form or
    a layout named "with-sidebar". Headers inside the article are not treated as boilerplate either.
    """
    text_lengths = Counter()
    h1_ancestors = set()
    main_ancestors = set()
    for block in page.blocks:
        text_lengths[block.element] += block.plain_length
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        for tag, ancestors in (("h1", h1_ancestors), ("main", main_ancestors)):
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))
    total_length = text_lengths[None]
    contexts = {None: _MarkupContext()}
    for element in page.elements:
        context = contexts[element.parent]
        if (
            element.is_furniture
            or element.is_header
            or element.is_article
            or element.is_main
        ):
            has_most_text = 2 * text_lengths[element] > total_length
            is_wrapper = (
                element in main_ancestors
                or element.tag == "form"
                and text_lengths[element] >= total_length > 200
            )
            is_wrapper |= element in h1_ancestors and (
                has_most_text or element.tag == "article"
            )
            in_article = (
                context.in_article or element.is_article or element.tag == "main"
            )
            is_boilerplate = element.is_furniture and not is_wrapper
            is_boilerplate |= element.is_header and not in_article
            context = _MarkupContext(
                context.in_furniture or is_boilerplate,
                in_article,
                context.in_marked_content or in_article or element.is_main,
            )
        contexts[element] = context
    return contexts


def _find_main_container(
    page: Page, contexts: dict[Element, _MarkupContext]
) -> set[Element]:
    """Return the subtree of the element whose children hold the most body text.

    If that element is inside an article, return the subtree of the enclosing article instead.
    """
    scores = Counter()
    for block in page.blocks:
        context = contexts[block.element]
        ancestor = block.element.box
        if not context.in_furniture:
            for weight in (0.9, 1.0, 0.6):
                scores[ancestor] += (
                    weight * block.plain_length * (4 if context.in_article else 1)
                )
                ancestor = ancestor.parent or ancestor
    top_candidate = article = max(scores, key=scores.get, default=page.elements[0])
    while article and not article.is_article:
        article = article.parent
    subtree = {article or top_candidate}
    subtree.update(element for element in page.elements if element.parent in subtree)
    return subtree


def _score_blocks(page: Page, weights: Sequence[float]) -> Iterator[float]:
    contexts = _propagate_markup_context(page)
    container = _find_main_container(page, contexts)
    block_contexts = [contexts[block.element] for block in page.blocks]
    has_marked_content = any(
        context.in_marked_content and not context.in_furniture
        for context in block_contexts
    )
    unmarked_log_odds = _BESIDE_MARKED_CONTENT if has_marked_content else 0.0
    for block, context in zip(page.blocks, block_contexts):
        feature_log_odds = math.sumprod(_extract_features(block), weights)
        yield (
            max(-_MAX_FEATURE_LOG_ODDS, min(feature_log_odds, _MAX_FEATURE_LOG_ODDS))
            + _BOILERPLATE_LOG_ODDS * context.in_furniture
            + (_IN_MARKED_CONTENT if context.in_marked_content else unmarked_log_odds)
            + (_IN_CONTAINER if block.element in container else _BESIDE_CONTAINER)
            + _HEADLINE_LOG_ODDS * (block.element.box.tag == "h1")
            + _LINK_ONLY_LOG_ODDS * (block.link_share > 0.8)
        )


def extract_page_text(source: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's content blocks, one block per line."""
    page = Page(source)
    network = FlowNetwork(len(page.blocks))
    last_child = {}

    def add_edge(u: int, v: int, weight: float) -> None:
        capacity = round(_CAPACITY_PER_LOG_ODD * weight)
        network.add_arc(u, v, capacity, back=capacity)

    for node, (block, log_odds) in enumerate(
        zip(page.blocks, _score_blocks(page, weights))
    ):
        add_edge(network.source if log_odds > 0 else network.sink, node, abs(log_odds))
        if node:
            add_edge(node - 1, node, _ADJACENT_EDGE_WEIGHT / max(block.distance - 1, 1))
        parent = block.element.box.parent
        if last_child.get(parent, node) < node - 1:
            add_edge(last_child[parent], node, _SIBLING_EDGE_WEIGHT)
        last_child[parent] = node
    return "\n".join(
        block.text
        for block, is_content in zip(page.blocks, network.minimum_cut())
        if is_content
    )


def _decode_html(batch: pa.RecordBatch) -> Iterator[str]:
    for source in batch["html"].cast(pa.binary()).fill_null(b""):
        yield source.as_py().decode("utf-8-sig", errors="replace")


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``[label, *features]`` examples from blocks that the markup clearly labels."""
    for batch in batches:
        examples = []
        for page in map(Page, _decode_html(batch)):
            contexts = _propagate_markup_context(page)
            labeled_blocks = [
                block for block in page.blocks if any(contexts[block.element])
            ]
            for block in labeled_blocks[
                :: len(labeled_blocks) // _EXAMPLES_PER_PAGE + 1
            ]:
                is_content = not contexts[block.element].in_furniture
                examples.append(
                    list(map(float, (is_content, *_extract_features(block))))
                )
        yield pa.record_batch({"example": pa.array(examples, pa.list_(pa.float64()))})


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 500
) -> tuple[float, ...]:
    """Fit the block feature weights by logistic regression on at most ``sample_pages`` pages.

    Pages are sampled by a hash of their id. Returns the prior weights if either class is missing.
    """
    hash_bucket = pmod(xxhash64("page_id"), lit(max(pages.count(), 1)))
    sample_df = (
        pages.where(hash_bucket < sample_pages)
        .orderBy(hash_bucket, "page_id")
        .limit(sample_pages)
    )
    table = (
        sample_df.select("html")
        .mapInArrow(_extract_training_examples, "example array<double>")
        .toArrow()
    )
    examples = flatten_lists(table["example"]).reshape(-1, len(PRIOR_WEIGHTS) + 1)
    labels, features = examples[:, 0], examples[:, 1:]
    if labels.all() or not labels.any():
        return PRIOR_WEIGHTS
    sample_weights = np.where(
        labels, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum())
    )
    # Using a fixed upper bound on the Hessian guarantees that every step decreases the loss.
    hessian_bound = (
        features.T * sample_weights / 4
    ) @ features + _PRIOR_STRENGTH * np.eye(features.shape[1])
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.round(4).tolist())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the main ``text`` of its full ``html``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. If ``weights`` is omitted, the classifier is first fitted on these pages.

    Null pages and pages without content produce an empty string. A block is excluded when both
    labels have equal cost. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    weights = weights or fit_block_classifier(pages)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                (extract_page_text(page, weights) for page in _decode_html(batch)),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(
        extract_partition, pages.withColumn("text", col("html")).drop("html").schema
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, along with its character count."""
    articles_df = extract_main_text(read_pages(spark, folder))
    return articles_df.withColumn("n_chars", length("text").cast("long"))
