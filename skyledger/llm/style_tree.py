"""Main-text extraction with site style trees, after Yi, Liu and Li, "Eliminating Noisy Information in Web Pages".

The DOM trees of a host's pages are merged: elements with the same labels and sibling positions along their path
from the root map to one node. Content repeated across pages has low entropy-based importance, and subtrees with
no important nodes are pruned from every page of the site. The merge is a Spark aggregation by node, so a host
with millions of pages is distributed across tasks.

Entropy cannot detect boilerplate that differs on every page, such as reader comments, or any boilerplate on a
single-page host. When `markup_cues` is enabled, importance is therefore scaled by a prior: the fraction of a
node's text that the markup does not flag as boilerplate (see `html_blocks`).
"""

from collections import Counter
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    map_values,
    quoted_col,
    restore_columns,
    with_working_columns,
    clean_text_col,
    expand_struct,
)
from skyledger.llm.html_blocks import Element, parse_page
from skyledger.llm.urls import extract_host
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import stage

# Elements nested deeper than this share their ancestor's node. Their text is still processed normally.
_MAX_NODE_DEPTH = 48
# Each additional layout of a node multiplies its content weight by this factor; the rest goes to presentation.
_ATTENUATION = 0.9
_OUTLINE_SCHEMA = (
    "digest long, styles array<struct<path: array<long>, style: long>>, "
    "contents array<struct<node: long, feature: long, chars: int, is_furniture: boolean>>"
)
_BLOCKS_SCHEMA = "array<struct<path: array<long>, is_furniture: boolean, text: string>>"
_NODE_KEYS = ["host", "node"]


def build_style_trees(
    pages: DataFrame,
    markup_cues: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per host and node, with its `path` from the root, its `pages` count, and scores from 0 to 1.

    `presentation` is the entropy of the node's layouts. `content` is the mean of exp(-H) over its subtree's text,
    where H is the entropy of a block's distribution over pages. `importance` is their weighted mean times `prior`.
    Captures of the same article are deduplicated, and pages without a host are ignored.
    """
    host_pages = pages.select(
        extract_host(quoted_col(url_col)).alias("host"),
        clean_text_col(html_col).alias("html"),
    ).where(F.col("host") != "")
    outlines = expand_struct(
        host_pages,
        map_values(
            F.col("html"),
            partial(map, partial(_extract_outline, markup_cues)),
            _OUTLINE_SCHEMA,
        ),
    )
    # Take the minimum outline rather than an arbitrary one to keep deduplication deterministic.
    outlines = outlines.groupBy("host", "digest").agg(
        F.min(F.struct("styles", "contents")).alias("page")
    )
    outlines = stage(outlines.select("host", "page.*"))

    page_count = F.col("seen")
    char_count = F.col("chars")
    styles = outlines.select("host", F.inline("styles")).groupBy(
        "host", "path", "style"
    )
    # The log base is the node's page count. A single page gives no evidence of repetition, so its entropy is 1.
    layout_entropy = 1 - F.zeroifnull(
        F.try_divide(
            F.sum(page_count * F.ln(page_count)) / F.sum(page_count),
            F.ln(F.sum(page_count)),
        )
    )
    nodes = (
        styles.agg(F.count("*").alias("seen"))
        .groupBy("host", "path")
        .agg(
            F.sum(page_count).alias("pages"),
            F.count("*").alias("styles"),
            layout_entropy.alias("presentation"),
        )
    )
    features = outlines.select("host", F.inline("contents")).groupBy(
        *_NODE_KEYS, "feature", "chars"
    )
    feature_entropy = F.ln(page_count)
    text_stats = (
        features.agg(
            F.count("*").alias("seen"),
            F.count_if(~F.col("is_furniture")).alias("unmarked"),
        )
        .groupBy(_NODE_KEYS)
        .agg(
            F.sum(page_count * char_count * F.exp(-feature_entropy)).alias(
                "information"
            ),
            F.sum(F.col("unmarked") * char_count).alias("unmarked_chars"),
            F.sum(page_count * char_count).alias("all_chars"),
        )
    )
    nodes = stage(
        nodes.withColumn("node", F.element_at("path", -1)).join(
            text_stats, _NODE_KEYS, "left"
        )
    )

    subtree_stats = _group_by_subtree(nodes).agg(
        (F.sum("information") / F.sum("all_chars")).alias("content"),
        (F.sum("unmarked_chars") / F.sum("all_chars")).alias("prior"),
    )
    weight = F.pow(F.lit(_ATTENUATION), F.col("styles") - 1)
    importance = F.col("prior") * (
        (1 - weight) * F.col("presentation") + weight * F.col("content")
    )
    columns = [
        "path",
        "pages",
        "presentation",
        "content",
        "prior",
        importance.alias("importance"),
        "information",
    ]
    return stage(nodes.join(subtree_stats, _NODE_KEYS).select(*_NODE_KEYS, *columns))


def learn_site_templates(
    trees: DataFrame, threshold: float = 0.6, min_page_fraction: float = 0.2
) -> DataFrame:
    """Return each host's `noise` nodes, whose subtrees contain no important node, and its `important` text nodes.

    The importance cutoff is `threshold` times the content score of the site's most informative text, so a site of
    near-duplicates is not mistaken for a template. Only nodes on at least `min_page_fraction` of the site's pages
    are classified, which bounds the list sizes by the average node count per page divided by that fraction.
    """
    reference_score = F.max(F.struct(F.col("information") * F.col("prior"), "content"))[
        "content"
    ]
    site_stats = stage(
        trees.groupBy("host").agg(
            F.max("pages").alias("site_pages"),
            (threshold * reference_score).alias("limit"),
        )
    )
    max_importance = _group_by_subtree(trees).agg(F.max("importance").alias("peak"))
    nodes = lookup_join(trees.join(max_importance, _NODE_KEYS), site_stats, ["host"])
    is_noise = F.col("peak") < F.col("limit")
    is_text = F.col("information").isNotNull()
    conditions = {"noise": is_noise, "important": is_text & ~is_noise}
    frequent_nodes = nodes.where(
        F.col("pages") >= min_page_fraction * F.col("site_pages")
    ).groupBy("host")
    return stage(
        frequent_nodes.agg(
            *(
                F.collect_list(F.when(condition, F.col("node"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    markup_cues: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main `text`: its retained blocks in order, whitespace collapsed, separated by blank lines.

    Templates are learned from the pages if not provided. Unclassified blocks, such as those on rare nodes or pages
    without a host, fall back to markup cues. Null or empty HTML produces empty text. Returns one row per input
    row and overwrites any existing `text` column.
    """
    templates = (
        learn_site_templates(build_style_trees(pages, markup_cues, url_col, html_col))
        if templates is None
        else templates
    )
    working_columns = {
        "host": extract_host(quoted_col(url_col)),
        "html": clean_text_col(html_col),
    }
    joined = lookup_join(
        with_working_columns(pages, working_columns), templates, ["host"], "left"
    )

    def should_keep(block: Column) -> Column:
        is_pruned, is_important = (
            F.arrays_overlap(block["path"], name) for name in ("noise", "important")
        )
        return (
            F.when(is_pruned, False)
            .when(is_important, True)
            .otherwise(~block["is_furniture"])
        )

    blocks = map_values(
        F.col("html"),
        partial(map, partial(_extract_blocks_with_paths, markup_cues)),
        _BLOCKS_SCHEMA,
    )
    text = F.array_join(F.filter("blocks", should_keep)["text"], "\n\n")
    return (
        joined.withColumn("blocks", blocks)
        .withColumn("text", text)
        .select(restore_columns(pages, {"text": F.col("text")}))
    )


def _group_by_subtree(nodes: DataFrame) -> GroupedData:
    """Group each node with all of its descendants."""
    return nodes.withColumn("node", F.explode("path")).groupBy(_NODE_KEYS)


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_element_paths(elements: list[Element]) -> dict[Element, tuple[int, ...]]:
    """Map elements to node paths. Same-label siblings are keyed by position, but bare paragraphs share a node."""
    paths, sibling_counts = {None: ()}, Counter()
    for element in elements:
        path = paths[element.parent]
        sibling_counts[element.parent, element.label] += not element.is_bare_prose
        if len(path) < _MAX_NODE_DEPTH:
            path += (
                _hash_text(
                    f"{element.label} {sibling_counts[element.parent, element.label]}",
                    path[-1] if path else 0,
                ),
            )
        paths[element] = path
    return paths


def _build_text_path(path: tuple[int, ...], is_boilerplate: bool) -> tuple[int, ...]:
    """Extend an element's path with a child node for its own text, plus a leaf if that text is boilerplate."""
    text_node = _hash_text("#text", path[-1])
    return (
        (*path, text_node, _hash_text("#marked", text_node))
        if is_boilerplate
        else (*path, text_node)
    )


def _extract_outline(
    markup_cues: bool, markup: str
) -> tuple[int, list[tuple], list[tuple]]:
    """Return a page's article hash, per-node layout hashes and text block features for the site style tree."""
    elements, blocks = parse_page(markup)
    paths = _build_element_paths(elements)
    layouts = {element: _hash_text("|".join(element.layout)) for element in elements}
    styles = {paths[element]: layouts[element] for element in elements}
    contents, article_hash = set(), 0
    for block in blocks:
        element, is_boilerplate = block.element, markup_cues and block.is_furniture
        path = _build_text_path(paths[element], is_boilerplate)
        # Bare prose uses its parent's layout, which varies across pages when the parent is an article.
        layout = layouts[element.parent if element.is_bare_prose else element]
        styles[path] = styles[path[: len(paths[element]) + 1]] = layout
        contents.add(
            (path[-1], _hash_text(block.text), len(block.text), is_boilerplate)
        )
        article_hash = (
            article_hash if is_boilerplate else _hash_text(block.text, article_hash)
        )
    return article_hash, list(styles.items()), sorted(contents)


def _extract_blocks_with_paths(
    markup_cues: bool, markup: str
) -> list[tuple[tuple, bool, str]]:
    """Return text blocks with their paths. Prose in a marked-up article gets an empty path and is never pruned."""
    elements, blocks = parse_page(markup)
    paths = _build_element_paths(elements)
    blocks_with_paths = []
    for block in blocks:
        is_protected = (
            markup_cues
            and block.in_article
            and block.element.label == block.element.tag != "div"
        )
        is_boilerplate = markup_cues and block.is_furniture
        blocks_with_paths.append(
            (
                (
                    ()
                    if is_protected
                    else _build_text_path(paths[block.element], is_boilerplate)
                ),
                is_boilerplate,
                block.text,
            )
        )
    return blocks_with_paths
