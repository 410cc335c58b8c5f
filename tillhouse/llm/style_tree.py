"""Extract the main text of web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The trees of all pages
on a host are merged into one. A node's importance reflects how much its layout and content vary across pages, both
measured as entropies. Each page is then mapped onto the tree and its low-importance branches are pruned. A node that
the page itself marks as boilerplate starts with zero importance; see ``extract_page_hints``.

The tree is a table with one row per node, built by aggregation, so no single task has to collect an entire host.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.columns import (
    text_or_empty,
    make_temp_column_name,
    with_struct_fields,
)
from tillhouse.llm.page_branches import Branch, prune
from tillhouse.llm.page_hints import Hint, names_furniture, extract_page_hints
from tillhouse.llm.page_outline import Outline, fingerprint
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize, releasing_shuffles

# In a node with varying text, a block is template text if it occurs on at least this share and number of its pages.
_TEMPLATE_MIN_SHARE = 0.9
_TEMPLATE_MIN_PAGES = 8

_NODES_SCHEMA = """nodes array<struct<
    node: long, parent: int, tag: string, furniture: boolean, has_title: boolean, style: long, link_chars: long,
    blocks: array<struct<block: long, chars: long>>
>>"""
_BLOCKS_SCHEMA = "blocks array<struct<place: int, block: long, text: string>>"


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_importance: float = 0.6,
    use_hints: bool = True,
) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's main branch, in page order and joined by single spaces.

    Within that branch, a node is pruned if its importance is below ``min_importance`` times the branch's importance.
    If ``use_hints`` is false, only entropies and links are used. Null or empty pages yield empty text, and long pages
    are never truncated. Tied branches are kept together. Duplicate pages are counted each time; if all pages on a host
    are identical, no branch stands out and they keep their text. A page without a host is scored on its own, and empty
    input yields no rows. An existing ``text`` column is overwritten and all other columns pass through.
    """
    with releasing_shuffles(pages.sparkSession):
        outlines = materialize(
            extract_page_outlines(pages, url_col, html_col, use_hints)
        )
        node_labels = materialize(
            _classify_nodes(outlines, build_style_tree(outlines), min_importance)
        )

    def extract_blocks(outline: Outline, _: list[Hint]) -> list[tuple]:
        return [
            (block.place, fingerprint(block.text), block.text)
            for block in outline.blocks
        ]

    parsed_col = make_temp_column_name()
    labels_col = make_temp_column_name()
    df = with_struct_fields(
        pages,
        F.struct(
            _outline_column(
                extract_blocks, _BLOCKS_SCHEMA, url_col, html_col, use_hints
            ).alias(parsed_col)
        ),
    )
    same_layout = F.col(parsed_col)["layout"] == F.col(labels_col)["layout"]
    df = df.join(
        node_labels.select(F.struct("*").alias(labels_col)), same_layout, "left"
    )

    def is_main_content(block: Column) -> Column:
        return F.col(labels_col)["kept"][block["place"]] & ~F.array_contains(
            F.col(labels_col)["template"], block["block"]
        )

    text = F.array_join(
        F.filter(F.col(parsed_col)["blocks"], is_main_content)["text"], " "
    )
    return df.withColumn("text", text).drop(parsed_col, labels_col)


def extract_page_outlines(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    use_hints: bool = True,
) -> DataFrame:
    """Return each page's ``nodes``, with text replaced by hashes. Pages with the same nodes share a ``layout``."""

    def extract_nodes(outline: Outline, hints: list[Hint]) -> list[tuple]:
        blocks_by_node = [{} for _ in outline.nodes]
        for block in outline.blocks:
            blocks_by_node[block.place][fingerprint(block.text)] = len(block.text)
        return [
            (
                node.key,
                node.parent,
                *hint,
                fingerprint(str(node.children)),
                node.link_chars,
                list(blocks.items()),
            )
            for node, hint, blocks in zip(outline.nodes, hints, blocks_by_node)
        ]

    return pages.select(
        F.inline(
            F.array(
                _outline_column(
                    extract_nodes, _NODES_SCHEMA, url_col, html_col, use_hints
                )
            )
        )
    )


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Build each host's style tree: one row per ``node`` with ``pages``, ``n_styles``, mean ``chars`` and two scores.

    ``presentation`` importance is the entropy of the node's child container layouts across pages. ``content``
    importance is one minus the mean entropy of its blocks across pages, multiplied by its share of non-link text.
    Entropies use the page count as the log base, so both scores lie between 0 and 1. Agreement among very few pages
    is down-weighted. ``template`` lists the blocks that nearly all pages repeat in a node whose other text varies.
    """
    nodes = outlines.select(F.inline("nodes"))
    pages = F.col("pages")
    chars = F.col("chars")
    styles = nodes.groupBy("node", "style").agg(
        F.count("*").alias("pages"), F.sum("link_chars").alias("link_chars")
    )
    style_stats = materialize(
        styles.groupBy("node").agg(
            F.count("*").alias("n_styles"),
            F.sum(pages * F.ln(pages)).alias("style_logs"),
            F.sum(pages).alias("pages"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    blocks = nodes.select("node", F.inline("blocks")).groupBy("node", "block")
    block_stats = blocks.agg(F.count("*").alias("holders"), F.sum(chars).alias("chars"))
    is_template = F.col("holders") >= F.greatest(
        _TEMPLATE_MIN_SHARE * pages, F.lit(_TEMPLATE_MIN_PAGES)
    )
    content_stats = (
        block_stats.join(style_stats.select("node", "pages"), "node")
        .groupBy("node")
        .agg(
            F.sum(chars * F.ln("holders")).alias("block_logs"),
            F.sum(chars).alias("chars"),
            F.collect_list(F.when(is_template, F.col("block"))).alias("fixed"),
        )
    )

    def compute_diversity(mean_log: Column) -> Column:
        return 1 - F.coalesce(
            F.try_divide(mean_log, F.ln(pages)) * (pages - 1) / (pages + 1), F.lit(0.0)
        )

    text_diversity = compute_diversity(F.col("block_logs") / chars)
    non_link_ratio = F.greatest(1 - F.col("link_chars") / chars, F.lit(0.0))
    return style_stats.join(content_stats, "node", "left").select(
        "node",
        "pages",
        "n_styles",
        F.coalesce(chars / pages, F.lit(0.0)).alias("chars"),
        compute_diversity(F.col("style_logs") / pages).alias("presentation"),
        (text_diversity * non_link_ratio).alias("content"),
        F.coalesce(F.when(text_diversity > 0.5, F.col("fixed")), F.array()).alias(
            "template"
        ),
    )


def _classify_nodes(
    outlines: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return each layout's per-node ``kept`` flags and the ``template`` blocks to drop even from kept nodes."""

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        pages = ([Branch(**node) for node in nodes.as_py()] for nodes in layouts)
        return pa.array(
            [prune(nodes, min_importance) for nodes in pages], pa.list_(pa.bool_())
        )

    node_fields = ["parent", "tag", "furniture", "has_title"]
    nodes_df = outlines.select("layout", F.posexplode("nodes").alias("place", "own"))
    nodes_df = nodes_df.select(
        "layout", "place", *(f"own.{name}" for name in ["node", *node_fields])
    ).distinct()
    branch = F.struct(
        "place", *node_fields, "n_styles", "chars", "presentation", "content"
    )
    template = F.flatten(F.collect_list("template")).alias("template")
    layouts = (
        lookup(nodes_df, tree, "node")
        .groupBy("layout")
        .agg(F.collect_list(branch).alias("nodes"), template)
    )
    return layouts.select(
        "layout", compute_keep_masks(F.sort_array("nodes")).alias("kept"), "template"
    )


def _outline_column(
    extract_field: Callable[[Outline, list[Hint]], list[tuple]],
    field_ddl: str,
    url_col: str,
    html_col: str,
    use_hints: bool,
) -> Column:
    """Return a struct of each page's ``layout`` and the ``field_ddl`` field, built by ``extract_field``."""
    schema = StructType.fromDDL(f"layout long, {field_ddl}")
    arrow_type = to_arrow_type(schema)

    def parse_page(url: pa.Scalar, html: pa.Scalar) -> tuple[int, list[tuple]]:
        outline = Outline(url.as_py(), html.as_py(), names_furniture)
        hints = extract_page_hints(outline, use_hints)
        layout = fingerprint(
            str([(node.key, *hint) for node, hint in zip(outline.nodes, hints)])
        )
        return layout, extract_field(outline, hints)

    @F.arrow_udf(schema)
    def parse_pages(urls: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array(list(map(parse_page, urls, pages)), arrow_type)

    return parse_pages(text_or_empty(url_col), text_or_empty(html_col))
