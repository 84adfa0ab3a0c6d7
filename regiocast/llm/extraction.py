"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by node path. Template content is nearly the same on
every page while authored content varies, so a node's importance is the entropy of its text and of
its presentation (its children) across pages. Text blocks are the leaves. The merged tree is a
table with one row per node, built by aggregation, so no task ever holds an entire host.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    ln,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from regiocast.llm import arrays
from regiocast.llm.article import Page, PruningConfig, NodeRating
from regiocast.llm.page_tree import (
    NAMED,
    PageTree,
    fingerprint,
    accumulate_from_root,
    template_hash,
)
from regiocast.llm.tables import (
    deduplicate_by_key,
    null_to_empty,
    stored,
    materialize_with_cleanup,
)

# Weight of presentation entropy: importance = content + weight * presentation * (1 - content).
_PRESENTATION_WEIGHT = 0.25
# Minimum fraction and number of a node's pages that a block must appear on to be site-wide.
_SITE_WIDE_SHARE, _SITE_WIDE_PAGES = 0.8, 3
# Pages whose blocks match in this many leading characters are versions of the same article.
_OPENING_CHARS = 24
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

_FEATURE_TYPE = pa.struct(
    {"node": pa.int64(), "feature": pa.int64(), "chars": pa.int32()}
)
_PAGE_FEATURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "layout": pa.int64(),
        "copy": pa.int64(),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "keys": pa.list_(pa.int64()),
        "parents": pa.list_(pa.int32()),
        "marks": pa.list_(pa.int8()),
        "is_article": pa.list_(pa.bool_()),
        "link_chars": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int32()),
        "kinds": pa.list_(pa.int8()),
        "blocks": pa.string(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, markup_weight: float = 0.1
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` left after pruning low-importance subtrees.

    A subtree's importance is that of its nodes, weighted by their non-link text. Subtrees below
    ``min_importance`` are pruned, except the one leading to the most important text of the page and
    its site. Site-wide sentences in that text are also removed; headings stay with what follows.

    Reader comments vary as much as articles do, and a single-page host gives no entropy signal.
    Content marked up as a menu, ad, comment or similar, or placed outside the article, is therefore
    down-weighted by ``markup_weight`` when selecting the main text, and is pruned unless it
    contains that text. With a weight of 1, only entropy is used.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Pages are processed in linear time without truncation, and ties for the main
    text go to the first candidate. Null html gives an empty text, and pages without a url do not
    share a tree. Rows with a null id are dropped, rows are deduplicated by id keeping the maximum
    html, other columns are ignored, and empty input gives an empty result.
    """
    pages = _with_hosts(pages)
    ratings = materialize_with_cleanup(
        lambda: _compute_layout_ratings(pages), "layout-ratings"
    )
    parsed_pages = pages.mapInArrow(_parse_pages, from_arrow_schema(_PARSED_SCHEMA))
    prune = partial(_prune_pages, PruningConfig(min_importance, markup_weight))
    return parsed_pages.join(ratings, "layout", "left").mapInArrow(
        prune, from_arrow_schema(_RESULT_SCHEMA)
    )


def site_style_tree(pages: DataFrame) -> DataFrame:
    """Return the style tree used for extraction, one row per ``node`` shared by a host's ``pages``.

    Each row has the node's ``presentation`` and ``content`` entropy from 0 to 1, its mean
    ``chars``, and ``template``, the hashes of its site-wide blocks.
    """
    return _merged(_materialize_page_features(_with_hosts(pages)))


def _with_hosts(pages: DataFrame) -> DataFrame:
    page_id = col("page_id").cast("long")
    pages = deduplicate_by_key(
        pages.select(page_id, null_to_empty("html").alias("text"), "url"), "page_id"
    )
    host = nullif(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit(""))
    return pages.withColumn("host", coalesce(host, concat(lit("/"), page_id)))


def _materialize_page_features(pages: DataFrame) -> DataFrame:
    return stored(
        pages.mapInArrow(
            _extract_page_features, from_arrow_schema(_PAGE_FEATURES_SCHEMA)
        ),
        "page-outlines",
    )


def _compute_layout_ratings(pages: DataFrame) -> DataFrame:
    """Collect the style tree ratings for each ``layout`` (a page's set of nodes).

    A site has far fewer layouts than pages, and a layout's row is no larger than one page.
    """
    page_features = _materialize_page_features(pages)
    layout_nodes = page_features.select(
        "layout", explode("features.node").alias("node")
    ).distinct()
    rated_nodes = layout_nodes.join(
        stored(_merged(page_features), "site-style-tree"), "node"
    )
    presentation_bonus = (
        _PRESENTATION_WEIGHT * col("presentation") * (1 - col("content"))
    )
    rating = struct(
        "node",
        (col("content") + presentation_bonus).alias("importance"),
        "chars",
        "template",
    )
    return rated_nodes.groupBy("layout").agg(collect_list(rating).alias("ratings"))


def _merged(page_features: DataFrame) -> DataFrame:
    """Build the style tree, deduplicating article versions so they do not look like a template."""
    canonical_pages = page_features.groupBy("copy").agg(
        F.min("page_id").alias("page_id")
    )
    features = page_features.join(canonical_pages, "page_id", "left_semi").select(
        inline("features")
    )
    feature_counts = features.groupBy("node", "feature").agg(
        count("*").alias("holders"), F.sum("chars").alias("size")
    )
    presentation_count = when(col("size") == 0, col("holders"))

    def entropy(weight: Column) -> Column:
        mean_log_count = try_divide(F.sum(weight * ln("holders")), F.sum(weight))
        return coalesce(
            1 - try_divide(mean_log_count, ln(F.sum(presentation_count))), lit(1.0)
        )

    feature_counts = stored(feature_counts, "style-features")
    nodes = feature_counts.groupBy("node").agg(
        F.sum(presentation_count).alias("pages"),
        entropy(presentation_count).alias("presentation"),
        entropy(col("size")).alias("content"),
        (F.sum("size") / F.sum(presentation_count)).alias("chars"),
    )
    nodes = nodes.where("pages > 1")
    site_wide_blocks = (
        feature_counts.where((col("size") > 0) & (col("holders") >= _SITE_WIDE_PAGES))
        .join(nodes, "node")
        .where(col("holders") >= _SITE_WIDE_SHARE * col("pages"))
        .groupBy("node")
        .agg(collect_list("feature").alias("template"))
    )
    return nodes.join(site_wide_blocks, "node", "left")


def _extract_page_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct features: node presentations (with 0 chars) and text blocks."""
    for batch in arrays.slice_text_batches(batches, 1 << 21):
        rows = []
        for page_id, html, _, host in arrays.iter_rows([batch]):
            page = PageTree(html, host)
            features = {
                (node.key, fingerprint(repr([*node.children]))): 0
                for node in page.nodes
            }
            for index, _, text in page.blocks:
                features[page.nodes[index].key, template_hash(text)] = len(text)
            marks = accumulate_from_root(
                *zip(*((node.mark, node.parent) for node in page.nodes))
            )
            prefixes = [
                text[:_OPENING_CHARS]
                for node_index, _, text in page.blocks
                if marks[node_index] < NAMED
            ]
            dedup_key = fingerprint("\n".join(prefixes), page.nodes[0].key)
            feature_rows = [(*key, chars) for key, chars in features.items()]
            rows.append((page_id, _layout_fingerprint(page), dedup_key, feature_rows))
        yield arrays.rows_to_batch(rows, _PAGE_FEATURES_SCHEMA)


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, 1 << 21):
        rows = []
        for page_id, html, url, host in arrays.iter_rows([batch]):
            page = PageTree(html, host)
            parsed_page = Page(
                keys=[node.key for node in page.nodes],
                parents=[node.parent for node in page.nodes],
                marks=[node.mark for node in page.nodes],
                is_article=[node.tag in ("article", "main") for node in page.nodes],
                link_chars=[node.link_chars for node in page.nodes],
                owners=[index for index, _, _ in page.blocks],
                kinds=[kind for _, kind, _ in page.blocks],
                blocks="\n".join(text for *_, text in page.blocks),
            )
            rows.append((_layout_fingerprint(page), page_id, url, *parsed_page))
        yield arrays.rows_to_batch(rows, _PARSED_SCHEMA)


def _prune_pages(
    pruning: PruningConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in batched(arrays.iter_rows(batches), 256):
        rows = []
        for _, page_id, url, *page_fields, ratings in pages:
            ratings_by_node = {
                rating["node"]: NodeRating(
                    rating["importance"], rating["chars"], {*(rating["template"] or ())}
                )
                for rating in ratings or ()
            }
            rows.append(
                (
                    page_id,
                    url,
                    "\n\n".join(pruning.article(Page(*page_fields), ratings_by_node)),
                )
            )
        yield arrays.rows_to_batch(rows, _RESULT_SCHEMA)


def _layout_fingerprint(page: PageTree) -> int:
    return fingerprint(repr(sorted({node.key for node in page.nodes})))
