"""Extract the main text of web pages using templates inferred from each host's pages.

Tokens that a template emits together have equal counts on every page. A host's tokens are therefore
grouped by occurrence vector, and the groups that span an element form the template's equivalence
classes (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003). Each vector is
represented by an order-independent sum of hashes, so no task needs all pages of a host, and
inference never shuffles the pages themselves.

A host may have any number of layouts, so its template is stored as rows. Each page is joined only
to the template parts that match its own tags, which cannot contain more tokens than the page does.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.llm.html_slots import extract_article_text, read_template
from ratingmill.llm.html_tokens import tokenise
from ratingmill.llm.rows import pack_and_join, materialize, text_bytes, unpack_rows
from ratingmill.llm.words import lengths_to_offsets
from ratingmill.llm.workers import list_array, apply_text_udf, struct_array
from ratingmill.operators.joins import join_lookup
from ratingmill.sources.scratch import Stored

# Minimum number of pages needed to treat a text or an occurrence count as constant.
MIN_PAGES = 3

_TOKEN_COUNT_FIELDS = ("token", "count", "first", "path", "chars")
_TOKEN_COUNTS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _TOKEN_COUNT_FIELDS)}>>"
)


def extract_main_text(pages: DataFrame, templates: Stored | None = None) -> DataFrame:
    """Add or replace `text` with each page's article text. Requires page_id, url and html columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null, empty or boilerplate-only HTML yields an empty string.
    Malformed markup is parsed on a best-effort basis. Pages without a host share one template, and
    extraction relies on markup alone for a host with a single page. Duplicate rows and null ids are
    allowed.
    """
    counts = materialize(_page_tokens(pages))
    parts = templates or _infer_template_parts(counts.frame)
    layout_templates = materialize(_build_layout_templates(counts.frame, parts))
    layouts = materialize(counts.frame.selectExpr("page AS key", "layout").distinct())
    counts.release()
    if templates is None:
        parts.release()
    # Both join strategies shuffle the pages at most once.
    if layouts.fits_broadcast or layout_templates.fits_broadcast:
        joined_df = join_lookup(
            pack_and_join(pages, _page_hash(), layouts),
            layout_templates,
            ["layout"],
            "left",
        )
    else:
        page_templates = materialize(
            join_lookup(layouts.frame, layout_templates, ["layout"], spread_by="key")
        )
        joined_df = pack_and_join(pages, _page_hash(), page_templates)
    text = apply_text_udf(
        _extract_text_batch, "string", text_bytes("row.html"), F.col("template")
    )
    return unpack_rows(joined_df, text=text)


def infer_templates(pages: DataFrame) -> Stored:
    """Infer the template parts of each host from all of its pages.

    Each row has the host as `key`, an opening tag as `token`, and either the tag's equivalence
    class (`class`) or the path and text diversity of the block it opens (`place`).
    """
    return _infer_template_parts(_page_tokens(pages))


def _infer_template_parts(counts_df: DataFrame) -> Stored:
    stats = materialize(_token_statistics(counts_df))
    classes_df = _find_equivalence_classes(
        stats.frame.filter(f"chars = 0 OR support >= {MIN_PAGES}")
    )
    parts = materialize(
        classes_df.unionByName(
            _compute_block_diversity(stats.frame), allowMissingColumns=True
        )
    )
    stats.release()
    return parts


def _build_layout_templates(counts_df: DataFrame, parts: Stored) -> DataFrame:
    """Build each layout's JSON `template`: classes by descending support, and block diversity."""
    layouts_df = counts_df.select("key", "layout", "tags").distinct()
    tags_df = layouts_df.select("key", "layout", F.explode("tags").alias("token"))
    template = F.struct(
        F.sort_array(F.collect_list("class"), asc=False).alias("classes"),
        F.sort_array(F.collect_list("place")).alias("places"),
    )
    return (
        join_lookup(tags_df, parts, ["key", "token"], spread_by="layout")
        .groupBy("layout")
        .agg(F.to_json(template).alias("template"))
    )


def _host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(F.coalesce(F.regexp_extract("url", host_pattern, 1), F.lit("")))


def _page_hash() -> Column:
    return F.xxhash64("page_id", _host(), "url", "html")


def _page_tokens(pages: DataFrame) -> DataFrame:
    """Compute each page's token `counts` and `layout`, a hash of its host and opening `tags`."""
    counts_df = pages.select(
        _host().alias("key"),
        _page_hash().alias("page"),
        apply_text_udf(_count_tokens, _TOKEN_COUNTS_SCHEMA, text_bytes("html")).alias(
            "counts"
        ),
    )
    opening_tags = F.filter("counts", lambda x: (x.chars == 0) & (x.token % 2 == 0))
    tagged_df = counts_df.withColumn("tags", F.sort_array(opening_tags["token"]))
    return tagged_df.withColumn("layout", F.xxhash64("key", "tags"))


def _token_statistics(counts_df: DataFrame) -> DataFrame:
    """Aggregate page support, counts, position and the occurrence-vector hash by host and token."""
    occurrences_df = counts_df.select("key", "page", F.inline_outer("counts"))
    return occurrences_df.groupBy("key", "token").agg(
        F.count("*").alias("support"),
        F.sum("count").alias("total"),
        F.max("count").alias("most"),
        F.sum(F.hash("page", "count")).alias("vector"),
        F.sum("first").alias("position"),
        F.first("path").alias("path"),
        F.max("chars").alias("chars"),
    )


def _find_equivalence_classes(stats_df: DataFrame) -> DataFrame:
    """Group each host's tokens by occurrence vector, keeping the groups that span an element.

    All tokens in a group occur on the same pages, so one of its opening tags serves as a join key.
    """
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))[
        "token"
    ]
    # Tokens with the same count on all their pages, such as layout columns, are not list items.
    is_constant = F.expr(f"support >= {MIN_PAGES} AND total = support * most")
    is_repeating = (F.col("most") > 1) & ~is_constant
    class_struct = F.struct("support", "size", "tokens", is_repeating.alias("repeats"))
    tag = F.when(F.col("chars") == 0, F.col("token"))
    return (
        stats_df.groupBy("key", "support", "total", "most", "vector")
        .agg(
            ordered_tokens.alias("tokens"),
            F.count(tag).alias("size"),
            F.min(tag).alias("token"),
        )
        .filter("size >= 2")
        .select("key", "token", class_struct.alias("class"))
    )


def _compute_block_diversity(stats_df: DataFrame) -> DataFrame:
    """Compute text diversity, the ratio of distinct to total text, by host and block path."""
    diversity = F.sum("chars") / F.sum(F.col("chars") * F.col("support"))
    return (
        stats_df.filter("chars > 0")
        .groupBy("key", "path")
        .agg(diversity.alias("variety"))
        .select(
            "key",
            F.col("path").alias("token"),
            F.struct("path", "variety").alias("place"),
        )
    )


def _count_tokens(pages: pa.Array) -> pa.ListArray:
    """Count each token's occurrences per page, with its block path and text length (0 for tags)."""
    values, lengths = [], []
    for page in pages.to_pylist():
        tokens = [
            t for t in tokenise(_decode_page(page)) if not (t.text and t.text.isspace())
        ]
        counts = Counter(token.id for token in tokens)
        lengths.append(len(counts))
        for position, (token, element, text) in enumerate(tokens):
            if count := counts.pop(token, 0):
                text_fields = (element.block().path, len(text)) if text else (0, 0)
                values += (token, count, position, *text_fields)
    columns = np.array(values, np.int64).reshape(-1, len(_TOKEN_COUNT_FIELDS)).T
    return list_array(
        lengths_to_offsets(lengths),
        struct_array(**dict(zip(_TOKEN_COUNT_FIELDS, columns))),
    )


def _extract_text_batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
    pairs = zip(pages.to_pylist(), templates.to_pylist())
    return pa.array(
        [
            extract_article_text(_decode_page(page), read_template(template))
            for page, template in pairs
        ]
    )


def _decode_page(page: bytes) -> str:
    return page.decode("utf-8", "replace")
