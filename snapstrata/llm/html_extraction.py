"""Extract article text from web pages by inferring each host's template.

Tokens generated by a template co-occur: they have the same count on every page. The first pass
computes each token's occurrence vector over all pages of its host. The vector's hash is built from
sums, so partial aggregation spreads a skewed host across all tasks. Joins then nest the frequent
tokens into a template with one row per element, so no task holds a whole host in memory. The second
pass joins templates to pages: small templates in full, large ones pruned to the elements on each page.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from snapstrata.llm.batches import byte_ranges
from snapstrata.llm.html_page import Page
from snapstrata.llm.html_template import Slot, Template
from snapstrata.operators.joins import lookup_join
from snapstrata.session import materialize

_TOKEN_FIELDS = (
    "token",
    "parent",
    "is_text",
    "count",
    "position",
    "chars",
    "plain",
    "lineage",
)
_TOKEN_SCHEMA = "token long, parent long, is_text boolean, count long, position long, chars long, plain long"
_HOST_PATTERN = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_HTML_BYTES_PER_BATCH = 1 << 20
_TEMPLATE_CACHE_SIZE = 256
_WHOLE_TEMPLATE_BYTES = 1 << 15
# Frequent text is boilerplate if it appears on at least this fraction of the pages containing its element.
_BOILERPLATE_FRACTION = 0.05


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each ``(page_id, url, html)`` row.

    The text is the content of the main region, excluding static template text and elements marked up
    as menus, ads, forms or comments. It has one line per block, with character references decoded
    and whitespace collapsed. ``templates`` are inferred from ``pages`` by default.

    Null HTML yields an empty string. If a page has no template (it has no host, or its host has too
    few pages or only copies of one), extraction falls back to the page's own markup. Duplicate rows
    are preserved and other columns are ignored.
    """

    @arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_cached = lru_cache(_TEMPLATE_CACHE_SIZE)(_parse_template)
        for htmls, serialized in batches:
            texts = (
                parse_cached(template.as_py()).article(Page(html.as_py()))
                for html, template in zip(htmls, serialized)
            )
            yield pa.array(texts, pa.string(), size=len(htmls))

    templates = infer_templates(pages) if templates is None else templates
    extracted = _with_templates(_with_host(pages), templates).withColumn(
        "text", extract_text("html", "template")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Infer a template per ``host``, as one JSON ``element`` per ``token``, that can be saved for later crawls.

    Every token that appears on at least ``min_pages`` pages is used, regardless of the host's total page count.
    """
    host_pages = (
        _with_host(pages)
        .dropna(subset="host")
        .selectExpr("host", "xxhash64(page_id, url) AS page", "html")
    )
    tokens = host_pages.mapInArrow(
        _tokenize_batches,
        f"{_TOKEN_SCHEMA}, lineage array<long>, host string, page long",
    )
    occurrence_sums = (
        F.sum(shiftright(xxhash64("page", "count", lit(salt)), 40)) for salt in range(3)
    )
    token_stats = tokens.groupBy("host", "token", "parent", "is_text", "lineage").agg(
        F.count("*").alias("pages"),
        xxhash64(*occurrence_sums).alias("vector"),
        *(F.sum(name).alias(name) for name in ("count", "position", "chars", "plain")),
    )
    frequent_tokens = materialize(
        token_stats.filter(col("pages") >= min_pages), "recurring-tokens"
    )

    roles = frequent_tokens.filter("NOT is_text")
    texts = frequent_tokens.filter("is_text")
    text_stats = lookup_join(
        texts,
        roles.selectExpr("host", "token AS parent", "pages AS slot_pages"),
        ["host", "parent"],
    )
    phrases = text_stats.filter(
        col("pages") >= _BOILERPLATE_FRACTION * col("slot_pages")
    ).groupBy("host", "parent")
    boilerplate = phrases.agg(
        F.sum("plain").alias("stock_chars"),
        sort_array(collect_list("token")).alias("stock"),
    )
    boilerplate = boilerplate.withColumnRenamed("parent", "token")
    elements = roles.join(boilerplate, ["host", "token"], "left").join(
        _find_static_texts(roles, texts), ["host", "token"], "left"
    )
    slot_expr = "array(pages, count / pages, chars / pages, (plain - coalesce(stock_chars, 0)) / pages) AS slot"
    templates = elements.selectExpr(
        "host", "token", f"to_json(struct(token, {slot_expr}, texts, stock)) AS element"
    )
    return materialize(templates, "templates")


def _find_static_texts(roles: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the outermost element's ``token`` and page-ordered ``texts`` of each equivalence class with static text.

    Follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A class is the set
    of tokens sharing an occurrence ``vector``, so it is no larger than a page. Text is static only inside
    markup of the same class: a sentence quoted by many articles has no such markup and remains content.
    """
    ancestors = roles.selectExpr(
        "host", "token AS parent", "posexplode(lineage) AS (height, token)"
    )
    ancestors = lookup_join(
        ancestors, roles.select("host", "token", "vector"), ["host", "token"], "inner"
    )
    outermost = ancestors.groupBy("host", "parent", "vector").agg(
        max_by("token", "height").alias("element")
    )
    static_texts = lookup_join(texts, outermost, ["host", "parent", "vector"], "inner")
    sorted_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    return static_texts.groupBy("host", col("element").alias("token")).agg(
        sorted_tokens.alias("texts")
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``template`` column. Large templates are pruned to each page's elements, which does not affect extraction."""

    @arrow_udf("array<long>")
    def extract_role_tokens(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [list(Page(html.as_py()).roles) for html in htmls], pa.list_(pa.int64())
        )

    template_agg = concat_ws(",", sort_array(collect_set("element"))).alias("template")
    sizes = templates.groupBy("host").agg(F.sum(length("element")).alias("bytes"))
    large_hosts = sizes.filter(col("bytes") > _WHOLE_TEMPLATE_BYTES).select("host")
    small_templates = materialize(
        lookup_join(templates, large_hosts, "host", "left_anti")
        .groupBy("host")
        .agg(template_agg),
        "whole-templates",
    )
    if large_hosts.isEmpty():
        return lookup_join(pages, small_templates, "host")

    pages = pages.withColumn("digest", unhex(sha2("html", 256)))
    page_roles = lookup_join(
        pages, materialize(large_hosts, "large-templates"), "host", "left_semi"
    )
    page_roles = page_roles.select(
        "host", "digest", explode_outer(extract_role_tokens("html")).alias("token")
    )
    page_templates = (
        lookup_join(page_roles, templates, ["host", "token"], "inner")
        .groupBy("host", "digest")
        .agg(template_agg)
    )
    page_templates = materialize(
        page_templates.withColumnRenamed("template", "own"), "page-templates"
    )
    joined = lookup_join(
        lookup_join(pages, page_templates, ["host", "digest"]), small_templates, "host"
    )
    return joined.withColumn("template", coalesce("own", "template"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return pages.select(
        "page_id",
        "url",
        host.alias("host"),
        expr("make_valid_utf8(coalesce(html, '')) AS html"),
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(
            batch.__getitem__, byte_ranges(batch["html"], _HTML_BYTES_PER_BATCH)
        ):
            pages = map(Page, chunk["html"].to_pylist())
            token_rows = [
                (row_index, *token)
                for row_index, page in enumerate(pages)
                for token in _tokenize_page(page)
            ]
            row_indices, tokens, parents, *other_columns = zip(*token_rows)
            columns = [
                pa.array(tokens),
                pa.array(parents, pa.int64()),
                *map(pa.array, other_columns),
            ]
            page_keys = chunk.select(["host", "page"]).take(pa.array(row_indices))
            yield pa.record_batch(
                [*columns, *page_keys.columns], names=[*_TOKEN_FIELDS, "host", "page"]
            )


def _tokenize_page(page: Page) -> Iterator[tuple]:
    """Yield a row of ``_TOKEN_FIELDS`` for each role and for each distinct text within a role."""
    chars = Counter()
    non_link_chars = Counter()
    texts = {}
    for position, block in enumerate(page.blocks):
        chars[block.role] += len(block.text)
        non_link_chars[block.role] += block.plain
        texts.setdefault(block.token, [block, position, 0])[-1] += 1
    lineages = {None: []}
    for role in page.roles.values():
        lineages[role] = [role.token, *lineages[role.parent]]
        stats = role.count, role.position, chars[role], non_link_chars[role]
        yield role.token, role.parent and role.parent.token, False, *stats, lineages[
            role
        ]
    for block, position, count in texts.values():
        yield block.token, block.role.token, True, count, position, count * len(
            block.text
        ), count * block.plain, None


def _parse_template(stored: str | None) -> Template:
    elements = json.loads(f"[{stored or ''}]")
    return Template(
        {element["token"]: Slot(*element["slot"]) for element in elements},
        [
            (element["token"], element["texts"])
            for element in elements
            if "texts" in element
        ],
        frozenset(token for element in elements for token in element.get("stock", ())),
    )
