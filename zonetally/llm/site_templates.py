"""Extract the main text of web pages by removing site templates.

Each element subtree is hashed, and Spark counts the distinct pages per host that contain it. Recurring subtrees are
treated as the site's template, regardless of their markup. Frequency counts miss boilerplate that varies by page, such
as reader comments, and detect nothing on hosts with very few pages, so the remainder is then trimmed to the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.llm.documents import scratch_for, unpack_rows, pack_row
from zonetally.llm.page_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Outline,
    Subtree,
    outlines,
)
from zonetally.llm.url_filter import host_and_path
from zonetally.operators.joins import hot_keys, salted_join
from zonetally.runtime import ScratchSpace, materialize

_MENU_LINK_SHARE = 0.75
_CONTAINER_TAGS = CONTAINER_TAGS | {"article", "body", "main", "td"}


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number of distinct pages per host on which a subtree must appear to count as a template.

    A container, such as a menu or one of several rotating ads, needs ``min_pages``. Articles quote and copy each other,
    so body text must be *site-wide*: on at least ``min_site_wide_pages`` and ``site_wide_share`` of the host's pages.
    """

    min_pages: int = 3
    min_site_wide_pages: int = 5
    site_wide_share: float = 0.6


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Find recurring subtrees in a DataFrame with ``url`` and ``html`` columns.

    Returns ``host``, ``subtree``, ``n_pages`` and ``site_wide``.
    """
    with scratch_for(pages) as scratch:
        return materialize(
            _find_recurring_subtrees(
                scratch.materialize(_hash_subtrees(pages)), thresholds, scratch
            )
        )


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    known_templates: DataFrame | None = None,
) -> DataFrame:
    """Add the article ``text`` (one line per block) and ``n_template_blocks``, the number of recurring blocks removed.

    Character references are decoded, and whitespace within a block is collapsed to one space. The text is empty if
    ``html`` is null, empty or has no article. Pages are parsed in full, with no length or depth limit. A ``url`` that
    is null or has no host belongs to no site. Duplicate rows each get their text. Pages that differ only in elements
    marked as asides count once, so duplicates never turn an article into a template. Ties in article length go to the
    first article. Empty input returns no rows, and existing columns with the output names are overwritten.

    ``known_templates`` is the output of ``detect_site_templates`` for earlier crawls. These are also removed, so a
    small batch is cleaned as well as a large one. A subtree with multiple entries is site-wide if any entry is.

    Counting and template lookup use only hashes. Matches are joined back to the pages once, by page rather than host.
    """

    @F.arrow_udf("text string, n_template_blocks bigint")
    def extract_text_udf(
        html: pa.Array, host: pa.Array, recurring: pa.Array
    ) -> pa.Array:
        site_wide = (dict(entries.as_py() or ()) for entries in recurring)
        return pa.array(
            map(_extract_page_text, _parse_pages(html, host), site_wide), size=len(html)
        )

    with scratch_for(pages) as scratch:
        page_hashes = scratch.materialize(_hash_subtrees(pages))
        templates = _find_recurring_subtrees(page_hashes, thresholds, scratch).select(
            "subtree", "site_wide"
        )
        if known_templates is not None:
            by_subtree = templates.union(
                known_templates.select(templates.columns)
            ).groupBy("subtree")
            templates = by_subtree.agg(F.expr("bool_or(site_wide) AS site_wide"))
        templates = scratch.materialize(templates)
        matches = salted_join(
            page_hashes.selectExpr("page", "explode(subtrees) AS subtree"),
            templates,
            ["subtree"],
        )
        distinct_matches = matches.groupBy("page", "subtree").agg(
            F.expr("bool_or(site_wide) AS site_wide")
        )
        recurring = F.expr(
            "map_from_entries(collect_list(struct(subtree, site_wide))) AS recurring"
        )
        page_templates = materialize(distinct_matches.groupBy("page").agg(recurring))
        hot_pages = hot_keys(page_hashes, ["page"])

    joined = salted_join(
        pages.select(pack_row(), _host_column(), _page_hash()),
        page_templates,
        ["page"],
        "left",
        hot=hot_pages,
    )
    texts = joined.select(
        "row", extract_text_udf("row.html", "host", "recurring").alias("main")
    )
    return unpack_rows(texts.select("row", "main.*"), "text", "n_template_blocks")


def _host_column() -> Column:
    return host_and_path("url")[0].alias("host")


def _page_hash() -> Column:
    return F.xxhash64("url", "html").alias("page")


def _parse_pages(html: pa.Array, host: pa.Array) -> Iterator[Outline]:
    return outlines((page.as_py() for page in html), host.to_pylist())


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Return each ``page`` with its ``host``, distinct ``subtrees`` hashes and a ``content`` hash for deduplication."""

    def hash_page(page: Outline) -> tuple[int, list[int]]:
        content = "\n".join(
            compress(
                page.blocks,
                _outside_subtrees_mask(page, _find_boilerplate_subtrees(page)),
            )
        )
        return xxhash.xxh3_64_intdigest(content.encode()) >> 1, list(
            {tree.digest for tree in page.subtrees}
        )

    @F.arrow_udf("content bigint, subtrees array<bigint>")
    def hash_pages_udf(html: pa.Array, host: pa.Array) -> pa.Array:
        fields = {"content": pa.int64(), "subtrees": pa.list_(pa.int64())}
        return pa.array(
            list(map(hash_page, _parse_pages(html, host))), pa.struct(fields)
        )

    pages_with_host = pages.select(_page_hash(), _host_column(), "html").filter(
        "host != ''"
    )
    return pages_with_host.withColumn("outline", hash_pages_udf("html", "host")).select(
        "page", "host", "outline.*"
    )


def _find_recurring_subtrees(
    page_hashes: DataFrame, thresholds: TemplateThresholds, scratch: ScratchSpace
) -> DataFrame:
    distinct_pages = scratch.materialize(
        page_hashes.groupBy("host", "content").agg(
            F.min_by("subtrees", "page").alias("all")
        )
    )
    host_sizes = scratch.materialize(
        distinct_pages.groupBy("host").agg(F.expr("count(*) AS host_pages"))
    )
    subtree_counts = (
        distinct_pages.selectExpr("host", "explode(all) AS subtree")
        .groupBy("host", "subtree")
        .count()
    )
    frequent = scratch.materialize(
        subtree_counts.filter(F.col("count") >= thresholds.min_pages)
    )
    site_wide = f"count >= greatest({thresholds.min_site_wide_pages}, {thresholds.site_wide_share} * host_pages) AS site_wide"
    return salted_join(frequent, host_sizes, ["host"]).selectExpr(
        "host", "subtree", "count AS n_pages", site_wide
    )


def _extract_page_text(page: Outline, site_wide: Mapping[int, bool]) -> dict:
    """Extract one page's article. ``site_wide`` maps the hash of each recurring subtree to its site-wide flag."""
    content_mask = _outside_subtrees_mask(page, _find_boilerplate_subtrees(page))
    prose = _prose_prefix_sums(page, content_mask)
    headlines = _headline_prefix_sums(page, content_mask)

    def is_body_text(tree: Subtree) -> bool:
        neighbours = (
            page.holders[max(tree.start - 1, 0) : tree.stop + 1]
            if tree.stop - tree.start == 1
            else []
        )
        has_similar_sibling = any(
            other is not tree and _are_similar_siblings(other, tree)
            for other in neighbours
        )
        return (
            tree.tag not in CONTAINER_TAGS
            or has_similar_sibling
            or headlines.of(tree)
            or 2 * prose.of(tree) > prose.of(page.root)
        )

    recurring = (tree for tree in page.subtrees if tree.digest in site_wide)
    non_template_mask = _outside_subtrees_mask(
        page,
        (
            tree
            for tree in recurring
            if site_wide[tree.digest] or not is_body_text(tree)
        ),
    )
    keep_mask = list(map(min, non_template_mask, content_mask))
    article = _find_article_range(page, keep_mask)
    block_indices = list(
        compress(range(article.start, article.stop), keep_mask[article])
    )
    if len(block_indices) > 1 and _is_orphaned_heading(page, block_indices[-1]):
        block_indices.pop()
    return {
        "text": "\n".join(page.blocks[i] for i in block_indices),
        "n_template_blocks": non_template_mask.count(False),
    }


def _is_orphaned_heading(page: Outline, last_index: int) -> bool:
    """Return whether the last retained block is the heading of a removed section, such as the comments."""
    heading = page.holders[last_index]
    return (
        heading.tag in HEADING_TAGS
        and heading.parent.start == last_index
        and heading.parent.stop > heading.stop
    )


def _find_boilerplate_subtrees(page: Outline) -> list[Subtree]:
    """Find link lists and subtrees marked as boilerplate, excluding those that turn out to wrap the article."""
    total_chars = _PrefixSums(map(len, page.blocks))
    link_chars = _PrefixSums(page.linked)
    non_aside_mask = _outside_subtrees_mask(
        page, (tree for tree in page.subtrees if tree.marks.aside)
    )
    prose = _prose_prefix_sums(page, non_aside_mask)
    headlines = _headline_prefix_sums(page, non_aside_mask)
    main_candidates = (tree for tree in page.subtrees if tree.marks.declared_main)
    main_tree = next(
        (tree for tree in main_candidates if tree.tag == "main" or headlines.of(tree)),
        None,
    )

    def is_boilerplate(tree: Subtree) -> bool:
        if tree.marks.aside or not (tree.marks.suspect or tree.n_links > 1):
            return tree.marks.aside
        if main_tree and tree.start <= main_tree.start and main_tree.stop <= tree.stop:
            return False
        if 2 * prose.of(tree) > prose.of(page.root) and (
            headlines.of(tree) or not tree.marks.suspect
        ):
            return False
        is_link_list = tree.n_links > 1 and link_chars.of(
            tree
        ) > _MENU_LINK_SHARE * total_chars.of(tree)
        return tree.marks.suspect or (
            is_link_list and tree.tag != "p" and tree.tag not in HEADING_TAGS
        )

    return list(filter(is_boilerplate, page.subtrees))


def _find_article_range(page: Outline, keep_mask: list[bool]) -> slice:
    """Return the block range of the article declared in the markup.

    Falls back to the range from the headline to the end of the container with the most body text.
    """
    prose = _prose_prefix_sums(page, keep_mask)
    headlines = _headline_prefix_sums(page, keep_mask)
    candidates = [
        tree for tree in page.subtrees if tree.marks.declared_main and prose.of(tree)
    ]
    if candidates := [
        tree
        for tree in candidates
        if headlines.of(tree) or 4 * prose.of(tree) > prose.of(page.root)
    ]:
        best = max(
            candidates,
            key=lambda tree: (
                tree.tag == "article",
                headlines.of(tree) > 0,
                prose.of(tree),
            ),
        )
        start, stop = best.start, best.stop
    else:
        scores = Counter({page.root: 0})
        containers = {page.root: page.root}
        for tree in reversed(page.subtrees):
            containers[tree] = (
                tree
                if tree.tag in _CONTAINER_TAGS and tree.stop - tree.start > 1
                else containers[tree.parent]
            )
        for i, element in enumerate(page.holders):
            scores[containers[element]] += prose.of(slice(i, i + 1))
        best = max(scores, key=scores.get)
        sections = [
            tree
            for tree in scores
            if _are_similar_siblings(tree, best)
            and (best.marks.classes or tree is best)
        ]
        start, stop = min(tree.start for tree in sections), max(
            tree.stop for tree in sections
        )
    if not headlines.of(slice(start, stop)):
        start = next(
            (i for i in reversed(range(start)) if headlines.of(slice(i, i + 1))), start
        )
    return slice(start, stop)


class _PrefixSums:
    """Prefix sums of per-block values, for constant-time range sums."""

    def __init__(self, block_values: Iterable[int]):
        self._before = list(accumulate(block_values, initial=0))

    def of(self, span: Subtree | slice) -> int:
        return self._before[span.stop] - self._before[span.start]


def _prose_prefix_sums(page: Outline, keep_mask: list[bool]) -> _PrefixSums:
    return _PrefixSums(
        (len(block) - link_chars) * keep
        for block, link_chars, keep in zip(page.blocks, page.linked, keep_mask)
    )


def _headline_prefix_sums(page: Outline, keep_mask: list[bool]) -> _PrefixSums:
    return _PrefixSums(
        keep and element.tag == "h1" for element, keep in zip(page.holders, keep_mask)
    )


def _are_similar_siblings(first: Subtree, second: Subtree) -> bool:
    return (first.parent, first.tag, first.marks) == (
        second.parent,
        second.tag,
        second.marks,
    )


def _outside_subtrees_mask(page: Outline, subtrees: Iterable[Subtree]) -> list[bool]:
    """Return a mask that is true for each block outside all of the given subtrees."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for tree in subtrees:
        depth_deltas[tree.start] += 1
        depth_deltas[tree.stop] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]
