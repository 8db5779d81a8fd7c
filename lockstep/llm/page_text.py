"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with adjacent URL paths usually share a template. Their lines are aligned by longest common
subsequence (LCS), and the shared lines are treated as boilerplate. They are removed and also used to locate
the main content region, even when the region's name suggests otherwise. Explicit markup still applies:
rotating adverts are dropped although they differ on every page, and a paragraph quoted by two articles is kept.

Only line fingerprints are paired and aligned, and the resulting masks are joined back to the parsed text, so
raw HTML never needs to be shuffled. Each host's pages are ranked in slices and paired in small buckets, which
spreads a large host over many tasks to avoid skew.
"""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, literal, named_exprs
from lockstep.llm.frames import set_aside, get_shuffle_partitions, with_computed_columns
from lockstep.llm.html_lines import parse_page
from lockstep.llm.page_outline import HEADLINE, Outline, Role
from lockstep.operators.skew import lookup, with_running_aggregates
from lockstep.options import require
from lockstep.sources.workspace import staged

_HTML = "make_valid_utf8(coalesce(html, ''))"
# Group 1 is the host without user info, "www." or port. Group 2 is the path and query string.
_URL = literal(
    r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#]+?)(?::[0-9]*)?(?=[/?#]|$)([^#]*)"
)
# A neighbour sharing a page's headline and this fraction of its text is a near-duplicate, so it cannot reveal the template.
_COPY_SHARE = 0.9


def extract_main_text(
    pages: DataFrame, window_radius: int = 2, run_pages: int = 64
) -> DataFrame:
    """Add the main ``text`` and ``n_shared_lines``, the number of template lines removed, to each (url, html) row.

    A page's neighbours are the `window_radius` pages before and after it on the same host, ordered by path.
    It is compared with the neighbour that has the longest common path prefix, excluding near-duplicates.
    Ties go to the closer page, then the earlier one. If other neighbours also share lines with the page, a
    template line must appear in one of them too, so two versions of an article keep their text. Pages with
    no neighbour, or no host in the URL, fall back to markup alone.

    Blocks are joined with single spaces in page order. A null or empty page yields empty text. Pages on a
    host with identical lines are deduplicated to their first path for comparison and get the same text. Pages
    without lines are never used as neighbours. `run_pages` is the bucket size for pairing and does not affect
    the result. Output columns overwrite existing columns of the same name, all other columns are preserved,
    and empty input gives empty output.
    """
    require(
        min(window_radius, run_pages) >= 1, "reach and run_pages must be at least 1"
    )
    df, restore = set_aside(pages, "url", "html")
    parsed_schema = "blocks array<string>, by_markup array<boolean>, fingerprints binary, outline binary"
    df = with_computed_columns(df, _parse_pages, parsed_schema, [_HTML]).withColumns(
        named_exprs(
            host=f"lower(regexp_extract(url, {_URL}, 1))",
            path=f"regexp_extract(url, {_URL}, 2)",
            layout="xxhash64(fingerprints, outline)",
        )
    )
    paired_df = _with_neighbours(
        df.filter("host != '' AND length(fingerprints) > 0"), window_radius, run_pages
    )
    input_cols = ["fingerprints", "outline", "path", "neighbours"]
    compared_df = with_computed_columns(
        paired_df,
        _compare_with_neighbours,
        "by_comparison array<boolean>, n_shared_lines long",
        input_cols,
    )
    overrides_df = compared_df.filter("by_comparison IS NOT NULL").select(
        "host", "layout", "by_comparison", "n_shared_lines"
    )
    return restore(
        lookup(df, staged(overrides_df), ["host", "layout"], "left"),
        text="array_join(filter(blocks, (block, line) -> coalesce(by_comparison, by_markup)[line]), ' ')",
        n_shared_lines="coalesce(n_shared_lines, 0)",
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence of `left` and `right`."""
    common = set(left) & set(right)
    positions = [position for position, value in enumerate(left) if value in common]
    left, right = (
        np.array([value for value in values if value in common], np.int64)
        for values in (left, right)
    )
    return [positions[index] for index in _hirschberg_align(left, right, 0)]


def _hirschberg_align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Return the LCS indices in `left`, shifted by `offset`, using Hirschberg's linear-memory algorithm."""
    if np.array_equal(left, right):
        return list(range(offset, offset + len(left)))
    if len(left) <= 1 or not len(right):
        return [offset] if len(left) and left[0] in right else []
    mid = len(left) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return _hirschberg_align(left[:mid], right[:split], offset) + _hirschberg_align(
        left[mid:], right[split:], offset + mid
    )


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _parse_pages(pages: pa.Array) -> dict:
    """Parse each page into lines (``blocks``), a keep mask (``by_markup``), line ``fingerprints`` and an ``outline``."""
    blocks, outlines = zip(*map(parse_page, pages.to_pylist()), strict=True)
    return {
        "blocks": blocks,
        "by_markup": [
            [role != Role.FURNITURE for role in outline.roles()] for outline in outlines
        ],
        # Each line is only compared with the lines of a few other pages, so a 32-bit hash is enough.
        "fingerprints": [
            b"".join(xxhash.xxh32_digest(line.encode()) for line in lines)
            for lines in blocks
        ],
        "outline": [outline.to_bytes() for outline in outlines],
    }


def _with_neighbours(pages: DataFrame, window_radius: int, run_pages: int) -> DataFrame:
    """Deduplicate pages by host and layout, and add the ``neighbours`` within `window_radius` rows in path order."""
    layouts_df = pages.groupBy("host", "layout").agg(
        *aliased_exprs(
            path="min(path)",
            fingerprints="any_value(fingerprints)",
            outline="any_value(outline)",
            one="1",
        )
    )
    ranked_df = with_running_aggregates(
        layouts_df, ["host"], ["path", "layout"], {"one": "sum"}, sliced=True
    )
    ranked_df = ranked_df.withColumnRenamed("one_before", "rank")

    # Only pages near a bucket boundary are replicated, to serve as neighbours in the adjacent bucket.
    buckets_expr = f"sequence(greatest(rank - {window_radius}, 0) DIV {run_pages}, (rank + {window_radius}) DIV {run_pages})"
    # Alignment costs far more than the size of the fingerprints suggests, so partitions must not be coalesced by size.
    bucketed_df = ranked_df.withColumns(
        named_exprs(run=f"explode({buckets_expr})")
    ).repartition(get_shuffle_partitions(pages), "host", "run")
    window_spec = f"PARTITION BY host, run ORDER BY rank ROWS BETWEEN {window_radius} PRECEDING AND {window_radius} FOLLOWING"
    bucketed_df = bucketed_df.withColumns(
        named_exprs(
            around=f"collect_list((rank, path, fingerprints)) OVER ({window_spec})"
        )
    )
    neighbour_struct = "named_struct('step', other.rank - rank, 'path', other.path, 'fingerprints', other.fingerprints)"
    neighbours_expr = f"transform(filter(around, other -> other.rank != rank), other -> {neighbour_struct})"
    return bucketed_df.filter(f"run = rank DIV {run_pages}").withColumns(
        named_exprs(neighbours=neighbours_expr)
    )


def _compare_with_neighbours(*columns: pa.Array) -> dict:
    """Return each page's keep mask (null if it equals the markup-only mask) and the number of template lines removed."""
    keep_masks, removed_counts = [], []
    for fingerprints, outline_bytes, path, neighbours in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        outline = Outline.from_bytes(outline_bytes)
        markup_roles = outline.roles()
        template_lines = _find_template_lines(
            fingerprints, outline, markup_roles, path, neighbours
        )
        roles = outline.roles(template_lines) if template_lines else markup_roles
        keep_mask = [
            role > (Role.UNDECIDED if index in template_lines else Role.FURNITURE)
            for index, role in enumerate(roles)
        ]
        keep_masks.append(
            None
            if keep_mask == [role != Role.FURNITURE for role in markup_roles]
            else keep_mask
        )
        removed_counts.append(
            sum(
                not keep_mask[index] and markup_roles[index] != Role.FURNITURE
                for index in template_lines
            )
        )
    return {"by_comparison": keep_masks, "n_shared_lines": removed_counts}


def _find_template_lines(
    fingerprints: bytes,
    outline: Outline,
    roles: list[Role],
    path: str,
    neighbours: list[dict],
) -> set:
    """Return the indices of lines shared with the nearest neighbour and, if others share lines too, with one of those."""
    line_hashes = np.frombuffer(fingerprints, np.uint32).tolist()
    content_lengths = [
        block.length * (role != Role.FURNITURE)
        for block, role in zip(outline.blocks, roles, strict=True)
    ]
    headlines = {
        index for index, block in enumerate(outline.blocks) if block.traits & HEADLINE
    }

    def distance_key(neighbour: dict) -> tuple[int, int, int]:
        return (
            -len(os.path.commonprefix([path, neighbour["path"]])),
            abs(neighbour["step"]),
            neighbour["step"],
        )

    def is_template_match(shared_lines: set[int]) -> bool:
        revised_roles = outline.roles(shared_lines)
        if any(
            role != Role.FURNITURE and not length
            for role, length in zip(revised_roles, content_lengths, strict=True)
        ):
            # The region that markup identified as main content is shared, so the real content is elsewhere on the page.
            return True
        is_duplicate = headlines <= shared_lines and sum(
            content_lengths[index] for index in shared_lines
        ) >= _COPY_SHARE * sum(content_lengths)
        return not is_duplicate and (
            revised_roles != roles
            or any(roles[index] == Role.UNDECIDED for index in shared_lines)
        )

    alignments = []
    for neighbour in sorted(neighbours, key=distance_key):
        shared_lines = set(
            longest_common_subsequence(
                line_hashes,
                np.frombuffer(neighbour["fingerprints"], np.uint32).tolist(),
            )
        )
        if shared_lines and is_template_match(shared_lines):
            alignments.append(shared_lines)
    nearest, *others = alignments or [set()]
    return nearest & set().union(*others) if others else nearest
