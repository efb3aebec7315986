"""Main-text extraction by diffing each page against the pages with the nearest URLs.

Pages with adjacent URLs on one host share a template. All text lines of a page are aligned with
those of each neighbour. A line shared by most neighbours is boilerplate and is removed; a line
shared with a single neighbour is syndicated content and is kept. Markup covers the cases a diff
cannot detect: adverts, menus and comments that vary between pages are also removed, and the text of
a declared article is kept even if the neighbours quote it.

Each page is parsed once, and only line hashes are shuffled for the comparison. Neighbours come from
one range-partitioned sort over all hosts, so even a host with a third of all pages causes no skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.llm.frames import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    wrap_with_row_key,
    materialize,
    text_udf,
    unwrap_rows,
)
from shelfline.llm.markup import INSIDE, OUTSIDE, UNDECLARED, extract_text_lines
from shelfline.operators.groups import top_n_per_group
from shelfline.operators.joins import join_aggregate

NEIGHBOURS_PER_SIDE = 2
PAGE_BATCH_SIZE = 256
URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
TRACKING_PARAMETER_PATTERN = r"[?&](?:utm_\w+|fbclid|gclid|ref)=[^&]*"
# Matches the URL marker of an alternate edition (AMP, print or mobile) of a story.
EDITION_PATTERN = r"[/._?&-](amp|print|mobile)(?:=\w*)?(?=[/&]|\.html?|$)"
URL_KEY_COLUMNS = ("host", "story", "edition")
LINES_TYPE = pa.list_(pa.struct([("text", pa.string()), ("role", pa.int8())]))


def extract_main_text(
    pages: DataFrame, neighbours_per_side: int = NEIGHBOURS_PER_SIDE
) -> DataFrame:
    """Replace each page's `html` with `text`: its article blocks, joined by blank lines.

    Also requires `page_id` and `url`. Each page is compared with `neighbours_per_side` pages on
    either side in URL order. Null html yields empty text. A page whose host has no other URL, or
    whose URL is null or has no host, is extracted from its markup alone. Pages with the same
    normalized URL are never neighbours of each other, and duplicate rows get the same text.
    """
    parsed_df = parse_pages(pages)
    # Leave a page's mask out of the join if the markup already classifies all its template lines.
    templates = (
        detect_template_lines(parsed_df, neighbours_per_side)
        .filter("undeclared > 0")
        .select(*ROW_KEY_COLUMNS, "template")
    )
    joined_df = parsed_df.join(
        materialize(templates, "templates"), list(ROW_KEY_COLUMNS), "left"
    )

    def is_main_text(line: Column, index: Column) -> Column:
        is_template = F.coalesce(F.get("template", index), F.lit(False))
        return (line.role == INSIDE) | (line.role == UNDECLARED) & ~is_template

    return unwrap_rows(
        joined_df, text=F.array_join(F.filter("lines", is_main_text)["text"], "\n\n")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add row keys, replace each page's html with its parsed `lines`, and materialize the result."""

    def parse(html_batch: list[bytes]) -> pa.Array:
        return pa.array(
            [extract_text_lines(html.decode(errors="replace")) for html in html_batch],
            LINES_TYPE,
        )

    lines = text_udf(parse, "array<struct<text: string, role: byte>>")(
        F.col("row.html").cast("string")
    )
    keyed_df = wrap_with_row_key(pages, "page_id", "url", "html")
    return materialize(
        keyed_df.withColumns({"lines": lines, "row": keyed_df.row.dropFields("html")}),
        "lines",
    )


def detect_template_lines(
    parsed_df: DataFrame, neighbours_per_side: int = NEIGHBOURS_PER_SIDE
) -> DataFrame:
    """Return a `template` line mask for each parsed page that has a host.

    `undeclared` counts the template lines that the markup does not classify.
    """
    path = F.regexp_replace(
        F.regexp_extract("row.url", URL_PATTERN, 2), TRACKING_PARAMETER_PATTERN, ""
    )
    fingerprints = parsed_df.select(
        *ROW_KEY_COLUMNS,
        F.lower(F.regexp_extract("row.url", URL_PATTERN, 1)).alias("host"),
        F.regexp_replace(path, EDITION_PATTERN, "").alias("story"),
        F.regexp_extract(path, EDITION_PATTERN, 1).alias("edition"),
        F.transform("lines", lambda line: F.xxhash64(line.text)).alias("hashes"),
        F.col("lines.role").alias("roles"),
    )
    fingerprints = materialize(
        fingerprints.filter(F.col("host") != "").dropDuplicates(list(ROW_KEY_COLUMNS)),
        "outlines",
    )
    urls_df = fingerprints.groupBy(*URL_KEY_COLUMNS).agg(
        F.min_by("hashes", F.struct(*ROW_KEY_COLUMNS)).alias("hashes")
    )
    with_neighbours = join_aggregate(
        fingerprints, _collect_neighbours(urls_df, neighbours_per_side), URL_KEY_COLUMNS
    )
    return with_neighbours.mapInArrow(
        _diff_page_batches,
        f"{ROW_KEY_SCHEMA}, template array<boolean>, undeclared long",
    )


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the indices in `source` of one longest common subsequence, using linear space."""
    common = set(source) & set(target)
    source_indices = [index for index, line in enumerate(source) if line in common]
    left = np.array([source[index] for index in source_indices], np.int64)
    right = np.array([line for line in target if line in common], np.int64)
    return [source_indices[index] for index in _hirschberg_align(left, right, 0)]


def _hirschberg_align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Align with Hirschberg's algorithm: halve `left` and split `right` to maximize LCS length."""
    if not len(left) or not len(right):
        return []
    if np.array_equal(left, right[: len(left)]):
        return list(range(offset, offset + len(left)))
    if len(left) == 1:
        return [offset] if left[0] in right else []
    middle = len(left) // 2
    scores = (
        _compute_lcs_lengths(left[:middle], right)
        + _compute_lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
    )
    split = int(scores.argmax())
    head = _hirschberg_align(left[:middle], right[:split], offset)
    return head + _hirschberg_align(left[middle:], right[split:], offset + middle)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line)), out=lengths[1:]
        )
    return lengths


def _diff_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAGE_BATCH_SIZE):
            chunk, masks, undeclared_counts = (
                batch[start : start + PAGE_BATCH_SIZE],
                [],
                [],
            )
            for page in chunk.to_pylist():
                template_indices = _find_template_line_indices(page)
                masks.append(
                    [index in template_indices for index in range(len(page["roles"]))]
                )
                undeclared_counts.append(
                    sum(
                        page["roles"][index] == UNDECLARED for index in template_indices
                    )
                )
            result_columns = {
                "template": pa.array(masks, pa.list_(pa.bool_())),
                "undeclared": undeclared_counts,
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ROW_KEY_COLUMNS} | result_columns
            )


def _find_template_line_indices(page: dict) -> set[int]:
    """Return the indices of the lines that belong to the page's template."""
    candidates = {index for index, role in enumerate(page["roles"]) if role != OUTSIDE}

    def align_with(neighbours: list[dict]) -> list[set[int]]:
        # Deduplicate the neighbours. Skip any that contains all of the page's candidate lines: it
        # is a copy of the page and gives no evidence about the template.
        distinct_hashes = {tuple(neighbour["hashes"]) for neighbour in neighbours}
        alignments = (
            set(longest_common_subsequence(page["hashes"], hashes))
            for hashes in distinct_hashes
        )
        return [shared for shared in alignments if not candidates <= shared]

    other_stories = [
        other for other in page["neighbours"] if other["story"] != page["story"]
    ]
    same_edition = [
        other for other in other_stories if other["edition"] == page["edition"]
    ]
    neighbour_alignments = align_with(same_edition) or align_with(other_stories)
    # A neighbour with no shared lines uses a different template, so the majority excludes it.
    min_votes = max(
        sum(map(bool, neighbour_alignments)) // 2 + 1, min(len(neighbour_alignments), 2)
    )
    votes = Counter(index for shared in neighbour_alignments for index in shared)
    if template_indices := {
        index for index, count in votes.items() if count >= min_votes
    }:
        return template_indices
    # Fall back to other editions of the same story, where the content matches and templates differ.
    edition_alignments = align_with(
        [other for other in page["neighbours"] if other not in other_stories]
    )
    content_indices = candidates & set().union(*edition_alignments)
    return candidates - content_indices if content_indices else set()


def _collect_neighbours(urls_df: DataFrame, per_side: int) -> DataFrame:
    """For each URL, collect the preceding and following URLs on its host, with their line hashes.

    If one side has too few, the remainder is taken from the other side.
    """
    max_neighbours = 2 * per_side
    partitioned_df = urls_df.repartitionByRange(*URL_KEY_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "addresses").withColumn(
        "page", F.struct(*URL_KEY_COLUMNS, "hashes")
    )

    def collect_adjacent(column_name: str, window: WindowSpec) -> list[Column]:
        frames = (
            window.rowsBetween(-max_neighbours, -1),
            window.rowsBetween(1, max_neighbours),
        )
        return [F.collect_list(column_name).over(frame) for frame in frames]

    # One row per partition, which gives pages at a boundary their neighbours in other partitions.
    heads = top_n_per_group(partitioned_df, ["part"], URL_KEY_COLUMNS, max_neighbours)
    tails = top_n_per_group(
        partitioned_df,
        ["part"],
        [F.desc(name) for name in URL_KEY_COLUMNS],
        max_neighbours,
    )
    boundaries = (
        heads.union(tails)
        .groupBy("part")
        .agg(F.sort_array(F.collect_set("page")).alias("ends"))
    )
    before, after = map(F.flatten, collect_adjacent("ends", Window.orderBy("part")))
    cross_partition_df = boundaries.select(
        "part", before.alias("before"), after.alias("after")
    )

    previous, following = collect_adjacent(
        "page", Window.partitionBy("part").orderBy(*URL_KEY_COLUMNS)
    )
    within_partition_df = partitioned_df.withColumns(
        {"previous": previous, "following": following}
    )
    sides = (F.reverse(F.concat("before", "previous")), F.concat("following", "after"))
    same_host = [
        F.filter(side, lambda other: other.host == F.col("host")) for side in sides
    ]
    nearest = (
        F.slice(side, 1, F.greatest(F.lit(per_side), max_neighbours - F.size(opposite)))
        for side, opposite in (same_host, same_host[::-1])
    )
    return within_partition_df.join(cross_partition_df, "part").select(
        *URL_KEY_COLUMNS, F.concat(*nearest).alias("neighbours")
    )
