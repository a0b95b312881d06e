"""Extract the main text of web pages by diffing each against its neighbours in URL order on the same host.

Pages with adjacent paths usually share a template. Their lines are aligned by longest common subsequence,
and shared lines are removed as boilerplate. Only line hashes are sorted and compared, in small groups of
consecutive URLs, so even a host with a third of all pages does not cause skew.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from tillhouse.llm.alignment import lcs_indices
from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.article import find_article_lines
from tillhouse.llm.corpus import freeing_shuffles
from tillhouse.llm.html_lines import Page, parse_page
from tillhouse.operators.ranking import Materializer, with_row_numbers
from tillhouse.storage.scratch import materialize, working_copy

PAGES_PER_GROUP = 64
_SLICE_BYTES = 1 << 20
# Capture groups: the host without userinfo or port, and the path with its query but without the fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"
# The digest distinguishes rows with duplicate ids.
_ROW_KEY = ["page_id", "digest"]


class _PageSignature(NamedTuple):
    host: str
    story: bytes
    lines: list[int]


def extract_text(pages: DataFrame, pages_per_group: int = PAGES_PER_GROUP) -> DataFrame:
    """Return the id, URL, article ``lines`` and removed-line counts for each (``page_id``, ``url``, ``html``) row.

    ``n_shared_lines`` counts lines removed because an adjacent page also has them; ``n_other_lines`` counts those
    removed based only on position or markup. Extraction relies on markup alone if a page is the only one on its host,
    has no usable URL, or is adjacent only to duplicates of itself. Null or empty HTML yields no lines. Duplicate rows
    each produce a result; rows with a null id are dropped; other columns are not read.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    valid_pages = pages.filter(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        xxhash64("url", html).alias("digest"),
        "url",
        html.alias("html"),
    )
    with freeing_shuffles(pages.sparkSession), ExitStack() as stack:
        shared_lines = materialize(
            _find_shared_lines(
                valid_pages,
                pages_per_group,
                lambda df: stack.enter_context(working_copy(df)),
            )
        )
    schema = "page_id long, url string, lines array<string>, n_shared_lines long, n_other_lines long"
    return valid_pages.join(shared_lines, _ROW_KEY, "left").mapInArrow(
        _extract_articles, schema
    )


def _find_shared_lines(
    pages: DataFrame, pages_per_group: int, materializer: Materializer
) -> DataFrame:
    """Return the indices of lines each page shares with the previous or next page, omitting pages with none."""
    host = lower(regexp_extract("url", _URL_PATTERN, 1))
    path = regexp_extract("url", _URL_PATTERN, 2)
    with_host = pages.select(
        *_ROW_KEY, host.alias("host"), path.alias("path"), "html"
    ).filter(col("host") != "")
    signatures = with_host.mapInArrow(
        _compute_signatures,
        f"{with_host.drop('html').schema.toDDL()}, story binary, lines binary",
    )
    numbered = with_row_numbers(
        materializer(signatures.distinct()),
        [col(name) for name in ("host", "path", *_ROW_KEY)],
        materializer,
    )

    # Replicate the boundary pages of each group ("stretch") to the adjacent group, flagged as "lent".
    group_ids = array(
        *(expr(f"(row_no + {shift}) div {pages_per_group}") for shift in (-1, 0, 1))
    )
    grouped = numbered.drop("path").withColumn(
        "stretch", explode(array_distinct(group_ids))
    )
    grouped = grouped.withColumn("lent", col("stretch") != group_ids[1])
    return grouped.groupBy("stretch").applyInArrow(
        _diff_adjacent_pages, "page_id long, digest long, shared array<int>"
    )


def _compute_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        line_hashes = [
            b"".join(_line_hash(line.text) for line in page.lines) for page in pages
        ]
        signatures = batch.drop_columns("html").append_column(
            "story", pa.array(map(_article_fingerprint, pages), pa.binary())
        )
        yield signatures.append_column("lines", pa.array(line_hashes, pa.binary()))


def _line_hash(text: str) -> bytes:
    """Hash a line ignoring digits, since template lines vary in dates and counters. All-digit lines are hashed as is."""
    return xxhash.xxh64_digest(
        text.encode().translate(None, b"0123456789") or text.encode()
    )


def _article_fingerprint(page: Page) -> bytes:
    """Hash the title and longest line. Pages that match on both count as the same article despite other differences."""
    longest_line = max((line.text for line in page.lines), key=len, default="")
    return xxhash.xxh64_digest(f"{page.title}\n{longest_line}".encode())


def _diff_adjacent_pages(stretch: pa.Table) -> pa.Table:
    rows = stretch.to_pylist()
    signatures = {
        row["row_no"]: _PageSignature(
            row["host"], row["story"], np.frombuffer(row["lines"], np.int64).tolist()
        )
        for row in rows
    }
    shared = []
    for row in rows:
        current = signatures[row["row_no"]]
        line_indices = set()
        for adjacent in filter(
            None, (signatures.get(row["row_no"] - 1), signatures.get(row["row_no"] + 1))
        ):
            if (
                not row["lent"]
                and adjacent.host == current.host
                and adjacent.story != current.story
            ):
                line_indices.update(lcs_indices(current.lines, adjacent.lines))
        shared.append(sorted(line_indices) or None)
    return (
        stretch.select(_ROW_KEY)
        .append_column("shared", pa.array(shared, pa.list_(pa.int32())))
        .drop_null()
    )


def _extract_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        lines, n_shared, n_other = [], [], []
        for html, line_indices in zip(
            batch["html"].to_pylist(), batch["shared"].to_pylist(), strict=True
        ):
            page, shared_indices = parse_page(html), set(line_indices or ())
            article_indices = find_article_lines(page, shared_indices)
            lines.append([page.lines[i].text for i in article_indices])
            n_shared.append(len(shared_indices.difference(article_indices)))
            n_other.append(len(page.lines) - len(shared_indices.union(article_indices)))
        extracted = {
            "lines": pa.array(lines, pa.list_(pa.string())),
            "n_shared_lines": n_shared,
            "n_other_lines": n_other,
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted
        )
