"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages on the same host with similar paths share a template. Each page's lines are aligned with those of its
neighbours by longest common subsequence (LCS), and the shared lines are removed. A diff alone produces both false
negatives and false positives, so two corrections follow: rotating adverts, menus and reader comments differ on every
page and are detected by their markup, and a passage that two articles happen to share is kept in both.

Pages are parsed before the shuffle, so only their lines are shuffled, once, into balanced URL ranges. A large host
can span any number of ranges. Pages at range boundaries are replicated to the adjacent partitions, so a page has the
same neighbours under any partitioning.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    xxhash64,
)

from tallyhouse.llm.alignment import find_lcs_positions
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.html_lines import (
    ARTICLE,
    CLASSED,
    BOILERPLATE,
    HEADLINE,
    LAYOUT,
    LINKS,
    WRAPPED,
    PageLines,
    split_lines,
)
from tallyhouse.llm.tasks import (
    vectorize_text_function,
    map_blocks,
    with_computed_columns,
)
from tallyhouse.operators.skew import range_partition_id, top_n_per_group
from tallyhouse.session import get_shuffle_partitions

# Number of neighbours (partners) to diff each page against, chosen from this many pages on either side.
NUM_PARTNERS = 2

_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)(?::[^/?#]*)?([^#]*)"
_SORT_COLUMNS = ("host", "path", "tie")
_PACKED_PAGE_SCHEMA = "texts string, layout binary, title string"
_PAGES_PER_BATCH = 256


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lent: bool
    lines: PageLines
    keys: list[tuple[int, str]]


def extract_main_text(pages: DataFrame, num_partners: int = NUM_PARTNERS) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, nearest ``partner_id`` and ``n_shared_lines`` removed.

    The text has one line per block, in page order, and is never truncated. It is empty if ``html`` is null or has no
    main text. A page that is the only one on its host or has a null ``url`` has no partner, so only its markup is
    used. Duplicates of a page are never used as its partners, so duplicate rows each get their full text. Ties on URL
    are broken by a hash of the id, which may be null. Other columns are ignored, and empty input returns no rows.
    """
    url = col("url").cast("string")
    host, path = (
        coalesce(regexp_extract(make_valid_utf8(url), _URL, group), lit(""))
        for group in (1, 2)
    )
    keyed_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(url).alias("url"),
        lower(host).alias("host"),
        path.alias("path"),
        xxhash64("page_id", url).alias("tie"),
        "html",
    )
    ranged_df = keyed_df.withColumn("home", range_partition_id(keyed_df, _SORT_COLUMNS))
    parsed_df = with_computed_columns(
        ranged_df,
        [sanitize_text("html")],
        vectorize_text_function(_parse_and_pack_page),
        _PACKED_PAGE_SCHEMA,
    )
    replicas_df = broadcast(_find_boundary_replicas(ranged_df, num_partners))
    exploded_df = (
        parsed_df.join(replicas_df, ["home", "tie"], "left")
        .withColumn(
            "part", explode(array_append(coalesce("borrowers", array()), col("home")))
        )
        .select(
            "texts",
            "layout",
            "title",
            "page_id",
            "url",
            *_SORT_COLUMNS,
            "part",
            expr("part != home").alias("lent"),
        )
    )
    sorted_df = exploded_df.repartitionById(
        get_shuffle_partitions(pages.sparkSession), "part"
    ).sortWithinPartitions(*_SORT_COLUMNS)

    def extract_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        unpacked_pages = (
            _unpack_page(row) for block in blocks for row in block.to_pylist()
        )
        results = (
            _extract_page_text(page, neighbours, num_partners)
            for page, neighbours in _iter_with_neighbours(unpacked_pages, num_partners)
            if not page.lent
        )
        return (
            list(zip(*rows, strict=True)) for rows in batched(results, _PAGES_PER_BATCH)
        )

    return map_blocks(
        sorted_df,
        extract_partition,
        "page_id long, url string, text string, partner_id long, n_shared_lines long",
    )


def _find_boundary_replicas(ranged_df: DataFrame, radius: int) -> DataFrame:
    """Map boundary pages to the other partitions that need a replica, in at most ``2 * radius`` rows per partition."""
    keys_df = ranged_df.select("home", *_SORT_COLUMNS)
    head_df = top_n_per_group(keys_df, "place", ["home"], _SORT_COLUMNS, radius)
    tail_df = top_n_per_group(
        keys_df, "place", ["home"], [desc(name) for name in _SORT_COLUMNS], radius
    )
    boundary_rows = (
        head_df.union(tail_df.withColumn("place", -col("place")))
        .select("home", "place", "tie")
        .collect()
    )
    head_rows = sorted(row for row in boundary_rows if row.place > 0)
    tail_rows = sorted(row for row in boundary_rows if row.place < 0)
    replica_targets: dict[tuple[int, int], set[int]] = {}
    for ordered_rows in (head_rows[::-1], tail_rows):
        for i, row in enumerate(ordered_rows):
            other_partitions = {
                other.home for other in ordered_rows[i + 1 : i + 1 + radius]
            } - {row.home}
            replica_targets.setdefault((row.home, row.tie), set()).update(
                other_partitions
            )
    schema = pa.schema(
        {"home": pa.int32(), "tie": pa.int64(), "borrowers": pa.list_(pa.int32())}
    )
    rows = [
        {"home": source, "tie": tiebreaker, "borrowers": sorted(targets)}
        for (source, tiebreaker), targets in replica_targets.items()
    ]
    return ranged_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _parse_and_pack_page(html: str) -> tuple[str, bytes, str]:
    lines = split_lines(html)
    return "\n".join(lines.texts), lines.layout.tobytes(), lines.title


def _unpack_page(row: dict) -> _Page:
    lines = PageLines(
        row["title"], row["texts"].splitlines(), np.frombuffer(row["layout"], LAYOUT)
    )
    keys = list(zip(lines.layout["path"].tolist(), lines.texts, strict=True))
    return _Page(
        row["page_id"], row["url"], row["host"], row["path"], row["lent"], lines, keys
    )


def _iter_with_neighbours(
    pages: Iterable[_Page], radius: int
) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page with its same-host neighbours within ``radius``, by longest common path prefix, then distance."""
    window: deque[_Page | None] = deque([None] * 2 * radius, maxlen=2 * radius + 1)
    for next_page in chain(pages, [None] * radius):
        window.append(next_page)
        if page := window[radius]:
            candidates = (
                window[radius + direction * distance]
                for distance in range(1, radius + 1)
                for direction in (-1, 1)
            )
            neighbours = [
                other
                for other in candidates
                if other and page.host and other.host == page.host
            ]
            yield page, sorted(
                neighbours,
                key=lambda other: -len(commonprefix([page.path, other.path])),
            )


def _extract_page_text(
    page: _Page, neighbours: Sequence[_Page], num_partners: int
) -> tuple:
    title, texts, layout = page.lines
    is_content = _content_mask(layout)
    prose_chars = np.fromiter(map(len, texts), np.int64, len(texts)) * (
        is_content & ((layout["flags"] & LINKS) == 0)
    )
    is_shared = np.zeros(len(texts), bool)
    partner_ids = []
    total_chars = prose_chars.sum()
    for neighbour in neighbours:
        lcs_positions = find_lcs_positions(page.keys, neighbour.keys)
        unshared_chars = total_chars - prose_chars[lcs_positions].sum()
        if unshared_chars and not (
            title
            and title == neighbour.lines.title
            and 2 * unshared_chars < total_chars
        ):
            is_shared[lcs_positions] = True
            partner_ids.append(neighbour.page_id)
            if len(partner_ids) == num_partners:
                break
    is_main_text = _main_text_mask(layout, is_content, prose_chars, is_shared)
    text = "\n".join(texts[i] for i in is_main_text.nonzero()[0])
    return (
        page.page_id,
        page.url,
        text,
        partner_ids[0] if partner_ids else None,
        np.count_nonzero(is_shared & ~is_main_text),
    )


def _content_mask(layout: np.ndarray) -> np.ndarray:
    """Flag non-boilerplate lines. An article inside boilerplate is a teaser or comment unless it has a headline."""
    flags = layout["flags"]
    has_headline = (
        np.bincount(layout["main"], (flags & (HEADLINE | BOILERPLATE)) == HEADLINE) > 0
    )
    return ((flags & BOILERPLATE) == 0) & (
        ((flags & WRAPPED) == 0) | has_headline[layout["main"]]
    )


def _main_text_mask(
    layout: np.ndarray,
    is_content: np.ndarray,
    prose_chars: np.ndarray,
    is_shared: np.ndarray,
) -> np.ndarray:
    """Flag the article's lines, given each line's prose length and whether it is shared with a partner.

    The article body is the container (``box``) with the most unshared prose. The article is the enclosing element
    marked up as main content, or else runs from the headline to the end of the body. A shared line is kept only if it
    is in the body or is a headline.
    """
    unshared_chars = prose_chars * ~is_shared
    flags = layout["flags"]
    box_ids = layout["box"]
    if not unshared_chars.any():
        return is_content & (layout["main"] > 0) & ~is_shared
    for markup_mask in ((flags & ARTICLE) > 0, layout["main"] > 0):
        if unshared_chars[markup_mask].any():
            unshared_chars = unshared_chars * markup_mask
            break
    seed_line = (
        unshared_chars * (box_ids == np.bincount(box_ids, unshared_chars).argmax())
    ).argmax()
    # An article may be split across several similar containers, with adverts between them.
    matches_seed = (layout["path"] == layout["path"][seed_line]) & (
        layout["parent"] == layout["parent"][seed_line]
    )
    is_body_box = (
        np.bincount(box_ids, unshared_chars * matches_seed, layout["parent"].max() + 1)
        > 0
    )
    in_body = is_body_box[box_ids]
    is_headline = is_content & ((flags & HEADLINE) > 0)
    is_shared_with_class = is_shared & in_body & ((flags & CLASSED) > 0)
    if is_shared_with_class.any():
        in_body &= ~is_shared_with_class | np.isin(
            layout["path"], layout["path"][unshared_chars > 0]
        )
    if main_id := layout["main"][seed_line]:
        return (
            is_content
            & (layout["main"] == main_id)
            & (in_body | is_headline | ~is_shared)
        )

    # A body without its own container is delimited by the surrounding template lines.
    line_indices = np.arange(len(layout))
    body_indices = line_indices[
        (in_body | is_body_box[layout["parent"]])
        & (box_ids[seed_line] > 0 or ~is_shared)
    ]
    headline_indices = line_indices[
        is_headline & ~is_shared & (line_indices <= body_indices[0])
    ]
    in_article = (
        line_indices
        >= (headline_indices[-1] if len(headline_indices) else body_indices[0])
    ) & (line_indices <= body_indices[-1])
    return (
        is_content
        & in_article
        & (in_body | ~is_shared & (is_headline | (prose_chars > 0)))
    )
