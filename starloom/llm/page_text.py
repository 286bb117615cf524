"""The main text of web pages, by what their sites repeat.

The pages of a host are merged into a style tree: a branch of it stands for all
page branches with the same place and labels. A branch whose content hardly
differs from page to page, or that the markup declares to be a menu, an advert
and the like, is unimportant. It is removed from every page.

Importance is the entropy of a branch's content over the site's pages, divided
by the greatest possible: 0 if all pages repeat it, 1 if no two do. Content is
the branch's text and its presentation, the labels of the elements inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.joins import BROADCAST_ROWS
from starloom.llm.markup import Block, blocks
from starloom.llm.url_filter import with_host_and_path
from starloom.session import stored

#: Branches with less importance are removed.
LEAST_IMPORTANCE = 0.5
#: Different pages a branch needs before repetition says anything about it.
LEAST_PAGES = 5

_HASH = (1 << 63) - 1


def _hashed(*values: object) -> int:
    return xxh3_64_intdigest(repr(values).encode("utf-8", "surrogatepass")) & _HASH


def _main(found: list[Block]) -> list[Block]:
    """The blocks that may be main text by a page's own markup: those of its
    article, or of the whole page if it declares none."""
    inside = [block for block in found if block.main and not block.other]
    return inside or [block for block in found if not block.other]


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every branch of each page, with a hash of all it holds."""
    for batch in batches:
        rows: list[tuple[str, int, int, int, bool]] = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            held: dict[tuple[str, ...], list[Block]] = {}
            found = list(blocks(page))
            for block in found:
                for depth in range(1, len(block.path) + 1):
                    held.setdefault(block.path[:depth], []).append(block)
            whole = _hashed([block.text for block in found])
            rows += [(host, _hashed(path), _hashed([(b.path, b.text) for b in inner]), whole, all(b.other for b in inner)) for path, inner in held.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, _BRANCH, strict=True)], schema=_BRANCH)


_BRANCH = pa.schema([("host", pa.string()), ("branch", pa.int64()), ("content", pa.int64()), ("page", pa.int64()), ("other", pa.bool_())])


def site_style_trees(pages: DataFrame) -> DataFrame:
    """The branches of each host's pages (host, html): host, branch (a hash of
    its place and labels), pages and importance. Pages that are equal in all
    their text count as one."""
    rows = pages.select("host", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    held = rows.mapInArrow(_branches, "host string, branch bigint, content bigint, page bigint, other boolean").distinct()
    # Counted by content first, so a host may have any share of all pages.
    contents = held.groupBy("host", "branch", "content").agg(F.count(F.lit(1)).alias("n"), F.min("other").alias("other"))
    sums = contents.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("mass"), F.min("other").alias("other"))
    entropy = (F.ln("pages") - F.col("mass") / F.col("pages")) / F.ln("pages")
    importance = F.when(F.col("other"), 0.0).when(F.col("pages") < LEAST_PAGES, 1.0).otherwise(entropy)
    return sums.select("host", "branch", "pages", importance.alias("importance"))


def _text(page: str, removed: set[int]) -> str:
    found = _main(list(blocks(page)))
    places: dict[tuple[str, ...], bool] = {}

    def important(path: tuple[str, ...]) -> bool:
        if path not in places:
            places[path] = not path or (_hashed(path) not in removed and important(path[:-1]))
        return places[path]

    # A page whose whole text is repeated elsewhere on its site keeps it.
    kept = [block for block in found if important(block.path)] if removed else found
    return "\n".join(block.text for block in kept or found)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["html"].to_pylist(), batch["removed"].to_pylist(), strict=True)
        texts = pa.array([_text(page or "", set(removed or ())) for page, removed in pages], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of pages (page_id, url, html): page_id, url and text, which
    is empty if there is none. Blocks come in page order, a line each; white
    space inside a block is one space.

    NULL is an empty page. A page without a host is judged by its own markup
    alone. Repeated rows are pages of their own.
    """
    named = with_host_and_path(pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")))
    trees = site_style_trees(named.where("host != ''"))
    # Blocks that the markup declares as something else need no site to tell.
    repeated = stored(trees.where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES)), "style-trees")
    removed = repeated.groupBy("host").agg(F.collect_set("branch").alias("removed"))
    placed = named.join(F.broadcast(removed) if repeated.count() <= BROADCAST_ROWS else removed, "host", "left")
    return placed.select("page_id", "url", "html", "removed").mapInArrow(_extracted, "page_id bigint, url string, text string")
