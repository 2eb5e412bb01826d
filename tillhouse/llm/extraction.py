"""Extract article text from web pages using DOM paths learned per host.

On a single page, a long notice or thread can outscore a short article. However, a host builds its
pages from a few templates, so each page votes for the path of its top-scoring container, and the
winning paths are applied to all of that host's pages. The same aggregation identifies boilerplate:
boxes inside articles whose text repeats across pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, map_batches, owners, sanitize_text
from tillhouse.llm.markup import WILDCARD, Element, Page
from tillhouse.operators.joins import lookup
from tillhouse.sources.staging import stage, stage_result

# A box is template boilerplate if its texts recur in this many distinct articles on average.
_ARTICLES_PER_TEMPLATE_TEXT = 3

# Hosts with up to this many paths join all of them to every page. Other hosts match paths per page.
_FEW_PATHS = 32
_ANY_PAGE = 0

_SCORE = attrgetter("score")


def learn_host_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return every ``path`` with enough votes on its ``host``, along with its ``weight``.

    A path locates either the article (``is_best``) or a boilerplate box. It gets one vote per
    distinct top-scoring text, so a long notice repeated on every page counts once. Pages vote for
    both their exact path and its wildcard form, which gets half the weight as it is less specific.
    Votes are partially aggregated before each shuffle, so skewed hosts are safe.
    """

    def emit_votes(batch: pa.RecordBatch) -> Iterator[Sequence]:
        rows = zip(batch["host"].to_pylist(), batch["text"].to_pylist())
        if votes := [
            (host, *vote) for host, html in rows for vote in _generate_path_votes(html)
        ]:
            yield list(map(list, zip(*votes)))

    prepared = _prepare_pages(pages).select("host", "text").where(F.isnotnull("host"))
    schema = "host string, path string, is_best boolean, article long, box long"
    vote_counts = (
        map_batches(prepared, emit_votes, schema)
        .groupBy("host", "path", "is_best")
        .agg(
            F.count_distinct("article").alias("votes"),
            F.count_distinct("box").alias("texts"),
        )
    )
    required_votes = F.greatest(
        F.lit(min_votes), _ARTICLES_PER_TEMPLATE_TEXT * F.col("texts")
    )
    weight = F.col("votes") / (1 + F.col("path").contains(WILDCARD).cast("int"))
    selected_paths = vote_counts.where(F.col("votes") >= required_votes)
    return selected_paths.select("host", "path", "is_best", weight.alias("weight"))


def extract_articles(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the article from each ``html``, returning ``page_id``, ``url``, ``text``, ``path``.

    ``paths`` is the output of ``learn_host_paths``, learned from ``pages`` by default. Each page
    uses its host's highest-weighted path at which it has text, breaking ties alphabetically. If no
    path matches, or the url is null or has no host, it falls back to its own top-scoring container,
    breaking ties by document order.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed, character
    references are decoded, and whitespace is collapsed. Null html yields an empty string.
    Duplicate rows are preserved, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        articles = map(
            _extract_article,
            *(batch[name].to_pylist() for name in ("text", "winners", "boxes")),
        )
        yield batch["page_id"], batch["url"], *map(list, zip(*articles))

    paths = stage(learn_host_paths(pages)) if paths is None else paths
    host_flags = paths.groupBy("host").agg((F.count("*") > _FEW_PATHS).alias("varied"))
    varied_hosts = stage(host_flags.where("varied"))
    page_key = F.when(F.col("varied"), F.xxhash64("text")).otherwise(_ANY_PAGE)
    prepared = lookup(_prepare_pages(pages), varied_hosts, ["host"]).withColumn(
        "page", page_key
    )

    def build_path_lookup() -> DataFrame:
        host_paths = lookup(paths, varied_hosts, ["host"], "anti").withColumn(
            "page", F.lit(_ANY_PAGE)
        )
        page_paths = lookup(
            _extract_page_paths(prepared.where("varied")),
            paths,
            ["host", "path"],
            "inner",
        )
        return _group_paths_by_page(host_paths.unionByName(page_paths))

    joined = lookup(
        prepared, stage_result(pages.sparkSession, build_path_lookup), ["host", "page"]
    )
    return map_batches(
        joined, extract_batch, "page_id long, url string, text string, path string"
    )


def _extract_page_paths(prepared: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``page``, ``path``) rows for paths that contain text."""

    def emit_paths(batch: pa.RecordBatch) -> Iterator[Sequence]:
        page_paths = [Page(html).paths() for html in batch["text"].to_pylist()]
        row_idx = owners(lengths_to_offsets([len(paths) for paths in page_paths]))
        yield batch["host"].take(row_idx), batch["page"].take(row_idx), list(
            chain(*page_paths)
        )

    pages = prepared.select("host", "page", "text")
    return map_batches(
        pages, emit_paths, "host string, page long, path string"
    ).distinct()


def _group_paths_by_page(paths: DataFrame) -> DataFrame:
    """Collect ranked article paths (``winners``) and boilerplate ``boxes`` per host and page."""
    ranked = F.struct((-F.col("weight")).alias("rank"), "path")
    winners = F.sort_array(F.collect_list(F.when(F.col("is_best"), ranked)))["path"]
    boxes = F.collect_list(F.when(~F.col("is_best"), F.col("path")))
    return paths.groupBy("host", "page").agg(
        winners.alias("winners"), boxes.alias("boxes")
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)"
    host = F.nullif(F.regexp_extract(F.lower("url"), pattern, 1), F.lit(""))
    return pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("text")
    )


def _generate_path_votes(html: str) -> Iterator[tuple[str, bool, int, int | None]]:
    page = Page(html)
    best = max(page.containers(), key=_SCORE)
    if best.score:
        yield from ((path, True, best.digest, None) for path in best.paths)
        yield from (
            (box.path, False, best.digest, box.digest) for box in page.boxes_in([best])
        )


def _extract_article(
    html: str, winners: list[str] | None, boxes: list[str] | None
) -> tuple[str, str]:
    page = Page(html)
    containers = page.containers()
    ranks = {path: rank for rank, path in enumerate(winners or ())}

    def sort_key(container: Element) -> tuple[int, float]:
        paths = container.paths if container.score else ()
        return (
            -min((ranks[p] for p in paths if p in ranks), default=len(ranks)),
            container.score,
        )

    best = max(containers, key=sort_key)
    parts = page.article_parts(best)
    boilerplate = [box for box in page.boxes_in(parts) if box.path in (boxes or ())]
    return page.text(parts, without=boilerplate), best.path
