"""Main-text extraction using the most common content paths of each host.

Pages from the same host share a layout. Each page votes for the DOM path of its highest-scoring
container, and text is then extracted from all pages using the host's top paths. This corrects
pages where another element scores higher than a short article.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from smogmill.llm.batches import with_computed_columns
from smogmill.llm.html_outline import Outline
from smogmill.llm.tables import sanitize_text, unique_column_name
from smogmill.operators.sizing import materialize_lookup

# A host may have several layouts, so keep several paths. Each needs at least MIN_VOTES pages.
TOP_PATHS_PER_HOST = 3
MIN_VOTES = 2

_URL_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(regexp_extract(lower(url_col), _URL_HOST_PATTERN, 1), lit(""))


def get_top_paths_by_host(
    pages: DataFrame, max_paths: int = TOP_PATHS_PER_HOST, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the top ``paths`` per ``host``, sorted by descending vote count, then by path.

    Votes are partially aggregated before the shuffle, so even a large host shuffles only one row
    per path and task. Pages without a host or without text are ignored.
    """
    pages_with_host = pages.select(extract_host().alias("host"), "html").filter(
        col("host").isNotNull()
    )
    page_paths = with_computed_columns(
        pages_with_host, _detect_content_paths, [sanitize_text("html")], "path string"
    )
    path_rank = row_number().over(
        Window.partitionBy("host").orderBy(desc("count"), "path")
    )
    return (
        page_paths.groupBy("host", "path")
        .count()
        .filter(col("path").isNotNull() & (col("count") >= min_votes))
        .withColumn("standing", path_rank)
        .filter(col("standing") <= max_paths)
        .groupBy("host")
        .agg(
            sort_array(collect_list(struct("standing", "path")))["path"].alias("paths")
        )
    )


def with_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` (the article extracted from ``html``) and ``path`` (its DOM path).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are excluded. Character references are decoded, whitespace is collapsed, and blocks are joined
    by one space. ``paths`` from :func:`get_top_paths_by_host` can be reused from an earlier crawl.

    A page with no host, or no text at any of its host's top paths, falls back to its own
    highest-scoring container (the first on ties). Null HTML gives empty text; no rows are dropped.
    """
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    top_paths = (get_top_paths_by_host(pages) if paths is None else paths).select(
        "host", "paths"
    )
    pages_with_paths = pages.withColumn(host_col, extract_host()).join(
        materialize_lookup(top_paths.toDF(host_col, paths_col)), host_col, "left"
    )
    inputs = [sanitize_text("html"), col(paths_col)]
    return with_computed_columns(
        pages_with_paths, _extract_main_text, inputs, "text string, path string"
    ).drop(host_col, paths_col)


def _detect_content_paths(pages: pa.Array) -> tuple[list[str | None]]:
    outlines = map(Outline, pages.to_pylist())
    return (
        [
            outline.path(outline.best_container()) if outline.blocks else None
            for outline in outlines
        ],
    )


def _extract_main_text(
    pages: pa.Array, top_paths: pa.Array
) -> tuple[list[str], list[str]]:
    texts, paths = [], []
    for outline, candidate_paths in zip(
        map(Outline, pages.to_pylist()), top_paths.to_pylist()
    ):
        container = outline.best_container(candidate_paths or ())
        texts.append(outline.text(container))
        paths.append(outline.path(container))
    return texts, paths
