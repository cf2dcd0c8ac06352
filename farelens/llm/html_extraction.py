"""Extract the main text of web pages using content paths selected by per-host voting.

Each page scores its containers and votes for the generalised tag-and-class path of the best one.
Spark aggregates the votes per host. A second pass extracts text using the host's selected paths,
which handles pages where a long sidebar or comment thread outscores a short article.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import iter_chunk_slices, make_text_udf
from farelens.llm.columns import valid_utf8_text, text_or_empty
from farelens.llm.lookups import lookup_join, with_skewed_lookup_columns
from farelens.llm.page_layout import PageLayout
from farelens.llm.shipping import ship_library
from farelens.runtime import checkpoint

MIN_SHARE = 0.1
MIN_VOTES = 2


def extract_host(url: Column) -> Column:
    """Return the lowercase URL host without user info or port, or an empty string if absent."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.lower(F.regexp_extract(url, pattern, 1))


def select_content_paths(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_share: float = MIN_SHARE,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return ``host, paths`` with the content paths that meet the vote thresholds for each host.

    Paths are sorted by descending vote count, then by name. A host may use several templates and
    has at most ``1 / min_share`` paths. Every row with a host and text counts as a vote, including
    duplicates.
    """
    host = extract_host(text_or_empty(url_col))
    html = valid_utf8_text(html_col)
    host_pages = pages.select(host.alias("host"), html.alias("html"))
    best_path_udf = make_text_udf(_find_best_paths, "string")
    page_paths = host_pages.filter("host != ''").select(
        "host", best_path_udf(F.col("html")).alias("path")
    )
    path_counts = checkpoint(page_paths.groupBy("host", "path").count()).filter(
        "path IS NOT NULL"
    )
    host_totals = path_counts.groupBy("host").agg(F.sum("count").alias("turnout"))
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
    return (
        lookup_join(path_counts, host_totals, ["host"])
        .filter(
            F.col("count") >= F.greatest(F.col("turnout") * min_share, F.lit(min_votes))
        )
        .groupBy("host")
        .agg(ranked_paths["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    text_col: str = "text",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Add each page's main text: its decoded blocks in document order, joined by single spaces.

    ``paths`` may come from ``select_content_paths`` on an earlier crawl; by default it is computed
    from ``pages``. Each page uses the highest-ranked path it contains, falling back to its own best
    container if none matches or it has no host. Null or empty HTML yields an empty string, and
    malformed markup is parsed leniently.
    """
    ship_library(pages.sparkSession)
    content_paths = (
        select_content_paths(pages, url_col, html_col) if paths is None else paths
    )
    extract_udf = F.arrow_udf(_extract_text_batches, "string")
    return with_skewed_lookup_columns(
        pages,
        extract_host(text_or_empty(url_col)),
        content_paths.select(F.col("host").alias("key"), "paths"),
        lambda lookup_row: {
            text_col: extract_udf(valid_utf8_text(html_col), lookup_row["paths"])
        },
    )


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [PageLayout(html).best_path() for html in pages.to_pylist()], pa.string()
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for pages, paths in batches:
        for chunk in iter_chunk_slices(pages):
            pairs = zip(pages[chunk].to_pylist(), paths[chunk].to_pylist())
            texts = [
                PageLayout(html).text_under(host_paths or ())
                for html, host_paths in pairs
            ]
            yield pa.array(texts, pa.string())
