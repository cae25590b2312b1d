"""Remove boilerplate lines that appear on too many of a site's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.names import ColumnOrName, column
from kerbstone.llm.documents import (
    WHITESPACE,
    document_key,
    hint_shuffle_join,
    workspace,
)
from kerbstone.llm.skew import skew_aware_lookup
from kerbstone.storage.scratch import ScratchSpace, materialise

MAX_SHARE = 0.02
MIN_PAGES = 5


def extract_host(url: ColumnOrName) -> Column:
    """Return a URL's lower-cased host without credentials, port or leading "www.", or null if it has no host."""
    host_pattern = (
        r"\A\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(column(url)), host_pattern, 1), F.lit(""))


def strip_boilerplate(
    docs: DataFrame,
    site: ColumnOrName,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from each row's `text` that appear on more than `max_share` of its site's pages.

    `site` is a column such as `extract_host("url")`; rows with a null site are grouped as one site. A line must also
    appear on at least `min_pages` pages, so that small sites do not lose all their content. Text is split on line
    feeds, and lines are trimmed for comparison. Blank lines and null texts are preserved. Every row counts as a page,
    even if duplicate or empty, and each line is counted at most once per page. `count_as` names an output column
    for the number of lines removed, overwriting any existing column of that name.
    """
    page_key = F.struct(
        column(site).cast("string").alias("site"), document_key()
    ).alias("page")
    pages = docs.select(page_key, F.struct("*").alias("row"))
    with workspace(docs.sparkSession) as scratch:
        line_hashes = scratch.keep(_hash_lines(pages))
        site_page_counts = scratch.keep(
            line_hashes.groupBy("page.site").agg(F.count("*").alias("n_pages"))
        )
        boilerplate = _find_boilerplate_lines(
            line_hashes, site_page_counts, max_share, min_pages, scratch
        )
        numbered_lines = line_hashes.select(
            "page", "page.site", F.posexplode("digests").alias("number", "digest")
        )
        joined = skew_aware_lookup(
            numbered_lines.dropna(subset="digest"),
            boilerplate,
            ["site", "digest"],
            "n_with_line",
        )
        matches_by_page = joined.dropna(subset="n_with_line").groupBy("page")
        removals = materialise(
            matches_by_page.agg(F.collect_set("number").alias("removed"))
        )
    return _remove_lines(
        pages.join(hint_shuffle_join(removals), "page", "left"), count_as
    )


def _hash_lines(pages: DataFrame) -> DataFrame:
    """Hash each page's lines so they can be counted without shuffling the text. Blank lines map to null.

    A 64-bit hash is enough at any scale, because collisions only matter against the same site's few frequent lines.
    """
    trimmed = F.transform(
        F.split("row.text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    digests = F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))
    return pages.select("page", digests.alias("digests"))


def _find_boilerplate_lines(
    line_hashes: DataFrame,
    site_page_counts: DataFrame,
    max_share: float,
    min_pages: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `site` and `digest` of each boilerplate line, with the number of pages that contain it."""
    distinct_page_lines = line_hashes.select(
        "page.site",
        F.explode(F.array_distinct(F.array_compact("digests"))).alias("digest"),
    )
    line_counts = distinct_page_lines.groupBy("site", "digest").agg(
        F.count("*").alias("n_with_line")
    )
    frequent_lines = skew_aware_lookup(
        line_counts.filter(F.col("n_with_line") >= min_pages),
        site_page_counts,
        ["site"],
        "n_pages",
    )
    return scratch.keep(
        frequent_lines.filter(F.col("n_with_line") / F.col("n_pages") > max_share).drop(
            "n_pages"
        )
    )


def _remove_lines(pages: DataFrame, count_as: str | None) -> DataFrame:
    with_lines = pages.withColumn(
        "lines", F.when(F.isnotnull("removed"), F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    result = with_lines.select(
        row.alias("row"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint").alias("count"),
    )
    if count_as:
        result = result.withColumn(
            "row", F.col("row").withField(count_as, F.col("count"))
        )
    return result.select("row.*")
