"""Remove boilerplate lines that a site repeats across its pages, such as menus, footers and notices.

Line frequency is measured per site, so a small site's footer is removed while a sentence quoted once on many sites is
kept. Only hashes are counted. A site's lines are never collected or broadcast: each page is joined with the list of its
own boilerplate lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from weirhouse.functions.columns import ColumnOrName, as_column, unique_column_name
from weirhouse.llm.tables import join_lookup, bind_once
from weirhouse.operators.combine import join_skewed
from weirhouse.plans.workspace import materialise


def extract_host(url: ColumnOrName) -> Column:
    """Return a URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(as_column(url), lit("HOST"))), r"^www\.", ""
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    site: ColumnOrName,
    *,
    max_share: float = 0.01,
    min_pages: int = 5,
    text: str = "text",
    count_into: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that occur on more than ``max_share`` and at least ``min_pages`` of a site's pages.

    Lines are split on line feeds and compared exactly after trimming spaces, tabs and carriage returns. Blank lines are
    kept. A line counts once per page, and a site's pages are deduplicated by text before counting, so a page that was
    fetched many times is not mistaken for boilerplate. ``count_into`` names a column for the number of lines removed.

    Every row is returned, including duplicates, with its other columns unchanged. A page with only boilerplate becomes
    empty. A null text stays null and does not count as a page. Rows with a null site are grouped as one site.
    """
    site_key = xxhash64(as_column(site)).alias("site")
    page_key = xxhash64(text).alias("page")
    lines = split(text, "\n")
    hashed = pages.filter(col(text).isNotNull()).select(
        site_key, page_key, transform(lines, _key).alias("lines")
    )
    line_numbers = _find_boilerplate_line_numbers(
        materialise(hashed.dropDuplicates(["site", "page"]), "lines"),
        max_share,
        min_pages,
    )

    dropped_col = unique_column_name(pages, "dropped_places")
    joined = join_lookup(pages, struct(site_key, page_key), line_numbers, dropped_col)
    cleaned_text = when(col(dropped_col).isNull(), col(text)).otherwise(
        _join_remaining_lines(lines, col(dropped_col))
    )
    count_columns = (
        {count_into: coalesce(array_size(dropped_col), lit(0)).cast("bigint")}
        if count_into
        else {}
    )
    return joined.withColumns({text: cleaned_text, **count_columns}).drop(dropped_col)


def _key(line: Column) -> Column:
    """Return the hash of a trimmed line, or null if it is blank."""
    return nullif(xxhash64(btrim(line, lit(" \t\r"))), xxhash64(lit("")))


def _find_boilerplate_line_numbers(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate line numbers of each page that has any."""
    site_page_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    distinct_page_lines = pages.select(
        "site", explode(array_distinct("lines")).alias("line")
    ).dropna()
    frequent_lines = (
        distinct_page_lines.groupBy("site", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    boilerplate = join_skewed(frequent_lines, site_page_counts, ["site"]).filter(
        col("count") / col("site_pages") > max_share
    )
    # Materialise so that its size is known; if it is small, the join below can avoid shuffling the lines.
    boilerplate = materialise(boilerplate.select("site", "line"), "boilerplate")
    lines = pages.select("site", "page", posexplode("lines").alias("place", "line"))
    matched_lines = join_skewed(lines, boilerplate, ["site", "line"], "left_semi")
    return matched_lines.groupBy(struct("site", "page")).agg(collect_list("place"))


def _join_remaining_lines(lines: Column, dropped_indices: Column) -> Column:
    def rebuild_text(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: all_lines[i]), "\n")

    return bind_once(lines, rebuild_text)
