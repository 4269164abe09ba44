"""Removal of boilerplate lines repeated across a site's pages, such as menus, footers and notices.

A line is boilerplate for a host if it appears on too large a fraction of that host's pages,
regardless of its frequency elsewhere. Lines are counted by hash, so the texts are shuffled at most
once. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tidelog.functions.expressions import bind, coalesce_zero
from tidelog.llm.rows import pack_rows, unpack_rows
from tidelog.operators.joins import lookup_join
from tidelog.session import configure
from tidelog.sources.scratch import materialize

_WHITESPACE_CHARS = " \t\r"

# A page is a near duplicate if its repeated lines reach both this fraction and this many bytes.
_DUPLICATE_PAGE_RATIO = 0.8
_DUPLICATE_PAGE_BYTES = 200


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    ratio: float = 0.02,
    min_pages: int = 3,
    text: str = "text",
    count_as: str | None = "lines_dropped",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than `ratio` of a host's pages.

    A line must also appear on at least `min_pages` pages, so that small hosts don't lose all their
    text. Lines are split on line feeds and compared after trimming spaces, tabs and carriage
    returns. A line repeated within a page counts once, but all its occurrences are removed. Blank
    lines and lines at exactly `ratio` are kept. If `count_as` is set, that column is added or
    replaced with the number of lines removed.

    All rows are returned. Each counts as a page, including duplicates and rows with null or empty
    text, so a page with enough duplicates on its host becomes empty. Null text stays null, pages
    with a null host are unchanged, and empty input gives empty output.

    Set `spare_copies` to preserve the text of duplicates for a downstream deduplication step.
    Identical pages then count once, and a page whose repeated lines make up at least 80% of it and
    at least 200 bytes is treated as a near duplicate and excluded from line counts. Boilerplate
    detected from other pages is still removed from both.
    """
    configure(pages.sparkSession)
    keyed_pages = pack_rows(pages, host=host, page=xxhash64(text))
    lines = split(col("row")[text], "\n")
    size_cols = [transform(lines, octet_length).alias("sizes")] if spare_copies else []
    hashed_pages = materialize(
        keyed_pages.filter(isnotnull("host")).select(
            "host", "page", transform(lines, _line_hash).alias("lines"), *size_cols
        )
    )
    if spare_copies:
        hashed_pages = materialize(hashed_pages.dropDuplicates(["host", "page"]))
    numbered_lines = hashed_pages.select(
        "host", "page", posexplode("lines").alias("number", "line")
    )
    boilerplate = _find_boilerplate_lines(hashed_pages, hashed_pages, ratio, min_pages)
    if spare_copies:
        boilerplate = _find_boilerplate_lines(
            hashed_pages,
            _filter_original_pages(hashed_pages, boilerplate),
            ratio,
            min_pages,
        )
    dropped_lines = (
        lookup_join(
            numbered_lines.filter(isnotnull("line")),
            boilerplate,
            ["host", "line"],
            "left_semi",
        )
        .groupBy("host", "page")
        .agg(collect_set("number").alias("dropped"))
    )
    cleaned_text = when(isnull("dropped"), col("row")[text]).otherwise(
        bind(lines, _join_remaining_lines)
    )
    count_cols = {count_as: coalesce_zero(array_size("dropped"))} if count_as else {}
    return unpack_rows(
        lookup_join(keyed_pages, dropped_lines, ["host", "page"]),
        **{text: cleaned_text},
        **count_cols
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    return bind(
        btrim(line, lit(_WHITESPACE_CHARS)),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _filter_original_pages(
    hashed_pages: DataFrame, repeated_lines: DataFrame
) -> DataFrame:
    """Filter out near-duplicate pages, which consist mostly of repeated lines."""
    sized_pages = hashed_pages.withColumn(
        "total", aggregate("sizes", lit(0), lambda acc, size: acc + size)
    )
    lines = sized_pages.select(
        "host", "page", "total", inline(arrays_zip("lines", "sizes"))
    )
    lines = lines.withColumnRenamed("lines", "line")
    shared_lines = lookup_join(
        lines, materialize(repeated_lines), ["host", "line"], "left_semi"
    )
    page_stats = shared_lines.groupBy("host", "page", "total").agg(
        F.sum("sizes").alias("shared")
    )
    is_near_duplicate = col("shared") >= greatest(
        _DUPLICATE_PAGE_RATIO * col("total"), lit(_DUPLICATE_PAGE_BYTES)
    )
    return hashed_pages.join(
        materialize(page_stats.filter(is_near_duplicate)), ["host", "page"], "left_anti"
    )


def _find_boilerplate_lines(
    hashed_pages: DataFrame, counted_pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Find lines on too many `counted_pages`. Hot keys are pre-aggregated before the shuffle."""
    host_totals = hashed_pages.groupBy("host").agg(count("*").alias("total"))
    repeated_lines = (
        counted_pages.select(
            "host", explode(array_distinct(array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    line_stats = lookup_join(repeated_lines, host_totals, ["host"], "inner")
    return line_stats.filter(col("pages") / col("total") > ratio).select("host", "line")


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), F.size(lines) - 1), "dropped")
    return array_join(
        transform(remaining_indices, lambda index: get(lines, index)), "\n"
    )
