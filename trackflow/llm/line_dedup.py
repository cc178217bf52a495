"""Remove lines that are boilerplate of their site.

A line's frequency is relative to its site: the pages of the host that contain
it, divided by all pages of the host. Menus, footers and licence notices repeat
across a site's pages and exceed the ratio; prose does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table, unused_name
from trackflow.session import written_table

#: Lines on more than this share of a host's pages are boilerplate.
BOILERPLATE_RATIO = 0.08
#: The fewest pages that show a repetition: two pages with the same line may be copies of one page.
LEAST_PAGES = 3


#: White space of any kind; a line that holds nothing else is blank.
SPACES = " \t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(SPACES))


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_keys(lines: Column) -> Column:
    """A hash per line, ignoring white space around it; null for blank lines."""
    return F.transform(lines, lambda line: F.when(_bare(line) != "", F.xxhash64(_bare(line))))


def boilerplate_lines(
    pages: DataFrame, host: Column, text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """The boilerplate of each host: host and ``lines``, the hashes of its boilerplate lines.

    A page counts once for a line that it repeats. A host has at most
    (distinct lines per page) / ratio such lines, so the array stays small
    however many pages the host has.
    """
    site = F.coalesce(host, F.lit(""))
    lines = F.array_compact(F.array_distinct(_line_keys(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))))
    totals = pages.groupBy(site.alias("host")).agg(F.count("*").alias("total"))
    counts = (
        pages.select(site.alias("host"), F.explode(lines).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= least_pages)
    )
    return (
        counts.join(totals, "host")
        .filter(F.col("pages") > ratio * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
    dropped: str | None = None,
) -> DataFrame:
    """Remove every boilerplate line from ``text``; the other lines keep their order and bytes.

    ``dropped`` names a column for the number of lines removed from each page.
    Pages without a host form one site. A null text stays null, an empty one
    empty, blank lines always stay, and a page that is all boilerplate becomes
    empty. Repeated rows count as pages of their own. Other columns are kept,
    whatever their names.
    """
    found = written_table(boilerplate_lines(pages, host, text, ratio, least_pages), "boilerplate")
    site, known, lines = (unused_name(pages, n) for n in ("_site", "_known", "_lines"))
    found = found.select(F.col("host").alias(site), F.col("lines").alias(known))
    split = F.split(F.col(text), "\n")
    kept = F.filter(split, lambda line: (_bare(line) == "") | ~F.array_contains(F.col(known), F.xxhash64(_bare(line))))
    joined = pages.withColumn(site, F.coalesce(host, F.lit(""))).join(found, site, "left")
    out = joined.withColumn(lines, F.when(F.col(known).isNotNull() & F.col(text).isNotNull(), kept))
    columns = [
        F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(lines, "\n")).alias(text) if c == text else F.col(f"`{c}`")
        for c in pages.columns
        if c != dropped
    ]
    if dropped:
        columns.append(F.coalesce(F.size(split) - F.size(lines), F.lit(0)).cast("long").alias(dropped))
    return out.select(*columns)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate of its source: doc_id, source, text and lines_dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, F.col("source"), dropped="lines_dropped")
