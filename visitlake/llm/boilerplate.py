"""Dropping lines that a web site repeats on many of its pages.

A line is boilerplate where at least two of its host's pages hold it, and they
make up more than a given share of them.  Menus and footers go; a sentence that many sites
quote stays, since it is measured within each site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.scratch import Scratch, broadcast_if_small
from visitlake.sources.tables import read_table

SHARE = 0.2

# A line ends where a block of the page begins or ends; scripts, styles and comments are no text.
BREAKS = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|</?(?:p|div|li|ul|ol|h[1-6]|br|hr|tr|td|th|table|nav|header|footer|article|section|aside|main|title|head|body|html|blockquote|pre|form|option)\b[^>]*>|\n"
TAGS = r"<[^>]*>"


def host_of(url: Column) -> Column:
    """The host in an address, in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def lines_of(html: Column) -> Column:
    """The lines of text in a page, trimmed, without empty ones; an empty array for null."""
    lines = F.transform(F.split(html, BREAKS), lambda x: F.trim(F.regexp_replace(x, TAGS, "")))
    return F.coalesce(F.filter(lines, lambda x: x != ""), F.array().cast("array<string>"))


def drop_boilerplate(pages: DataFrame, work: Scratch, share: float = SHARE) -> DataFrame:
    """page_id, host, n_lines, n_dropped and text, the lines that stay.

    ``pages`` has page_id, url and html.  A host's only page, and pages without
    a host, keep all lines, since nothing shows which of them repeat.  A line
    counts once a page.  A null page has no lines.  Every row counts as a page
    and gives a row.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), lines_of(F.col("html")).alias("lines"))
    pages = work.save(pages, "lines")
    totals = pages.where("host is not null").groupBy("host").agg(F.count("*").alias("pages"))
    line = F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")
    held = pages.where("host is not null").select("host", line).groupBy("host", "line").agg(F.count("*").alias("n")).where("n > 1")
    # On average a host's pages have only so many lines, so few can be on a large share of them: the list is short.
    common = held.join(totals, "host").where(F.col("n") > share * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("common"))
    common = broadcast_if_small(work.save(common, "common"))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x))))
    pages = pages.join(common, "host", "left").select("page_id", "host", F.size("lines").alias("n_lines"), kept.alias("kept"))
    return pages.select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))


def clean_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's text without its site's boilerplate."""
    return drop_boilerplate(read_table(spark, sf_dir, "pages"), Scratch(spark, "boilerplate"))
