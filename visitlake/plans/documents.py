"""Data dictionaries as documents that people read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.plans.profiling import data_dictionary
from visitlake.session import new_run_folder

# What the columns of the layer tables hold.
DESCRIPTIONS = {
    "fullVisitorId": "The visitor, as a text of digits that may begin with zeros",
    "date": "The day of the session",
    "channelGrouping": "The marketing channel that brought the visitor",
    "visitId": "The session's number, unique only together with the visitor",
    "visitNumber": "Which of the visitor's sessions this is, counted from 1",
    "visitStartTime": "When the session began, in seconds since 1970 (UTC)",
    "continent": "The continent of the visitor's network address",
    "country": "The country of the visitor's network address",
    "region": "The region of the visitor's network address",
    "city": "The city of the visitor's network address",
    "browser": "The browser used",
    "operatingSystem": "The operating system used",
    "isMobile": "Whether the device was a phone or tablet",
    "medium": "The kind of link that led to the site",
    "source": "The site, search engine or campaign that led to the site",
    "referralPath": "The path of the linking page, for referrals",
    "pageviews": "Pages viewed in the session",
    "hits": "All recorded actions of the session",
    "bounces": "1 if the session ended after one interaction",
    "newVisits": "1 for a visitor's first session",
    "hitNumber": "The action's place within the session, counted from 1",
    "time": "Milliseconds from the session's start to the action",
    "type": "The kind of action, such as PAGE, EVENT or TRANSACTION",
    "isInteraction": "Whether the visitor caused the action",
    "pagePath": "The path of the page, with its query string",
    "pageTitle": "The title of the page",
    "hostname": "The host that served the page",
    "visit_date": "The day that the visits are counted for",
    "total_visits": "All visits of the day",
    "record_id": "The raw record that the row comes from",
    "load_timestamp": "When that record was loaded",
    "source_endpoint": "The feed that delivered it",
    "raw_json": "The record as delivered",
    "ingest_seq": "The record's place in load order",
    "reject_reason": "The first rule that the row breaks",
}


def _cell(text: Column) -> Column:
    """Text that stays within a table cell."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"\|", r"\\|").alias("cell")


def dictionary_document(columns: DataFrame, table: str, descriptions: dict[str, str]) -> DataFrame:
    """A Markdown document, line by line, from the rows of ``data_dictionary``: line and text."""
    about = F.create_map(*(F.lit(x) for pair in descriptions.items() for x in pair))
    examples = F.array_distinct(F.array_compact(F.array("min_value", "max_value")))
    # Line breaks and very long values would break the table.
    short = F.transform(examples, lambda v: F.regexp_replace(F.when(F.length(v) > 60, F.concat(F.substring(v, 1, 60), F.lit("…"))).otherwise(v), r"\s+", " "))
    filled = F.when(F.col("nulls") > 0, F.format_string("no, %,d missing", "nulls")).otherwise("yes")
    cells = [F.col("column_name"), F.coalesce(about[F.col("column_name")], F.lit("")), F.col("data_type"), filled, F.array_join(short, ", ")]
    body = columns.select((F.col("ordinal") + 4).alias("line"), F.concat(F.lit("| "), F.concat_ws(" | ", *map(_cell, cells)), F.lit(" |")).alias("text"))
    head = [f"# {table}", "", "| Column | Description | Type | Always filled | Examples |", "|---|---|---|---|---|"]
    return columns.sparkSession.createDataFrame(list(enumerate(head, 1)), "line int, text string").unionAll(body)


def data_dictionary_document(
    spark: SparkSession, base: str, table: str = "mart_ga_sessions", out: str | None = None, descriptions: dict[str, str] | None = None
) -> DataFrame:
    """Write the data dictionary of ``table`` as a Markdown file below ``{out}/{table}.md`` and return its lines.

    ``descriptions`` adds to what is known of the columns, or replaces it.
    """
    lines = dictionary_document(data_dictionary(spark, base, table), table, DESCRIPTIONS | (descriptions or {}))
    path = f"{out or new_run_folder(spark, 'dictionary')}/{table}.md"
    # One line for each column of the table.
    lines.coalesce(1).sortWithinPartitions("line").select("text").write.text(path)
    written = spark.read.text(path, wholetext=True).select(F.posexplode(F.split(F.rtrim("value", F.lit("\n")), "\n")))
    return written.select((F.col("pos") + 1).alias("line"), F.col("col").alias("text"))
