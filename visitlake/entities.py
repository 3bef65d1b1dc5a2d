"""The three entities of the web-analytics model, declared once.

A field names its output column, its JSON path and the typing rule applied to
the text found there.  Flattening, validation, the stage/reject/mart schemas
and the data-quality checks are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SESSIONS_ENDPOINT = "ga-sessions-data"
DAILY_ENDPOINT = "daily-visits"
KNOWN_ENDPOINTS = (SESSIONS_ENDPOINT, DAILY_ENDPOINT)

# Rule names: text (unchanged), geo (text with the placeholder nulled),
# int (integer rule), bool (true/false rule), compact_date (yyyyMMdd),
# iso_date (yyyy-M-d).
_SPARK_TYPE = {
    "text": T.StringType(),
    "geo": T.StringType(),
    "int": T.LongType(),
    "bool": T.BooleanType(),
    "compact_date": T.DateType(),
    "iso_date": T.DateType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    path: str
    rule: str

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPE[self.rule]


SESSION_FIELDS: tuple[Field, ...] = (
    Field("fullVisitorId", "$.fullVisitorId", "text"),
    Field("date", "$.date", "compact_date"),
    Field("channelGrouping", "$.channelGrouping", "text"),
    Field("visitId", "$.visitId", "int"),
    Field("visitNumber", "$.visitNumber", "int"),
    Field("visitStartTime", "$.visitStartTime", "int"),
    Field("continent", "$.geoNetwork.continent", "geo"),
    Field("country", "$.geoNetwork.country", "geo"),
    Field("region", "$.geoNetwork.region", "geo"),
    Field("city", "$.geoNetwork.city", "geo"),
    Field("browser", "$.device.browser", "text"),
    Field("operatingSystem", "$.device.operatingSystem", "text"),
    Field("isMobile", "$.device.isMobile", "bool"),
    Field("medium", "$.trafficSource.medium", "text"),
    Field("source", "$.trafficSource.source", "text"),
    Field("referralPath", "$.trafficSource.referralPath", "text"),
    Field("pageviews", "$.totals.pageviews", "int"),
    Field("hits", "$.totals.hits", "int"),
    Field("bounces", "$.totals.bounces", "int"),
    Field("newVisits", "$.totals.newVisits", "int"),
)
SESSION_KEY = ("fullVisitorId", "date", "visitId")

# Hit fields are read from one element of the session's hits_sample array.
HIT_FIELDS: tuple[Field, ...] = (
    Field("hitNumber", "$.hitNumber", "int"),
    Field("time", "$.time", "int"),
    Field("type", "$.type", "text"),
    Field("isInteraction", "$.isInteraction", "bool"),
    Field("pagePath", "$.pagePath", "text"),
    Field("pageTitle", "$.pageTitle", "text"),
    Field("hostname", "$.hostname", "text"),
)
HIT_PARENT_KEY = ("fullVisitorId", "visitId")
HIT_KEY = ("fullVisitorId", "visitId", "hitNumber")
HITS_ARRAY = "$.hits_sample"

DAILY_FIELDS: tuple[Field, ...] = (
    Field("visit_date", "$.visit_date", "iso_date"),
    Field("total_visits", "$.total_visits", "int"),
)
DAILY_KEY = ("visit_date",)

LINEAGE = ("record_id", "load_timestamp", "source_endpoint")
LINEAGE_FIELDS = (
    T.StructField("record_id", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
    T.StructField("source_endpoint", T.StringType()),
)

# Newest-load-wins order used by every deduplication: later load time, then
# later ingest position, then the larger record id.
NEWEST_FIRST = ("load_timestamp", "ingest_seq", "record_id")

# Reject reasons, as the downstream reject tables have always carried them.
REASON_MISSING_PK = "Missing PK field"
REASON_DUPLICATE_PK = "Duplicate PK"
REASON_HIT = "Missing fullVisitorId or visitId in GA Hits"
REASON_DAILY = "Missing or invalid visit_date (PK) in daily visits JSON"

SESSION_COLUMNS = tuple(f.name for f in SESSION_FIELDS)
HIT_COLUMNS = HIT_PARENT_KEY + tuple(f.name for f in HIT_FIELDS)
DAILY_COLUMNS = tuple(f.name for f in DAILY_FIELDS)

RAW_SCHEMA = T.StructType(
    [
        *LINEAGE_FIELDS,
        T.StructField("raw_json", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)


def _struct(fields, required=(), extra=()) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, f.spark_type, f.name not in required) for f in fields]
        + list(LINEAGE_FIELDS)
        + list(extra)
    )


SESSION_SCHEMA = _struct(SESSION_FIELDS, required=SESSION_KEY)
HIT_SCHEMA = T.StructType(
    [
        T.StructField("fullVisitorId", T.StringType(), False),
        T.StructField("visitId", T.LongType(), False),
        *[T.StructField(f.name, f.spark_type) for f in HIT_FIELDS],
        *LINEAGE_FIELDS,
    ]
)
DAILY_SCHEMA = _struct(DAILY_FIELDS, required=DAILY_KEY)
REASON_FIELD = T.StructField("reject_reason", T.StringType())
SESSION_REJECT_SCHEMA = _struct(SESSION_FIELDS, extra=(REASON_FIELD,))
HIT_REJECT_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType) for f in HIT_SCHEMA.fields] + [REASON_FIELD]
)
DAILY_REJECT_SCHEMA = _struct(DAILY_FIELDS, extra=(REASON_FIELD,))
