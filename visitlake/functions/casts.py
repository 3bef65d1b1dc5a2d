"""Typing rules applied to JSON text.  Each returns NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geo fields of the feed use this exact text for "unknown"; it is nulled.
PLACEHOLDER = "not available in demo dataset"
NOT_SET = "(not set)"

# \z anchors at the true end of input; Java's $ would also accept a final newline.
_INT_TEXT = r"^-?[0-9]+\z"
_COMPACT_DATE_TEXT = r"^[0-9]{8}\z"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def to_int_rule(text: Column) -> Column:
    """Optional minus and digits within the bigint range, else NULL.

    ``'n/a'``, ``1.5``, ``true``, ``' 5'`` and 2^63 all give NULL.
    """
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def to_bool_rule(text: Column) -> Column:
    """``true`` or ``false`` in any letter case; anything else (1, yes) is NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def to_compact_date(text: Column) -> Column:
    """Eight digits forming a real ``yyyyMMdd`` calendar day, else NULL."""
    return F.when(text.rlike(_COMPACT_DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


def to_iso_date(text: Column) -> Column:
    """``yyyy-M-d`` with one- or two-digit month and day and nothing else."""
    return F.when(text.rlike(_ISO_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def null_placeholder(text: Column) -> Column:
    """NULL for the exact placeholder text; near variants are kept unchanged."""
    return F.nullif(text, F.lit(PLACEHOLDER))


# The same rules as SQL text, for building wide projections in one call.
def _q(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def int_rule_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {_q(_INT_TEXT)} THEN try_cast({x} AS BIGINT) END"


def bool_rule_sql(x: str) -> str:
    return f"CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def compact_date_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {_q(_COMPACT_DATE_TEXT)} THEN try_to_date({x}, 'yyyyMMdd') END"


def iso_date_sql(x: str) -> str:
    return f"CASE WHEN {x} RLIKE {_q(_ISO_DATE_TEXT)} THEN try_to_date({x}, 'yyyy-M-d') END"


def placeholder_sql(x: str) -> str:
    return f"nullif({x}, {_q(PLACEHOLDER)})"


RULE_SQL = {
    "text": lambda x: x,
    "geo": placeholder_sql,
    "int": int_rule_sql,
    "bool": bool_rule_sql,
    "compact_date": compact_date_sql,
    "iso_date": iso_date_sql,
}
