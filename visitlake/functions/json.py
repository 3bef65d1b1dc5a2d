"""JSON access through Spark's variant type.

A record is parsed once with ``try_parse_json`` into a variant; every field is
then read from the binary variant rather than re-parsing the text.  Invalid
JSON parses to NULL, so every field of a malformed record is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_json(text: Column | str) -> Column:
    """Parse JSON text into a variant; NULL when the text is not valid JSON.

    A key that repeats within an object is valid JSON, and its last value
    counts.  Spark refuses such objects unless the session allows them.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


# A number that the parser would respell (with a fraction, an exponent or more
# than 18 digits), after text in which there is none.  Strings are passed whole.
_RESPELT = (
    r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"((?>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?))(?!\s*+:)"
)
_LONG_NUMBER = r"\s*+-?[0-9]++(?:[.eE]|(?<=[0-9]{19}))"

# Marks a string that stands for a number, as it is written within JSON text.
_NUMBER_MARK = r"\u0001number "

# Only standard JSON, as for variants.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def numbers_as_written(text: Column, mark: str = "") -> Column:
    """JSON text whose numbers keep their spelling when they are read as text.

    A variant holds ``3.0`` as 3 and ``1e3`` as 1000.0, so such numbers become
    strings that begin with ``mark``.  Text that is not valid JSON stays so.
    """
    quoted = '$1"' + mark.replace("\\", "\\\\") + '$2"'
    # Apart, the two tests take about half as long as one with both beginnings.
    may_be_respelt = text.rlike(r"[:,\[]" + _LONG_NUMBER) | text.rlike("^" + _LONG_NUMBER)
    return F.when(may_be_respelt, F.regexp_replace(text, _RESPELT, quoted)).otherwise(text)


def mark_numbers(text: Column) -> Column:
    """JSON text that can be parsed, taken apart and written again without changing a number.

    ``unmark_numbers`` brings the numbers back in what is written.
    """
    return numbers_as_written(text, _NUMBER_MARK)


def unmark_numbers(text: Column) -> Column:
    """JSON text with the numbers that ``mark_numbers`` set aside, spelled as they were."""
    mark = _NUMBER_MARK.replace("\\", "\\\\")
    return F.when(text.contains(_NUMBER_MARK), F.regexp_replace(text, f'"{mark}([^"]++)"', "$1")).otherwise(text)


def is_json(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is valid JSON, given its variant.

    A document above the size limit of variants has none, so where there is no
    variant the text is read through as the first of two objects in an array.
    The second is found in its place only if the document ends where the text
    does.  Large documents other than objects do not pass.
    """
    end = F.length(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":'), end, F.lit("}]")), "array<struct<end: string>>", _STRICT)
    return F.when(parsed.isNotNull(), F.lit(True)).otherwise(F.coalesce(F.get(both, F.lit(1))["end"] == end, F.lit(False)))


def top_level(text: Column, schema: str) -> Column:
    """Fields of a JSON object of any size; each variant in ``schema`` is parsed by itself."""
    return F.from_json(text, schema, _STRICT)


def array_field(text: Column, parsed: Column, field: str) -> Column:
    """Elements of the array ``field`` of a JSON object of any size, given its variant."""
    large = top_level(text, f"{field} array<variant>")[field]
    return F.when(parsed.isNotNull(), json_array(parsed, f"$.{field}")).when(is_json(text, parsed), large)


def json_text(v: Column | str, path: str = "$") -> Column:
    """Scalar text at ``path``: a string as is, a number as written, true/false.

    Absent keys, JSON null, objects and arrays give NULL.  Strings that merely
    look like JSON (``"[x]"``) are kept, so the container test looks at the
    variant's own type, and only for values whose text starts like a container.
    """
    s = F.try_variant_get(v, path, "string")
    looks_nested = s.startswith("{") | s.startswith("[")
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(~looks_nested, s).when(~is_container, s)


def json_raw_text(v: Column | str, path: str = "$") -> Column:
    """Text of the value at ``path`` before the container test (objects as JSON)."""
    return F.try_variant_get(v, path, "string")


def scalar_only(text: Column, v: Column | str, path: str) -> Column:
    """``text`` unless the value at ``path`` is an object or array.

    Only texts that start like a container pay for the variant type lookup.
    """
    looks_nested = text.startswith("{") | text.startswith("[")
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(~looks_nested, text).when(~is_container, text)


def json_array(v: Column | str, path: str) -> Column:
    """Elements of the JSON array at ``path`` as ``array<variant>``.

    NULL for anything that is not an array (absent, null, object, scalar), so
    ``explode`` of it yields no rows, as a lateral unnest would.
    """
    return F.try_variant_get(v, path, "array<variant>")


def _q(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw_text_sql(v: str, path: str) -> str:
    """SQL for :func:`json_raw_text`."""
    return f"try_variant_get({v}, {_q(path)}, 'string')"


def scalar_only_sql(text: str, v: str, path: str) -> str:
    """SQL for :func:`scalar_only`."""
    kind = f"schema_of_variant(try_variant_get({v}, {_q(path)}, 'variant'))"
    return (
        f"CASE WHEN NOT (startswith({text}, '{{') OR startswith({text}, '[')) THEN {text} "
        f"WHEN NOT (startswith({kind}, 'OBJECT') OR startswith({kind}, 'ARRAY')) THEN {text} END"
    )
