"""Changes in the structure of the session feed from one load to the next."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.functions.dates import utc_date
from visitlake.operators.materialize import materialize
from visitlake.plans.profiling import PATHS_HELD, reject_constant
from visitlake.sources.tables import read_table

TYPE_NAMES = {type(None): "null", str: "string", float: "number", bool: "boolean", dict: "object", list: "array"}
WHOLE = "decimal(38,0)"


def paths_and_types(document: object) -> set[tuple[str, str]]:
    """Each path of a parsed JSON document with each type of value found there."""
    waiting, found = [("$", document)], set()
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPE_NAMES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[*]", element) for element in value]
    return found


def count_structure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of load date and JSON text to the rows in which each path holds each type.

    The rows of a load themselves are counted under an empty path.  Texts that are not valid JSON do not count.
    """
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        load, path, kind = zip(*counts, strict=True) if counts else ((), (), ())
        # Escapes can spell half a character, which no text can hold.
        path = [p.encode("utf-8", "replace").decode() for p in path]
        columns = [pa.array(load, pa.date32()), pa.array(path, pa.string()), pa.array(kind, pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["load_date", "path", "value_type", "n"])

    for batch in batches:
        for load, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            try:
                document = json.loads(text or "", parse_int=float, parse_constant=reject_constant)
            except (ValueError, RecursionError):
                continue
            counts[load, "", ""] += 1
            counts.update((load, path, kind) for path, kind in paths_and_types(document))
            if len(counts) > PATHS_HELD:
                yield rows()
                counts.clear()
    yield rows()


def structure_changes(raw: DataFrame, min_change: str = "0.05") -> DataFrame:
    """Paths and value types whose share of a load's rows differs by ``min_change`` or more from the load before.

    A load is what arrived on one UTC day.  Tasks pass on counts only, and
    shares are compared as whole numbers, so that no rounding decides.
    """
    counted = raw.select(utc_date(F.col("load_timestamp")).alias("load_date"), "raw_json").mapInArrow(count_structure, "load_date date, path string, value_type string, n bigint")
    counted = materialize(counted.groupBy("load_date", "path", "value_type").agg(F.sum("n").alias("n")))
    # One row for each day with a load.
    order = Window.orderBy("load_date")
    loads = counted.where("path = ''").select("load_date", F.col("n").alias("rows"))
    loads = loads.select("*", F.lag("rows").over(order).alias("rows_before"), F.lead("load_date").over(order).alias("next_load"))
    found = counted.where("path <> ''").join(F.broadcast(loads.select("load_date", "next_load")), "load_date")
    here = F.struct(F.col("load_date"), F.col("n"), F.lit(0).cast("bigint").alias("n_before"))
    after = F.struct(F.col("next_load").alias("load_date"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_before"))
    pairs = found.select("path", "value_type", F.explode(F.array(here, after)).alias("s"))
    pairs = pairs.groupBy(F.col("s.load_date").alias("load_date"), "path", "value_type").agg(F.sum("s.n").alias("n"), F.sum("s.n_before").alias("n_before"))
    limit = Fraction(min_change)
    whole = lambda name: F.col(name).cast(WHOLE)
    difference = F.abs((whole("n") * whole("rows_before")).cast(WHOLE) - (whole("n_before") * whole("rows")).cast(WHOLE)).cast(WHOLE)
    changed = (difference * F.lit(limit.denominator)).cast(WHOLE) >= ((whole("rows") * whole("rows_before")).cast(WHOLE) * F.lit(limit.numerator)).cast(WHOLE)
    return pairs.join(F.broadcast(loads.where("rows_before IS NOT NULL")), "load_date").where(changed).select(
        "load_date", "path", "value_type", (F.col("n_before") / F.col("rows_before")).alias("share_before"), (F.col("n") / F.col("rows")).alias("share")
    )


def payload_drift(spark: SparkSession, base: str, min_change: str = "0.05") -> DataFrame:
    """Where keys of the raw session payloads appeared, vanished or changed their type between loads."""
    return structure_changes(read_table(spark, base, "raw_ga_sessions"), min_change)
