"""Change feeds read with their declared schemas: plan submissions and
production events, from Parquet or from JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comal.schemas import PLAN_BATCHES, PRODUCTION_EVENTS

_SCHEMAS = {"plan_batches": PLAN_BATCHES, "production_events": PRODUCTION_EVENTS}


def read_change_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read ``feed`` ('plan_batches' or 'production_events') at ``path``.

    JSON lines carry nested items and destination lists; timestamps are ISO
    8601 instants. Malformed JSON records become all-null rows, which the
    validation steps reject."""
    reader = spark.read.schema(_SCHEMAS[feed])
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)
