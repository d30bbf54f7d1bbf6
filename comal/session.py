"""Session-level helpers shared by every job: scratch locations, bounded
broadcasts and distributed ranking.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest dimension (in rows) that a job will broadcast to every executor.
# Above it the join falls back to a shuffle join, where adaptive execution
# splits skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(app: str = "comal", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for (adaptive
    execution, skew-join splitting, UTC session clock, no web UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so the
    files survive the loss of any executor. It must be set on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared folder."""
    return f"{shared_dir(spark)}/comal/{label}-{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    as is, so the join shuffles and adaptive execution handles skew."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a small derived table once below the shared folder and read it
    back, cutting its lineage: later size checks and broadcasts read the
    written rows instead of recomputing the derivation."""
    path = scratch_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse repeated keys to one deterministic row (the largest values).

    State tables promise one row per key; this guards the lookups made against
    them when a copy is repeated, without dropping any key."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    packed = F.max(F.struct(*[F.col(c) for c in rest])).alias("_v")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])


def global_rank(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based dense position following ``order`` (which must be a total
    order) without moving all rows into one task.

    Rows are range-partitioned and sorted within partitions; each row's
    position is its index in its partition plus the sizes of the partitions
    before it. Only one count per partition reaches a (tiny) window.

    The tagged rows are written once to the shared folder before counting:
    range bounds come from a sample, so a recomputed shuffle could place
    rows differently; reading both the counts and the rows from one written
    copy keeps them consistent even when executors are lost."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local_index = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    tagged = materialize(
        ranged.select("*", F.spark_partition_id().alias("_pid"), local_index.alias("_idx")),
        "ranked",
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("int"))
        .drop("_pid", "_idx", "_off")
    )
