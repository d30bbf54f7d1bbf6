"""Day-partitioned state tables maintained by micro-batches.

A micro-batch reads only the days its changes touch and writes the merged days
to folders of their own; nothing is changed in place. A small record, published
last by one rename, then says which folder holds each day of every table. A job
stopped at any moment therefore leaves either all of a batch or nothing of it,
and the replayed batch starts from the state before it.

Folders that the latest record does not name are left for a retention job,
because readers may still be using them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def touched_days(changes: DataFrame) -> list[dt.date]:
    """Distinct days of one micro-batch's changes (bounded by the batch)."""
    return sorted(r[0] for r in changes.select("day").distinct().collect() if r[0] is not None)


class DayStore:
    """Tables below ``path`` as last published. What this object has written
    since is visible to itself only, until ``publish``. One job writes at a
    time; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.jvm = spark.sparkContext._jvm
        self.fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        records = [n for n in self._names("published") if n.endswith(".json") and not n.startswith(".")]
        self.last = max(records, default="")
        self.tables = json.loads(self._text(self.last)) if self.last else {}

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self.fs.listStatus(path)] if self.fs.exists(path) else []

    def _text(self, record: str) -> str:
        stream = self.fs.open(self._path(f"published/{record}"))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def seed(self, name: str, initial: DataFrame) -> None:
        """Write the first state of a table, unless one was published."""
        if name not in self.tables:
            self.write(name, initial)

    def read(self, name: str, days: list[dt.date] | None = None) -> DataFrame:
        """Rows of a table, or of some of its days; only their folders are read."""
        table = self.tables[name]
        schema = T.StructType.fromJson(table["schema"])
        wanted = None if days is None else {str(d) for d in days}
        folders = [f"{self.path}/{name}/version={version}/day={day}"
                   for day, version in table["days"].items() if wanted is None or day in wanted]
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        rows = self.spark.read.schema(stored).option("basePath", f"{self.path}/{name}").parquet(*folders)
        return rows.select(*schema.fieldNames())

    def write(self, name: str, rows: DataFrame, by_day: bool = False) -> None:
        """Replace the days present in ``rows``. Large days are split over
        several tasks. ``by_day`` says that the rows of each day are together
        already."""
        version = f"v{uuid.uuid4().hex}"
        placed = rows if by_day else rows.hint("rebalance", F.col("day"))
        placed.write.partitionBy("day").parquet(f"{self.path}/{name}/version={version}")
        table = self.tables.setdefault(name, {"days": {}})
        table["schema"] = rows.schema.jsonValue()
        written = self._names(f"{name}/version={version}")
        table["days"].update({n.removeprefix("day="): version for n in written if n.startswith("day=")})

    def publish(self) -> None:
        """Make everything written so far the state that others read."""
        name = f"{int(self.last.removesuffix('.json') or 0) + 1:012d}.json"
        draft = self._path(f"published/.{uuid.uuid4().hex}")
        stream = self.fs.create(draft, False)
        stream.write(bytearray(json.dumps(self.tables), "utf-8"))
        stream.close()
        if not self.fs.rename(draft, self._path(f"published/{name}")):
            raise RuntimeError(f"could not publish {name} below {self.path}")
        self.last = name
