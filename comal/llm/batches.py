"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from comal.session import scratch_path

# Text handled at a time inside a task; one longer document is a slice alone.
# Words and n-grams of a text take some twenty times its bytes, and several
# tasks share a machine's memory.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``max_bytes`` of text in
    ``column`` (or one document), which bounds a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        width = np.int64 if pa.types.is_large_string(text.type) else np.int32
        ends = np.frombuffer(text.buffers()[1], width)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def texts(column: pa.Array) -> list[str]:
    """Values of a string column; null is the empty text."""
    return [t or "" for t in column.to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR),
    resolved where the task runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges start, start+1, ... of the given lengths."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column with the given flat values and row lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once
    the driver has collected its garbage."""
    spark.sparkContext._jvm.System.gc()


class Written:
    """A large table written below the shared folder, for as long as it is
    needed: ``rows`` reads it, ``remove`` deletes it. Nothing that is still to
    be computed may depend on it by then."""

    def __init__(self, rows: DataFrame, label: str):
        self.spark = rows.sparkSession
        self.path = scratch_path(self.spark, label)
        rows.write.parquet(self.path)
        self.rows = self.spark.read.parquet(self.path)

    def remove(self) -> None:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
