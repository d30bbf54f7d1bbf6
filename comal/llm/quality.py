"""Selection of documents by importance resampling.

Two generative models over hashed n-grams are compared: one of target text
(documents labelled good) and one of all raw text. A document's importance
weight is the ratio of its likelihoods under both; documents are then sampled
without replacement by Gumbel top-k."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.llm.batches import text_slices, texts
from comal.llm.toxicity import labelled_sample, logistic
from comal.session import materialize

BUCKETS = 1 << 15
GRAM_BYTES = 4
# Labelled documents of each kind that train the target model and the
# calibration, at most.
SAMPLE_PER_CLASS = 5000
# Pseudo-count of every bucket.
SMOOTHING = 1.0


def grams(text: str) -> np.ndarray:
    """Bucket of every run of four bytes; digits count as one character."""
    raw = np.frombuffer(text.encode("utf-8", "replace").translate(DIGITS), np.uint8).astype(np.uint32)
    if len(raw) < GRAM_BYTES:
        return np.zeros(0, np.int64)
    key = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    return ((key * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


DIGITS = bytes.maketrans(b"123456789", b"0" * 9)


def gram_counts(rows: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all of ``text``. Tasks send one count
    per bucket, so what is gathered does not grow with the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches, 0):
            for t in texts(part.column(0)):
                total += np.bincount(grams(t), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = rows.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.full(BUCKETS, SMOOTHING)
    for r in counts.collect():
        total[r.bucket] += r.n
    return total


def log_ratios(docs: DataFrame, weights: np.ndarray, keep: tuple[str, ...]) -> DataFrame:
    """Mean log ratio of the n-grams of each text, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 0):
            found = [grams(t) for t in texts(part.column(0))]
            mean = [float(weights[g].mean()) if len(g) else 0.0 for g in found]
            size = [len(g) for g in found]
            yield pa.record_batch([*part.columns[1:], pa.array(mean, pa.float64()), pa.array(size, pa.int64())],
                                  [*keep, "mean_log_ratio", "n_grams"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("text", *keep).mapInArrow(run, f"{kinds}, mean_log_ratio double, n_grams long")


def uniform(*key: Column) -> Column:
    """A number in (0, 1) that depends on the key alone, so that a task run
    again draws the same one."""
    return (F.pmod(F.xxhash64(*key), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def kth_largest(values: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest of a long column, found by counting ever finer bins;
    no step gathers more than 4,096 counts."""
    if k <= 0:
        return None
    low = values.agg(F.min(column), F.max(column)).collect()[0]
    if low[0] is None:
        return None
    base, shift = low[0], max(0, (low[1] - low[0]).bit_length() - 12)
    rest = values
    while True:
        binned = rest.groupBy(F.shiftright(F.col(column) - F.lit(base), shift).alias("bin")).count()
        for r in sorted(binned.collect(), key=lambda r: -r.bin):
            if k <= r["count"]:
                break
            k -= r["count"]
        else:
            return low[0]
        base += r.bin << shift
        if not shift:
            return base
        rest = values.where(F.col(column).between(base, base + (1 << shift) - 1))
        shift = max(0, shift - 12)


def resample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
             temperature: float = 0.25) -> DataFrame:
    """Which documents to keep: ``doc_id, log_weight, sample_key, kept``.

    ``docs`` holds doc_id and text, ``labels`` doc_id and quality (1: target
    text, 0: not). Raw counts cover all texts. ``log_weight`` is the log odds
    that a text is target text, calibrated on the labelled sample from its
    mean log ratio. As many documents are kept as weigh above even odds; which
    ones, Gumbel noise of the given temperature decides on top of the weight.
    Texts of under four bytes tell nothing and are not kept, so null and empty
    texts go. Repeated rows fare alike. Without labels of both kinds nothing
    can be told apart, and every other document is kept."""
    sample = materialize(labelled_sample(docs, labels, "quality", per_class), "quality-sample")
    target, raw = gram_counts(sample.where("y = 1")), gram_counts(docs)
    weights = np.log(target / target.sum()) - np.log(raw / raw.sum())
    known = log_ratios(sample, weights, ("y",)).where("n_grams > 0").select("mean_log_ratio", "y").collect()
    y = np.array([r.y for r in known], float)
    if len(set(y)) == 2:
        x = np.array([r.mean_log_ratio for r in known])
        scale = float(x.std()) or 1.0
        intercept, slope = logistic((x[:, None] - x.mean()) / scale, y, ridge=1e-3)
        slope /= scale
        intercept -= slope * float(x.mean())
    else:
        intercept, slope = 1.0, 0.0
    noise = -F.log(-F.log(uniform(F.col("doc_id"), F.lit(17))))
    scored = log_ratios(docs.select("text", F.col("doc_id").cast("long").alias("doc_id")), weights, ("doc_id",))
    scored = scored.withColumn(
        "log_weight", F.when(F.col("n_grams") > 0, F.lit(float(intercept)) + F.lit(float(slope)) * F.col("mean_log_ratio")))
    scored = scored.withColumn("sample_key", ((F.col("log_weight") + temperature * noise) * 1e6).cast("long"))
    scored = materialize(scored.select("doc_id", "log_weight", "sample_key"), "quality-scores")
    size = scored.where("log_weight > 0").count()
    cut = kth_largest(scored.where("sample_key is not null").select("sample_key"), "sample_key", size)
    kept = F.lit(False) if cut is None else F.coalesce(F.col("sample_key") >= F.lit(cut), F.lit(False))
    return scored.withColumn("kept", kept)
