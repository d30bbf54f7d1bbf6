"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on what is
particular to toxic text. Each window of a document (a word, so that every
distinct one is compressed once) is compressed against the ordinary
dictionary alone and against both; toxic wording shows as windows that the
second one compresses better. The gain from which a window counts, and what
the windows of a document add up to, are calibrated on labelled documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comal.llm.batches import text_slices, texts

# Labelled documents of each kind used for training, at most.
SAMPLE_PER_CLASS = 3000
ORDINARY_BYTES = 64 << 10
TOXIC_BYTES = 8 << 10
# Distinct words whose gains a task keeps before it starts afresh.
CACHED_WORDS = 1_000_000
# A word is particular to toxic text when it follows at least this share of
# as many different words as there are toxic documents, and is this many times
# more frequent there than in ordinary text. Counting the words before it
# keeps copies of one document from making their wording count as toxic.
WORD_SHARE = 0.01
LEAST_WORDS_BEFORE = 5
WORD_RATIO = 20
PREDICT_FROM = 0.7
SEPARATORS = re.compile(rb"[^a-z\x80-\xff]+")


def words(text: str) -> list[bytes]:
    return [w for w in SEPARATORS.split(text.lower().encode("utf-8", "replace")) if w]


def widened(text: bytes) -> bytes:
    """Two bytes per character, the second drawn from it and the one before.
    Literals then cost twice as much while a match costs the same, so that
    even a short match changes the compressed length."""
    now = np.frombuffer(text, np.uint8).astype(np.uint32)
    before = np.append(np.uint32(32), now[:-1])
    out = np.empty(2 * len(now), np.uint8)
    out[::2] = now
    out[1::2] = now * 167 + before * 59 + (now * before >> 3)
    return out.tobytes()


class Gains:
    """Percent of a window's compressed length that the toxic dictionary
    saves. It is high where a match covers the whole window."""

    def __init__(self, ordinary: bytes, toxic: bytes, quiet: frozenset = frozenset()):
        import zstandard as zs

        plain = zs.ZstdCompressionParameters.from_level(
            3, min_match=5, write_content_size=0, write_checksum=0, write_dict_id=0,
            format=zs.FORMAT_ZSTD1_MAGICLESS)

        def compressor(content: bytes):
            if len(content) < 8:
                return zs.ZstdCompressor(compression_params=plain)
            known = zs.ZstdCompressionDict(content, dict_type=zs.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=plain)
            return zs.ZstdCompressor(dict_data=known, compression_params=plain)

        # zstandard indexes every third byte of a dictionary; three copies at
        # different offsets make every word in it findable. They come last, as
        # later text displaces earlier text in the index.
        copies = toxic + b"\0" + toxic + b"\0" + toxic if toxic else b""
        # A blank of the same size keeps the ordinary text equally far away.
        self.compressors = compressor(ordinary + bytes(len(copies))), compressor(ordinary + copies)
        # Words of ordinary text that gain by chance count as gaining nothing.
        self.quiet = quiet
        self.known: dict[bytes, int] = dict.fromkeys(quiet, 0)

    def of(self, documents: list[list[bytes]]) -> list[np.ndarray]:
        """Gain of every word of each document."""
        if len(self.known) > CACHED_WORDS:
            self.known = dict.fromkeys(self.quiet, 0)
        new = list(set(chain.from_iterable(documents)).difference(self.known))
        if new:
            wide, cuts = widened(b" ".join([b"", *new, b""])), [0]
            for w in new:
                cuts.append(cuts[-1] + 2 * len(w) + 2)
            # From a word's first letter to the blank behind it.
            windows = [wide[i + 2:j + 2] for i, j in zip(cuts, cuts[1:])]
            a, b = (c.multi_compress_to_buffer(windows, threads=1) for c in self.compressors)
            self.known.update((w, 100 * (len(a[i]) - len(b[i])) // len(a[i])) for i, w in enumerate(new))
        known = self.known
        return [np.fromiter(map(known.__getitem__, found), np.int64, len(found)) for found in documents]


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    quiet: frozenset
    from_gain: int
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, documents: list[str], gains: Gains) -> np.ndarray:
        x = (features(gains.of([words(t) for t in documents]), self.from_gain) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


NO_MODEL = ToxicityModel(b"", b"", frozenset(), 1, np.zeros(3), np.ones(3), np.zeros(4))


def features(gains: list[np.ndarray], from_gain: int) -> np.ndarray:
    """Of the words that gain enough: their number and their share, on log
    scales; and the largest gain."""
    out = np.zeros((len(gains), 3))
    for row, gain in enumerate(gains):
        if len(gain):
            n = int((gain >= from_gain).sum())
            out[row] = np.log1p(n), np.log(n / len(gain) + 1e-3), gain.max() / 10
        else:
            out[row] = 0, np.log(1e-3), 0
    return out


def trained_dictionary(samples: list[bytes], size: int) -> bytes:
    """Dictionary content that zstandard picks from ``samples``; too little
    text to pick from is taken whole."""
    import zstandard as zs

    samples = [widened(s) for s in samples]
    try:
        content = zs.train_dictionary(size, samples).as_bytes()
    except zs.ZstdError:
        content = b"".join(samples)[-size:]
    return content[len(content) % 3:]


def fit(documents: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Train both dictionaries and calibrate the thresholds."""
    bad = sorted({t for t, y in zip(documents, toxic) if y})
    good = [t for t, y in zip(documents, toxic) if not y]
    before = defaultdict(set)
    for t in bad:
        found = words(t)
        for previous, word in zip([b"", *found], found):
            before[word].add(previous)
    frequent = {w for w, p in before.items() if len(p) >= max(LEAST_WORDS_BEFORE, WORD_SHARE * len(bad))}
    ordinary: Counter = Counter()
    for t in good:
        ordinary.update(frequent.intersection(words(t)))
    particular = {w for w in frequent
                  if len(before[w]) * (len(good) + 1) > WORD_RATIO * (ordinary[w] + 0.5) * (len(bad) + 1)}
    known = [trained_dictionary([b" " + b" ".join(words(t)) + b" " for t in good], ORDINARY_BYTES),
             trained_dictionary([b" " + b" ".join(w for w in words(t) if w in particular) + b" " for t in bad],
                                TOXIC_BYTES)]
    # What zstandard picks favours long common runs; listing the words once
    # more, the most frequent last, leaves none out.
    listed = b" ".join(sorted(particular, key=lambda w: (len(before[w]), w)))[-TOXIC_BYTES // 2:]
    listed = widened(b" " + listed + b" ")
    known[1] += listed + b"\0" * (-len(listed) % 3)
    # One half of the ordinary text shows which of its words gain by chance;
    # the other half and the toxic text calibrate.
    gains = Gains(*known)
    half = [set(words(t)) for t in good[::2]]
    quiet = frozenset(w for found, gain in zip(half, gains.of([list(h) for h in half]))
                      for w, g in zip(list(found), gain) if g > 0 and w not in particular)
    rest = good[1::2] + bad
    toxic = np.arange(len(rest)) >= len(good[1::2])
    gains = Gains(*known, quiet).of([words(t) for t in rest])
    # The gain from which windows tell both kinds apart best.
    best = None
    for from_gain in range(10, 61, 5):
        x = features(gains, from_gain)
        center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - center) / scale
        weights = logistic(x, toxic.astype(float))
        margin = (x @ weights[1:] + weights[0]) * np.where(toxic, -1, 1)
        loss = float(np.logaddexp(0, margin).sum())
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(*known, quiet, from_gain, center, scale, weights)
    return best[1]


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression, by Newton's
    method. Labels of one kind alone give that kind's rate everywhere."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each label (0 and 1),
    chosen by a hash of their ids: ``text, y``."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    picked = [known.where(F.col(label) == y).select("doc_id", F.lit(y).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    # At most 2 * per_class ids: a fixed bound, so the texts are not shuffled.
    chosen = F.broadcast(picked[0].unionAll(picked[1]))
    return docs.select(F.col("doc_id"), F.col("text")).join(chosen, "doc_id").select("text", "y")


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) that ``labels``
    (doc_id, toxic) marks. Without labels every document scores 0.5."""
    sample = labelled_sample(docs, labels, "toxic", per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle

        rows = [(t, y) for b in batches for t, y in zip(texts(b.column(0)), b.column(1).to_pylist())]
        if rows:
            rows.sort()
            model = fit([t for t, _ in rows], np.array([y for _, y in rows]))
            yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    import pickle

    # One task fits the model; its input is the bounded sample.
    fitted = sample.repartition(1).mapInArrow(run, "model binary").collect()
    if not fitted:
        return NO_MODEL
    return pickle.loads(fitted[0].model)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` from 0 to 1 and
    ``predicted`` (1 from 0.7 on). Null and empty texts score as texts without
    any gain. Repeated rows are scored each; no rows give no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(model.ordinary, model.toxic, model.quiet)
        for part in text_slices(batches):
            score = model.scores(texts(part.column(1)), gains)
            yield pa.record_batch([part.column(0), pa.array(score), pa.array(score >= PREDICT_FROM).cast(pa.int32())],
                                  ["doc_id", "score", "predicted"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")
