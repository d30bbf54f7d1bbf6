"""Packing of tokenised documents into training sequences of fixed length.

Each task tokenises its documents, places the pieces by best fit, and then
improves the result by local search: pieces are moved or exchanged between
underfull sequences, always raising the sum of squared fills, until sequences
run empty and no exchange helps. Sequences that stay underfull, as where a task
has documents of one length only, are spread over other tasks and packed again.
Only numbers are shuffled for that, never texts."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from comal.llm.batches import text_slices, texts, tokenizer_file
from comal.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
# Underfull sequences that a task packs again.
AGAIN = 10_000
# Distinct words a worker keeps encoded before it starts afresh: about 60 MB,
# which it holds on to between tasks.
CACHED_WORDS = 100_000
# A blank before another white-space character: words can't be cut at blanks.
JOINED_BLANKS = re.compile(r" \s")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Byte-level BPE ids of whole texts, packed as little-endian 32-bit.

    The split pattern never joins a blank with the characters before it, so
    words cut at blanks are encoded once each and looked up afterwards."""

    def __init__(self, path: str):
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        self.added = [t["content"] for t in vocabulary["added_tokens"]]
        # Byte-level vocabularies print bytes without a visible character of
        # their own as the characters from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items()
                 if token not in self.added}
        self.words = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens_word = np.zeros(len(ranks) + len(self.added) + 1, bool)
        self.opens_word[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Encode new words in one call. Each follows a blank, so its ids
        start where a token starts with a blank."""
        order = list(words)
        ids = self.words.encode_to_numpy(" " + " ".join(order), disallowed_special=()).astype("<u4")
        cuts = (4 * np.append(np.flatnonzero(self.opens_word[ids]), len(ids))).tolist()
        packed = ids.tobytes()
        self.known.update(zip(order, (packed[i:j] for i, j in zip(cuts, cuts[1:]))))

    def encode(self, documents: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        whole = lambda t: self.words.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
        out: list = []
        for t in documents:
            if any(a in t for a in self.added):
                out.append(np.array(self.whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes())
            elif JOINED_BLANKS.search(t) or t[-1:] == " ":
                out.append(whole(t))
            else:
                out.append(t.split(" "))
        known = self.known
        new = set(chain.from_iterable(words[1:] for words in out if type(words) is list)).difference(known)
        if new:
            self.learn(new)
        return [words if type(words) is bytes else whole(words[0]) + b"".join(map(known.__getitem__, words[1:]))
                for words in out]


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


class Bins:
    """Sequences being filled, found by free room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0

    def set_free(self, b: int, free: int) -> None:
        old = self.free[b]
        self.by_free[old].discard(b)
        if not self.by_free[old]:
            self.rooms &= ~(1 << old)
        self.free[b] = free
        self.by_free[free].add(b)
        self.rooms |= 1 << free

    def add(self, free: int) -> int:
        b = len(self.items)
        self.items.append([])
        self.free.append(free)
        self.by_free[free].add(b)
        self.rooms |= 1 << free
        return b

    def tightest(self, size: int) -> int | None:
        """A sequence with the least free room that still takes ``size``."""
        fits = self.rooms >> size
        return next(iter(self.by_free[size + (fits & -fits).bit_length() - 1])) if fits else None


class Rooms:
    """Underfull sequences, found by their free room and the lengths they hold."""

    def __init__(self, bins: Bins, lengths: list[int]):
        self.items, self.free, self.lengths, self.capacity = bins.items, bins.free, lengths, bins.capacity
        # Sequences by free room and one length they hold (0: none), and for each
        # sum of the two, the free rooms that occur, as bits.
        self.where: dict[tuple[int, int], set[int]] = {}
        self.sums = [0] * (bins.capacity + 1)
        self.rooms = 0
        self.underfull = [b for b, free in enumerate(self.free) if free and self.items[b]]
        self.spare = sum(self.free[b] for b in self.underfull)
        for b in self.underfull:
            self.put(b)

    def put(self, b: int) -> None:
        free = self.free[b]
        if free and self.items[b]:
            for length in {0, *(self.lengths[i] for i in self.items[b])}:
                self.where.setdefault((free, length), set()).add(b)
                self.sums[free + length] |= (1 << free) if length else 0
            self.rooms |= 1 << free

    def take(self, b: int) -> None:
        free = self.free[b]
        for length in {0, *(self.lengths[i] for i in self.items[b])}:
            held = self.where.get((free, length), set())
            held.discard(b)
            if not held:
                self.where.pop((free, length), None)
                if length:
                    self.sums[free + length] &= ~(1 << free)
                else:
                    self.rooms &= ~(1 << free)

    def partner(self, room: int, offers: dict[int, tuple[int, ...]]) -> tuple | None:
        """Sequence with at most ``room`` free that an offer fills best, and the
        length it gives back: whole moves first, then exchanges."""
        best = None
        for size, give in offers.items():
            fits = (self.rooms & ((2 << room) - 1)) >> size
            if fits and len(give) == 1:
                left = (fits & -fits).bit_length() - 1
                if best is None or (left, -size) < best[0]:
                    best = (left, -size), size + left, 0, give
        if best:
            return best[1:]
        for size, give in offers.items():
            for left in range(min(room, self.capacity - size + 1, best[0][0] + 1 if best else room)):
                # More than ``left`` free: what comes back is shorter than what goes.
                free = (self.sums[size + left] & ((2 << room) - 1)) >> (left + 1)
                if free:
                    free = (free & -free).bit_length() + left
                    if best is None or (left, free - left) < best[0]:
                        best = (left, free - left), free, size + left - free, give
                    break
        return best and best[1:]

    def exchange(self, source: int) -> bool:
        """Make the exchange that fills another sequence best; False: none helps."""
        own: dict[int, list[int]] = {}
        for i in self.items[source]:
            own.setdefault(self.lengths[i], []).append(i)
        offers = {x + y: (own[x][0], own[y][x == y]) for x in own for y in own if x < y or x == y and len(own[x]) > 1}
        offers |= {x: (i[0],) for x, i in own.items()}
        self.take(source)
        found = self.partner(self.free[source], {x: i for x, i in offers.items() if x <= self.capacity})
        if found is None:
            self.put(source)
            return False
        free, length, give = found
        b = next(iter(self.where[free, length]))
        self.take(b)
        back = [next(j for j in self.items[b] if self.lengths[j] == length)] if length else []
        for to, off, moved in ((b, source, give), (source, b, back)):
            for i in moved:
                self.items[off].remove(i)
                self.items[to].append(i)
        gain = sum(self.lengths[i] for i in give) - length
        self.free[b] -= gain
        self.free[source] += gain
        if not self.items[source]:
            self.spare -= self.capacity
        self.put(b)
        self.put(source)
        return True


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Group item numbers into sequences of at most ``capacity``.

    Best fit, longest first, then local search from the emptiest sequence on:
    its items move to fuller underfull sequences, or one or two of them are
    exchanged for a shorter one there. The fuller sequence always gets
    fuller, so the sum of squared fills rises and the search ends."""
    bins = Bins(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        b = bins.tightest(lengths[i])
        if b is None:
            b = bins.add(capacity)
        bins.items[b].append(i)
        bins.set_free(b, bins.free[b] - lengths[i])
    rooms = Rooms(bins, lengths)
    improved = True
    while improved:
        improved = False
        for source in sorted(rooms.underfull, key=lambda b: (-bins.free[b], b)):
            # With less than one sequence of free room, none can run empty.
            while rooms.spare >= capacity and bins.items[source] and rooms.exchange(source):
                improved = True
    return [items for items in bins.items if items]


def record(columns: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.record_batch([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def pack_again(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of underfull sequences anew, if that takes fewer."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    if not rows:
        return
    rows.sort(key=lambda r: r[5:7])
    sequence, offset = [r[5] for r in rows], [r[6] for r in rows]
    groups = pack([r[3] for r in rows], capacity)
    if len(groups) < len(set(sequence)):
        # The first packing numbers its sequences without this bit.
        base = TaskContext.get().partitionId() << 33 | 1 << 32
        for s, items in enumerate(groups):
            at = 0
            for i in items:
                sequence[i], offset[i] = base + s, at
                at += rows[i][3]
    yield record([*list(zip(*rows))[:5], sequence, offset], PACKED)


PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
FLAGGED = PACKED + ", underfull boolean"


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   tokenizer: str = TOKENIZER_FILE, folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its ids and ``end_id``; null and empty texts are that id
    alone. Longer ones are cut into pieces of ``capacity``, the first taking
    the remainder. Returns one row per piece: ``doc_id, piece, start, length,
    ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are placed each; no rows give
    no rows. A task keeps a few numbers per piece, never the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_tokenizer(tokenizer_file(tokenizer, folder))
        end = np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []
        for part in text_slices(batches):
            for doc, ids in zip(part.column(0).to_pylist(), own.encode(texts(part.column(1)))):
                ids += end
                size = len(ids) // 4
                start, to = 0, (size - 1) % capacity + 1
                piece = 0
                while start < size:
                    rows.append((doc, piece, start, to - start, zlib.crc32(ids[4 * start:4 * to])))
                    start, to, piece = to, to + capacity, piece + 1
        if not rows:
            return
        sequence, offset, underfull = [0] * len(rows), [0] * len(rows), [False] * len(rows)
        base = TaskContext.get().partitionId() << 33
        for s, items in enumerate(pack([r[3] for r in rows], capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = base + s, at
                at += rows[i][3]
            for i in items:
                underfull[i] = at < capacity
        yield record([*zip(*rows), sequence, offset, underfull], FLAGGED)

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    packed = materialize(rows.mapInArrow(run, FLAGGED), "packed")
    full, rest = (packed.where(c).drop("underfull") for c in ("not underfull", "underfull"))
    tasks = -(-rest.select("sequence_id").distinct().count() // AGAIN)
    if not tasks:
        return full
    return full.unionAll(rest.repartition(tasks, "sequence_id").mapInArrow(lambda b: pack_again(b, capacity), PACKED))
