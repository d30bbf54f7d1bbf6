"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The vocabulary comes from a SentencePiece model file (identity normaliser,
byte fallback). A text is cut where no piece can reach across; the distinct
words of a slice are encoded together as one flat array of symbols. In each
round every word finds its best-ranked pair, merges that pair at all places
at once, from the left, and leaves the array when no pair is left."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comal.llm.batches import list_array, ranges, text_slices, texts, tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NO_PAIR = np.int64(1) << 40
# Distinct words a task keeps encoded before it starts afresh.
CACHED_WORDS = 400_000


class PieceModel:
    """Merge tables of one model file, and the words encoded so far."""

    def __init__(self, path: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        self.size = size
        self.first_byte = sp.piece_to_id("<0x00>")
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) or "\n" in p for p in ids):
            raise ValueError("pieces that reach across words are not supported")
        scores = np.array([sp.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        # Characters without a piece keep a symbol of their own above the ids.
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + size
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol_of[ord(p)] = i
        pairs: dict[int, int] = {}
        # A piece is unsafe when merging it can open a pair that ranks no later.
        self.unsafe = np.zeros(size, bool)
        for p, i in ids.items():
            for cut in range(1, len(p)):
                left = ids.get(p[:cut], self.symbol_of[ord(p[0])] if cut == 1 else None)
                right = ids.get(p[cut:], self.symbol_of[ord(p[-1])] if cut == len(p) - 1 else None)
                if left is not None and right is not None:
                    pairs[(int(left) << 32) | int(right)] = i
                    for part in (left, right):
                        if part < size and self.rank[i] <= self.rank[part]:
                            self.unsafe[part] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        # A run of spaces longer than the longest space piece merges from the
        # left in whole pieces, so it can be cut there beforehand.
        runs = [len(p) for p in ids if p == SPACE * len(p)]
        self.cut = re.compile(f"\n|{SPACE}{{{max(runs)}}}(?={SPACE})|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.bytes_of = [b"" if sp.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes_of[sp.unk_id()] = " ⁇ ".encode()
        for b in range(256):
            self.bytes_of[self.first_byte + b] = bytes([b])
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece that each pair makes, and its rank (NO_PAIR: none)."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        made = self.made[at]
        return made, np.where(self.keys[at] == key, self.rank[made], NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and their number per word, for non-empty words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol_of[chars]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        made, rank = self.pair(symbols, np.append(symbols[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = NO_PAIR
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            keep = best != NO_PAIR
            if not keep.all():
                done.append((word[~keep], symbols[~keep]))
                symbols, word, made, rank, best = symbols[keep], word[keep], made[keep], rank[keep], best[keep]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            # Of touching pairs, every other one merges, starting at the left.
            new_run = np.append(True, np.diff(hit) != 1)
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            hit = self.until_better(symbols, word, made, rank, hit)
            symbols[hit] = made[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word, made, rank = symbols[keep], word[keep], made[keep], rank[keep]
            # Only pairs that touch a merged symbol are new.
            at = hit - np.arange(len(hit))
            at = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(at + 1, len(symbols) - 1)
            made[at], fresh = self.pair(symbols[at], symbols[after])
            rank[at] = np.where((word[at] == word[after]) & (after > at), fresh, NO_PAIR)
        word = np.concatenate([w for w, _ in done]) if done else word
        symbols = np.concatenate([s for _, s in done]) if done else symbols
        order = np.argsort(word, kind="stable")
        return self.with_bytes(word[order], symbols[order], len(words))

    def until_better(self, symbols, word, made, rank, hit):
        """Merges up to the first of each word that opens a pair ranking no
        later than itself: that pair has its turn before the merges after it."""
        risky = self.unsafe[made[hit]]
        if not risky.any():
            return hit
        at = hit[risky]
        piece, mine = made[at], rank[at]
        merged = np.full(len(symbols) + 3, -1, np.int64)
        merged[hit + 1] = made[hit]
        padded = np.append(symbols, [0, 0, 0])
        same = np.append(word, [-1, -1, -1])
        before = np.where(merged[at - 1] >= 0, merged[at - 1], padded[at - 1])
        opens = (self.pair(before, piece)[1] <= mine) & (same[at - 1] == word[at])
        opens |= (self.pair(piece, padded[at + 2])[1] <= mine) & (same[at + 2] == word[at])
        stop = np.zeros(len(hit), np.int64)
        stop[np.flatnonzero(risky)[opens]] = 1
        before_me = np.cumsum(stop) - stop
        w = word[hit]
        first = np.flatnonzero(np.append(True, w[1:] != w[:-1]))
        return hit[before_me == np.repeat(before_me[first], np.diff(np.append(first, len(w))))]

    def with_bytes(self, word, symbols, n):
        """Replace characters without a piece by the ids of their bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            coded = [chr(int(c)).encode("utf-8", "replace") for c in symbols[odd] - self.size]
            sizes = np.ones(len(symbols), np.int64)
            sizes[odd] = [len(c) for c in coded]
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[symbols >= self.size] = np.frombuffer(b"".join(coded), np.uint8) + np.int64(self.first_byte)
        return symbols.astype(np.int32), np.bincount(word, minlength=n)

    def encode(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all documents and the number of ids of each."""
        if len(self.index) > CACHED_WORDS:
            self.forget()
        split = [self.cut.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in documents]
        index = self.index
        new = list({w for words in split for w in words if w not in index})
        if new:
            flat, lengths = self.encode_words(new)
            starts = len(self.flat) + np.cumsum(lengths) - lengths
            index.update(zip(new, range(len(index), len(index) + len(new))))
            self.flat = np.concatenate([self.flat, flat])
            self.starts = np.concatenate([self.starts, starts])
            self.lengths = np.concatenate([self.lengths, lengths])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter((index[w] for words in split for w in words), np.int64, int(counts.sum()))
        sizes = self.lengths[at]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return self.flat[ranges(self.starts[at], sizes)], np.diff(ends)

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``: the first piece loses the blank that encoding put
        before the text; each byte that is no UTF-8 becomes U+FFFD."""
        table = self.bytes_of
        raw = b"".join([table[i] for i in ids])
        if ids and raw[:1] == b" " and not self.first_byte <= ids[0] < self.first_byte + 256:
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            out, at = [], 0
            while at < len(raw):
                try:
                    out.append(raw[at:].decode())
                    break
                except UnicodeDecodeError as bad:
                    out.append(raw[at:at + bad.start].decode() + "�")
                    at += bad.start + 1
            return "".join(out)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  model: str = MODEL_FILE, folder: str | None = None) -> DataFrame:
    """Ids of every whole text, without begin or end marks.

    Returns ``doc_id`` and ``ids array<int>``. Null and empty texts have no
    ids. Repeated rows are encoded each; no rows give no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(tokenizer_file(model, folder))
        for part in text_slices(batches):
            flat, lengths = own.encode(texts(part.column(1)))
            yield pa.record_batch([part.column(0), list_array(flat, lengths, pa.int32())], ["doc_id", "ids"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str = MODEL_FILE, folder: str | None = None) -> DataFrame:
    """Texts of encoded documents: adds ``decoded`` to ``doc_id, ids``.
    No ids, or null, give the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(tokenizer_file(model, folder))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                decoded = [own.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
