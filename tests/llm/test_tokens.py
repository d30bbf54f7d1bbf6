"""Encoding against the sentencepiece and tokenizers libraries, and packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from comal.llm.batches import text_slices
from comal.llm.packing import CAPACITY, pack, pack_documents
from comal.llm.pieces import decode_pieces, encode_pieces

ODD = [None, "", " ", "  a", "a  ", " " * 100 + "the" + " " * 33, "hehehehe" * 50, "\n\n x \t\n", "▁▁ a ▁", "\x00",
       "ｆ①😀 日本語", "x" * 30_000, " " * 17 + "\n", "def f(x):\n        return x\n", "a<|endoftext|>b <s> <0x0A>"]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    parts = [*"the and  \n▁ioneringstabcdefghé,.!1½", "tion", " the", "'ll"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 120))) for _ in range(n)]


def test_pieces_equal_the_library_and_decode_back(documents):
    sp = sentencepiece.SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    texts = ODD + made_up_texts(1500)
    rows = decode_pieces(encode_pieces(documents(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = sp.encode(texts[r.doc_id] or "")
        assert list(r.ids) == ids
        assert r.decoded == sp.decode(ids)


def test_repeated_rows_and_no_rows(documents):
    assert encode_pieces(documents(["a b", "a b"], [7, 7])).count() == 2
    assert encode_pieces(documents(["a"]).limit(0)).count() == 0
    assert pack_documents(documents(["a"]).limit(0)).count() == 0


def test_packed_pieces_cover_each_document_without_gaps(documents):
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    texts = ODD + made_up_texts(800)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(texts).coalesce(1)).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == set(range(len(texts)))
    for doc, parts in docs.items():
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert sum(r.length for r in parts) == len(ids)
        assert all(r.length == CAPACITY for r in parts[1:])
        for r in parts:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= CAPACITY
    total = sum(r.length for parts in docs.values() for r in parts)
    assert len(sequences) <= 1.02 * total / CAPACITY + 1


def test_tasks_with_one_length_each_share_sequences(documents):
    long, short = (documents([" ".join(["the"] * (n - 1))] * 40).coalesce(1) for n in (600, 400))
    rows = pack_documents(long.unionAll(short)).collect()
    assert sorted(r.length for r in rows) == [400] * 40 + [600] * 40
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    assert len(filled) == 40
    assert all(sorted(parts) in ([(0, 600), (600, 400)], [(0, 400), (400, 600)]) for parts in filled.values())


def test_local_search_empties_sequences_that_best_fit_leaves():
    # Best fit, longest first, needs three: 6+4, 5+3, 2; two hold all.
    assert len(pack([6, 4, 5, 3, 2], 10)) == 2
    assert len(pack([4, 4, 3, 3, 3, 3], 10)) == 2
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 40) for _ in range(rng.randint(0, 60))]
        groups = pack(sizes, 40)
        assert sorted(i for g in groups for i in g) == list(range(len(sizes)))
        assert all(0 < sum(sizes[i] for i in g) <= 40 for g in groups)


def test_tasks_handle_a_megabyte_of_text_at_a_time():
    texts = ["a" * 100_000] * 50 + [None, "b" * 3_000_000, "c"]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    parts = [part.column(1).to_pylist() for part in text_slices(iter([batch]))]
    assert [t for part in parts for t in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= 1 << 20 for part in parts)
