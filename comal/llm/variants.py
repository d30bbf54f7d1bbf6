"""Spelling variants: words of a corpus that differ by one letter, grouped under
the spelling that is by far the most frequent.

The vocabulary is an acceptor: a machine whose paths spell the words. Composed
with a transducer that makes exactly one edit, and with the acceptor again, it
accepts exactly the pairs of words that are one edit apart. An edit leaves the
first or the last half of a word as it is, so the composition falls into parts
that share nothing: one for each first half, and one for each last half on words
read backwards. A part starts in the state that its half leads to. Tasks build
minimised acceptors for some parts each and list the pairs that those accept."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comal.llm.batches import text_slices, texts
from comal.session import bounded_broadcast, materialize

LETTERS = "A-Za-zÀ-ÿ"
# Different words counted in a task before it passes them on, and words per acceptor.
COUNTED_WORDS, ACCEPTOR_WORDS = 200_000, 60_000


def word_counts(docs: DataFrame, least_length: int) -> DataFrame:
    """Occurrences of the words in ``text``: ``word, n``. Words are maximal
    runs of letters, ASCII capitals lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(f"[{LETTERS}]{{{least_length},}}").findall, Counter()

        def batch() -> pa.RecordBatch:
            words = pa.array([w.encode().lower() for w in counts]).cast(pa.string())
            return pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for part in text_slices(batches, column=0):
            for text in texts(part.column(0)):
                counts.update(find(text))
            if len(counts) > COUNTED_WORDS:
                yield batch()
                counts.clear()
        if counts:
            yield batch()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimised acceptor: states that accept the same endings are one state.
    A state is a tuple: whether a word may end there, then (letter, next state)."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.edits: dict[int, list[tuple[str, str]]] = {}

    def state(self, node: list) -> int:
        key = tuple(node)
        number = self.numbers.setdefault(key, len(self.arcs))
        if number == len(self.arcs):
            self.final.append(key[0])
            self.arcs.append(dict(key[1:]))
        return number

    def add(self, words: list[str]) -> int:
        """State from which exactly ``words`` (sorted, distinct) are accepted."""
        path, last = [[False]], ""

        def close(length: int) -> None:
            while len(path) > length + 1:
                number = self.state(path.pop())
                path[-1].append((last[len(path) - 1], number))

        for word in words:
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            close(same)
            path.extend([False] for _ in range(len(word) - same))
            path[-1][0], last = True, word
        close(0)
        return self.state(path[0])

    def common(self, one: int, two: int) -> list[str]:
        """Endings that both states accept."""
        found, todo = [], [(one, two, "")]
        while todo:
            one, two, ending = todo.pop()
            if self.final[one] and self.final[two]:
                found.append(ending)
            others = self.arcs[two]
            for letter, after in self.arcs[one].items():
                if letter in others:
                    todo.append((after, others[letter], ending + letter))
        return found

    def edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings of a state that differ by an edit of their first letter."""
        if state not in self.edits:
            pairs, arcs = [], list(self.arcs[state].items())
            for i, (letter, after) in enumerate(arcs):
                # Of equal letters in a row, the last one counts as deleted.
                pairs += [(letter + e, e) for e in self.common(after, state) if not e.startswith(letter)]
                for other, then in arcs[i + 1:]:
                    pairs += [(letter + e, other + e) for e in self.common(after, then)]
            self.edits[state] = pairs
        return self.edits[state]

    def pairs(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that are one edit apart, each pair once."""
        todo = [(start, "")]
        while todo:
            state, read = todo.pop()
            for a, b in self.edited(state):
                yield read + a, read + b
            todo += [(after, read + letter) for letter, after in self.arcs[state].items()]


def halves(word: str, least_length: int) -> Iterator[tuple[bool, str, str]]:
    """Parts of the composition that a word belongs to, as (backwards, half,
    rest): for partners of its own length and one letter shorter or longer."""
    shorter = {max(len(word) - 1, least_length), len(word)}
    for half in {n // 2 for n in shorter}:
        yield False, word[:half], word[half:]
    back = word[::-1]
    for half in {n - n // 2 for n in shorter}:
        yield True, back[:half], back[half:]


def near_words(parts: pa.Table) -> pa.Table:
    """Pairs one edit apart within the given parts, in both directions."""
    acceptor, found = Acceptor(), []
    columns = [parts[c].to_pylist() for c in ("backwards", "half", "rest", "n")]
    held: dict[tuple[bool, str], dict[str, int]] = {}
    for backwards, half, rest, n in zip(*columns):
        held.setdefault((backwards, half), {})[rest] = n
    for (backwards, half), rests in held.items():
        if len(rests) < 2:
            continue
        for a, b in acceptor.pairs(acceptor.add(sorted(rests))):
            least = len(half) + min(len(a), len(b))
            one, two = half + a, half + b
            if backwards:
                one, two = one[::-1], two[::-1]
                # Where the first halves are equal too, these find the pair.
                if len(half) != least - least // 2 or one[:least // 2] == two[:least // 2]:
                    continue
            elif len(half) != least // 2:
                continue
            found += [(one, two, rests[b]), (two, one, rests[a])]
    word, near, n = zip(*found) if found else ((), (), ())
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(n, pa.int64())})


def pairs_one_edit_apart(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one inserted, deleted or
    replaced letter, in both directions: ``word, near, near_n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*part, n) for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for part in halves(word, least_length)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["backwards", "half", "rest", "n"])

    groups = max(1, math.ceil(3 * words.count() / ACCEPTOR_WORDS))
    parts = words.select("word", "n").mapInArrow(run, "backwards boolean, half string, rest string, n long")
    dealt = parts.withColumn("part", F.pmod(F.xxhash64("backwards", "half"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(near_words, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the chain of each word's ``form`` ends: ``word, root``. Every
    round doubles the steps taken; counts grow along a chain, so it has an end."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = roots.join(bounded_broadcast(on), "root", "left")
        if jumped.where("next is not null").isEmpty():
            return roots
        roots = materialize(jumped.select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5,
                      text_col: str = "text") -> DataFrame:
    """Every frequent word with the spelling it is a variant of: ``word, form,
    root, n, n_near, form_n``.

    Words are maximal runs of letters (ASCII capitals lower-cased) of at least
    ``least_length`` letters and ``least_count`` occurrences, n. ``form`` is the
    most frequent word one edit away (ties: the first in code-point order) if it
    is at least ``times`` as frequent, else null; ``root`` follows forms to the
    last, and is the word itself without one. Null texts hold no words; repeated
    rows count each. No words give no rows."""
    counts = word_counts(docs.select(docs[text_col].alias("text")), least_length)
    words = materialize(counts.where(F.col("n") >= least_count), "words")
    near = pairs_one_edit_apart(words, least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    near = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("first.near").alias("near"), (-F.col("first.less")).alias("near_n"))
    enough = F.col("near_n") >= times * F.col("n")
    judged = materialize(near.select("word", "n", "n_near", F.when(enough, F.col("near")).alias("form"),
                                     F.when(enough, F.col("near_n")).alias("form_n")), "near-words")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(bounded_broadcast(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
