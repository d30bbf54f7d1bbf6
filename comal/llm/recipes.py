"""Exact copies by chunk recipes.

Every text is cut where its own content says so: a chunk ends at the first
sentence end or line break after CHUNK_LEAST characters. A chunk's identifier is
a pair of hashes, and a text's recipe is the ordered list of its identifiers.
Texts with equal recipes are equal once it is known that no two different
chunks share an identifier. Only chunks of texts whose recipe occurs again are
compared for that, each different chunk moving once however many texts hold it.
If two did share one, all identifiers would be made anew from another seed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.session import bounded_broadcast, materialize

CHUNK_LEAST, CHUNK_MOST = 200, 4000
CHUNK = rf"(?s).{{{CHUNK_LEAST},{CHUNK_MOST - 1}}}?[.!?\n]|.{{1,{CHUNK_MOST}}}"


def chunks(text: Column | str) -> Column:
    """Content-defined chunks of a text, in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, seed: int) -> Column:
    """128 bits of hash in two numbers."""
    return F.array(F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk))


def all_different(docs: DataFrame, copied: DataFrame, named: Callable[[Column], Column]) -> bool:
    """Whether no two different chunks share an identifier, among the rows of
    ``docs`` whose id is in ``copied``."""
    held = docs.join(bounded_broadcast(copied), docs["doc_id"].eqNullSafe(copied["copied_id"]), "left_semi")
    contents = held.select(F.explode(chunks("text")).alias("chunk")).distinct()
    return contents.groupBy(named(F.col("chunk")).alias("name")).count().where("count > 1").isEmpty()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """Group of equal texts of every row: ``doc_id``, ``keep_id`` (the largest
    id of the group), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared as they are; null counts as empty. One row of each group
    is kept, also where rows with the same id repeat a text; rows without an id
    are kept only if no row of their group has one. No rows give no rows.
    ``identify`` makes a chunk's identifier from a seed."""
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    seed = 0
    while True:
        recipe = F.flatten(F.transform(chunks("text"), lambda c: identify(c, seed)))
        rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", recipe.alias("recipe"),
                                       F.sha2("text", 256).alias("text_sha256")), "recipes")
        groups = rows.groupBy("recipe").agg(
            F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"),
            F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"))
        groups = materialize(groups.where("group_size > 1"), "copied-recipes")
        found = rows.join(bounded_broadcast(groups), "recipe", "left")
        copied = materialize(found.where("keep_row is not null").select(F.col("doc_id").alias("copied_id")).distinct(), "copied")
        if all_different(docs, copied, lambda c: identify(c, seed)):
            break
        seed += 1
    return found.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a kept row repeats. Ids must be
    unique; rows without an id stay."""
    gone = exact_copies(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(bounded_broadcast(materialize(gone, "copies")), id_col, "left_anti").select(*docs.columns)
