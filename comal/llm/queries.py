"""The operators applied to whole tables below ``root``.

Each query takes (spark, root) and returns one row per document, piece or
match, with digests in place of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.llm import copies, lines, packing, personal, pieces, quality, recipes, secrets, spans, toxicity, vectors
from comal.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    encoded = pieces.decode_pieces(pieces.encode_pieces(table(spark, root, "documents")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A third of the documents, chosen by a checksum of their ids, is held out
    of training so that accuracy can be measured on it."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across its source:
    ``doc_id, n_lines, n_dropped, text``."""
    return lines.drop_site_boilerplate(table(spark, root, "documents")).select(
        "doc_id", F.col("_lines").alias("n_lines"), F.col("_dropped").alias("n_dropped"), "text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether it is kept."""
    return quality.resample(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by inner product."""
    return vectors.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest whole-number products of every fiftieth embedding."""
    return vectors.exact_top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each known form, a digest of
    their places, and the places of all, random tokens included."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    return found.select(
        "doc_id", *[spans.count(F.col("known"), kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(spans.listed(F.col("known"), by_kind=False), 256).alias("base_sha256"),
        spans.listed(F.concat("known", "random"), by_kind=False).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how many of each known form, a digest
    of their places, and the places of all, discovered identifiers included."""
    found = personal.find_personal_data(table(spark, root, "documents"))
    return found.select(
        "doc_id", *[spans.count(F.col("known"), kind).alias(f"n_{kind}") for kind in personal.KINDS[:4]],
        F.sha2(spans.listed(F.col("known"), by_kind=True), 256).alias("base_sha256"),
        spans.listed(F.concat("known", "discovered"), by_kind=True).alias("spans"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return copies.near_copies(table(spark, root, "documents"))


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts that every document belongs to, and the one kept."""
    return recipes.exact_copies(table(spark, root, "documents"))
