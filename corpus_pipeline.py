"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and decides on them:
text unlike the target text goes, boilerplate lines go, one document of each
group of near copies stays, personal data is masked, and what is left is
packed. Every stage is written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.llm import copies, lines, packing, personal, quality
from comal.session import bounded_broadcast, materialize
from comal.sources.tables import table_path


def counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_target_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    judged = quality.resample(docs, spark.read.parquet(table_path(root, "labels")))
    rejected = judged.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(bounded_broadcast(rejected), "doc_id", "left_anti").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that recur across their source."""
    return counted(lines.drop_site_boilerplate(docs).select(*docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return copies.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return counted(personal.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_target_text),
    ("boilerplate lines", drop_boilerplate),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
