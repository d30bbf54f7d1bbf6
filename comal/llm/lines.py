"""Removal of boilerplate lines by their frequency within a site.

Near-equal pages of a site count as one page. Otherwise the edited copies of a
text would make its own lines boilerplate, and none would stay whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comal.llm.batches import list_array, text_slices, texts
from comal.llm.copies import components, shingles
from comal.session import bounded_broadcast, materialize

# A line on at least this share of a site's pages is boilerplate.
MAX_RATIO = 0.01
# A share means little on few pages, so the line must also stand on MIN_PAGES
# of them, or on half of the site (HIGH_RATIO, LEAST_PAGES or more) if that is
# less. See least_pages.
MIN_PAGES = 5
HIGH_RATIO = 0.5
LEAST_PAGES = 2
# Sites with boilerplate that are looked up by broadcast; more are joined.
BROADCAST_SITES = 20_000
# A page's sketch is its least word shingle under each of SKETCH orders. Pages
# are compared where one of BANDS runs of BAND of them is equal, and are near
# equal from this share of equal ones on; at a similarity of 0.75 nearly all are.
SKETCH, BANDS, BAND = 128, 16, 4
NEAR_EQUAL = 0.65
MULTIPLIERS = np.random.default_rng(1).integers(1 << 32, size=SKETCH, dtype=np.uint32) | np.uint32(1)


def line_keys(text: Column) -> Column:
    """A hash per line, blanks at its ends left out; null for lines without a
    letter or digit, such as closing brackets, which belong to what is around
    them."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(r"[\p{L}\p{N}]"), F.xxhash64(F.trim(line))))


def least_pages(total: Column, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> Column:
    """Pages that a line must stand on to be boilerplate, for a site of
    ``total`` pages. The number never falls as a site grows."""
    few = F.least(F.lit(min_pages), F.greatest(F.lit(LEAST_PAGES), HIGH_RATIO * total))
    return F.greatest(few, max_ratio * total)


def least_shingles(text: str) -> np.ndarray:
    """The least shingle of a text under each order; none for a blank text."""
    tokens = (shingles(text).view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    parts = [(tokens[i:i + 4096, None] * MULTIPLIERS).min(axis=0) for i in range(0, len(tokens), 4096)]
    return np.min(parts, axis=0) if parts else np.zeros(0, np.uint32)


def sketched(pages: DataFrame) -> DataFrame:
    """``page, text`` as ``page``, its ``sketch`` (a byte per order) and the
    ``bands`` it is found by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            least = [least_shingles(t) for t in texts(part.column(1))]
            sizes = np.array([len(m) for m in least])
            flat = np.concatenate(least)
            runs = flat.reshape(-1, SKETCH)[:, :BANDS * BAND].reshape(-1, BANDS, BAND).astype(np.uint64)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), runs.shape[:2])
            for i in range(BAND):
                bands = (bands ^ runs[:, :, i]) * np.uint64(0x9FB21C651E98DF25)
                bands = bands ^ (bands >> np.uint64(29))
            sketches = list_array(flat.astype(np.uint8).view(np.int8), sizes, pa.int8())
            found_by = list_array(bands.reshape(-1).view(np.int64), sizes // SKETCH * BANDS, pa.int64())
            yield pa.record_batch([part.column(0), sketches, found_by], ["page", "sketch", "bands"])

    return pages.mapInArrow(run, "page long, sketch array<tinyint>, bands array<long>")


def near_equal_pages(pages: DataFrame) -> DataFrame:
    """Groups of near-equal pages within a site: ``page`` and ``root``, for
    pages in a group of two or more. ``pages`` has ``page, site_key, sketch,
    bands``. Each page is compared with one page per band, so a large group
    takes no more comparisons per page than a small one."""
    held = pages.select("page", F.explode("bands").alias("band"), "site_key").select(
        "page", F.xxhash64("site_key", "band").alias("band"))
    first = held.groupBy("band").agg(F.min("page").alias("b"), F.max("page").alias("last")).where("b != last")
    first = materialize(first.select("band", "b"), "page-bands")
    pairs = held.join(bounded_broadcast(first), "band").where("page != b").select(F.col("page").alias("a"), "b").distinct()
    pairs = materialize(pairs, "page-pairs")
    left, right = (pages.select(F.col("page").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    equal = F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda e: e))
    links = pairs.join(right, "b").join(left, "a").where(equal >= NEAR_EQUAL * SKETCH).select("a", "b")
    return components(links).select(F.col("id").alias("page"), "root")


def site_boilerplate(docs: DataFrame, site_col: str, text_col: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Boilerplate of each site: ``site`` and the hashes of its ``lines``.

    Equal and near-equal pages of a site count as one, which has the lines of
    all of them. At most (mean lines per page) / max_ratio lines of a site can
    be boilerplate, so the lists are bounded. A null site is a site like
    others."""
    filled = docs.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.xxhash64(F.col(site_col).isNull(), site_col, text_col, F.length(text_col)).alias("page"),
        F.col(text_col).alias("text"))
    pages = filled.groupBy("site", "page").agg(F.first(F.array_distinct(F.array_compact(line_keys(F.col("text"))))).alias("lines"))
    pages = materialize(pages, "site-pages")
    sketches = materialize(sketched(filled.select("page", "text")).dropDuplicates(["page"]), "page-sketches")
    keys = pages.select("page", F.xxhash64(F.col("site").isNull(), "site").alias("site_key"))
    roots = materialize(near_equal_pages(sketches.join(keys, "page")), "page-groups")
    grouped = pages.join(bounded_broadcast(roots), "page", "left")
    alone, alike = grouped.where("root is null"), grouped.where("root is not null")
    totals = alone.select("site").unionAll(alike.select("site", "root").distinct().select("site")).groupBy("site").agg(
        F.count(F.lit(1)).alias("total"))
    counted = alone.select("site", F.explode("lines").alias("line")).unionAll(
        alike.select("site", "root", F.explode("lines").alias("line")).distinct().select("site", "line"))
    counts = counted.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min(min_pages, LEAST_PAGES))
    return (
        counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where(F.col("n") >= least_pages(F.col("total"), max_ratio, min_pages))
        .groupBy(F.col("c.site").alias("site")).agg(F.collect_list("line").alias("lines"))
    )


def drop_site_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                          max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``.

    All columns and rows stay; ``_lines`` and ``_dropped`` count the lines of
    the text and those taken out, and replace columns of these names. Null
    stays null, an empty text has one (blank) line, and lines without a letter
    or digit are never boilerplate."""
    found = materialize(site_boilerplate(docs, site_col, text_col, max_ratio, min_pages), "site-boilerplate")
    found = found.select(F.col("site").alias("found_site"), F.col("lines").alias("boilerplate"))
    keyed = docs.select(F.struct("*").alias("row"), docs[site_col].alias("site"), docs[text_col].alias("text"))
    lines = F.split("text", "\n")
    kept = F.filter(
        F.arrays_zip(lines.alias("line"), line_keys(F.col("text")).alias("key")),
        lambda x: F.coalesce(~F.array_contains(F.col("boilerplate"), x["key"]), F.lit(True)),
    )
    judged = (
        keyed.join(bounded_broadcast(found, BROADCAST_SITES), F.col("site").eqNullSafe(F.col("found_site")), "left")
        .withColumn("lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("kept", F.when(F.col("boilerplate").isNull(), lines).otherwise(F.transform(kept, lambda x: x["line"])))
        .withColumn("dropped", F.when(F.col("text").isNull(), 0).otherwise(F.col("lines") - F.size("kept")))
        .withColumn("rest", F.when(F.col("dropped") > 0, F.array_join("kept", "\n")).otherwise(F.col("text")))
    )
    columns = [c for c in docs.columns if c not in ("_lines", "_dropped")]
    return judged.select(*[F.col("rest" if c == text_col else f"row.`{c}`").alias(c) for c in columns],
                         F.col("lines").alias("_lines"), F.col("dropped").alias("_dropped"))
