"""Compact document fingerprints: one-permutation minwise hashing with densified bins and few bits for each."""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.sources.tables import read_table

SHINGLE_WORDS = 5
BIN_BITS = 8  # the highest bits of a shingle's hash name its bin
BINS = 1 << BIN_BITS
BITS = 8  # kept of each bin's least hash
QUICK_PROBES = 8

_VALUE_BITS = 64 - BIN_BITS
_LARGEST = (1 << _VALUE_BITS) - 1  # no hash within a bin exceeds it

# Where each empty bin starts to look for a filled one, and its odd stride, which leads past all bins.
_RANDOM = random.Random(1)
_STARTS = [_RANDOM.randrange(BINS) for _ in range(BINS)]
_STRIDES = [_RANDOM.randrange(1, BINS, 2) for _ in range(BINS)]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def _borrowed(kept: Column, bin_: Column) -> Column:
    """What an empty bin takes over: the bits of the first filled bin in its own random order of all bins."""
    start, stride = F.get(F.lit(_STARTS), bin_), F.get(F.lit(_STRIDES), bin_)
    probe = lambda k: F.get(kept, (start + stride * k).bitwiseAND(F.lit(BINS - 1)))
    rest = F.filter(F.transform(F.sequence(F.lit(QUICK_PROBES), F.lit(BINS - 1)), probe), lambda x: x.isNotNull())
    return F.coalesce(*[probe(F.lit(k)) for k in range(QUICK_PROBES)], F.get(rest, F.lit(0)), F.lit(0))


def minhash_bits(text: Column) -> Column:
    """The fingerprint of `text` as BINS small numbers.

    Each shingle of five words (white space parts them, case doesn't count; a
    shorter text is one shingle) falls into one bin, and a bin keeps the last
    BITS bits of its least hash. A bin that got none borrows from a filled bin
    chosen for it at random, so equally filled texts borrow alike. A text without
    words has only zeros.
    """
    words = F.split(F.lower(F.btrim(text, F.lit(" \t\n\x0b\f\r"))), r"[\x20\x09-\x0D]+")
    run = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE_WORDS))))
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), _VALUE_BITS).bitwiseOR(F.lit(_LARGEST)))
    bin_of = lambda h: F.shiftright(h, _VALUE_BITS)
    least = lambda h: F.filter(h, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(h, F.greatest(i - 1, F.lit(0))))))
    bits = lambda x: F.when(x.bitwiseAND(F.lit(_LARGEST)) != _LARGEST, x.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int"))
    kept = F.transform(_with(F.sort_array(F.concat(_with(words, run), ends)), least), bits)
    filled = _with(kept, lambda k: F.transform(k, lambda x, i: F.coalesce(x, _borrowed(k, i))))
    return F.when(F.btrim(text, F.lit(" \t\n\x0b\f\r")) != "", filled).otherwise(F.array_repeat(F.lit(0), BINS))


def packed(bits: Column) -> Column:
    """A fingerprint as text, two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(bits, lambda x: F.lpad(F.hex(x), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two fingerprints, without the matches that BITS bits give by chance."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / BINS
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Every row of `docs` with `following`: the `columns` of the row with the next lower doc_id.

    After the lowest comes the highest; NULL ids count as lowest. Rows are dealt
    into ranges of ids. The row at the top of a range is copied into the range
    above it, where it follows the lowest row, so no range needs to see another.
    """
    spark = docs.sparkSession
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = docs.agg(F.percentile_approx(rank, [k / parts for k in range(1, parts + 1)], 10 * max(parts, 1000))).first()[0]
    if tops is None:
        return docs.withColumn("following", F.struct(*columns))
    tops = sorted(set(tops))
    part = F.least(F.size(F.filter(F.lit(tops), lambda top: top < F.col("_rank"))), F.lit(len(tops) - 1))
    place = lambda number, guest: F.struct(number.alias("part"), F.lit(guest).alias("guest"))
    own = F.col("_part")
    places = F.when(F.col("_rank") == F.get(F.lit(tops), own), F.array(place(own, False), place((own + 1) % len(tops), True))).otherwise(F.array(place(own, False)))
    rows = docs.withColumn("_rank", rank).withColumn("_part", part).withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.part").orderBy("_place.guest", F.desc("_rank"), *[F.col(c) for c in columns])
    return rows.withColumn("following", F.lead(F.struct(*columns)).over(order)).where("not _place.guest").drop("_rank", "_part", "_place")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, to show how likeness follows edits.

    The edited copy ends in the beginning of the next document, for a third of its length.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("bits", minhash_bits(F.col("text"))), ["text", "bits"])
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("following.text", F.lit(1), third))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "bits", F.col("following.bits").alias("next_bits"), edited.alias("edited"))
    rows = rows.select("*", minhash_bits(F.col("edited")).alias("edited_bits"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bits")).alias("fingerprint"), packed(F.col("edited_bits")).alias("edited_fingerprint"),
        likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"), likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
    )
