"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

1. One pass over the texts turns each document into the set of its five-word
   shingles and keeps a digest of the set, its size and its sketch's bands.
2. Documents with the same set form a class, represented by its least id; only
   representatives go on, so any number of copies costs one row.
3. Representatives that share a band of the sketch are candidates. Buckets with
   the same members count once.
4. Candidates bring their whole sets to the bucket, where likeness is computed
   exactly. A bucket is compared in blocks of bounded size and returns a
   spanning forest of its links instead of all pairs.
5. Components of those links join the classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.bytestext import WordHasher, mix, shingles, texts
from curata.llm.components import components
from curata.llm.sketches import similarity_sketch
from curata.llm.stored import stored
from curata.sources.tables import read_table

SHINGLE_WORDS = 5
MISSED = 1e-4  # how often a pair just alike enough may share no band
MOST_BANDS = 24  # as long as one row in each is enough; more rows mean fewer needless comparisons
FILTER_BITS = 1 << 25  # of the filter that spares most texts the shuffle; it never exceeds half a million rows
BLOCK_MEMBERS = 256  # members of a bucket that one task compares with as many others


def _digest(members: np.ndarray) -> bytes | None:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None


def banding(percent: int) -> tuple[int, int]:
    """Bands and rows in each, so that pairs `percent` alike (1 to 100) are missed at most once in 1 / MISSED times."""
    if percent >= 100:
        return 1, 1
    bands = lambda rows: math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** rows)))
    rows = 1
    while bands(rows + 1) <= MOST_BANDS:
        rows += 1
    return bands(rows), rows


def _profiler(percent: int):
    count, size = banding(percent)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in texts(batch.column(1)):
                members = shingles(hasher.words(text), SHINGLE_WORDS)
                sizes.append(len(members))
                digests.append(_digest(members))
                if len(members):
                    rows = similarity_sketch(members, count * size).reshape(count, size)
                    keys = np.arange(1, count + 1, dtype=np.uint64)
                    for row in rows.T:
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                    bands.append(keys.view(np.int64))
                else:
                    bands.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return profiles


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = [shingles(hasher.words(text), SHINGLE_WORDS).tobytes() for text in texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.large_binary())], ["doc_id", "members"])


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of each set on the left with each on the right."""
    both = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(both, kind="stable")
    both, owner = both[order], owner[order]
    new = np.concatenate(([True], both[1:] != both[:-1]))
    member = np.cumsum(new) - 1
    frequent = np.bincount(member)[member] > 1
    member, owner = np.unique(member[frequent], return_inverse=True)[1], owner[frequent]
    shared = np.zeros((len(left), len(right)), np.float32)
    at_once = 1 << 12
    cuts = np.searchsorted(member, np.arange(0, (member[-1] + 1 if len(member) else 0) + at_once, at_once))
    for first, last in zip(cuts[:-1], cuts[1:]):
        if first == last:
            continue
        seen = np.zeros((len(left) + len(right), min(at_once, member[last - 1] - member[first] + 1)), np.float32)
        seen[owner[first:last], member[first:last] - member[first]] = 1
        shared += seen[: len(left)] @ seen[len(left) :].T
    return shared


def _linker(percent: int):
    """Links of one block pair of a bucket, as a spanning forest."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc_id", "side"]).sort_values("doc_id")
        left, right = rows[rows.side != 1], rows[rows.side != 0]
        sets = lambda part: [np.frombuffer(x, np.uint64) for x in part.members]
        a, b = sets(left), sets(right)
        ids_a, ids_b = left.doc_id.to_numpy(), right.doc_id.to_numpy()
        if not a or not b:
            return pd.DataFrame({"a": ids_a[:0], "b": ids_b[:0]})
        shared = _shared(a, b)
        union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :] - shared
        linked = 100 * shared.astype(np.int64) >= percent * union.astype(np.int64)
        ids = np.union1d(ids_a, ids_b)
        at_a, at_b = np.searchsorted(ids, ids_a), np.searchsorted(ids, ids_b)
        root = np.arange(len(ids))
        while True:
            least_a = np.where(linked, root[at_b][None, :], len(ids)).min(axis=1)
            new = root.copy()
            np.minimum.at(new, at_a, least_a)
            least_b = np.where(linked, new[at_a][:, None], len(ids)).min(axis=0)
            np.minimum.at(new, at_b, least_b)
            if (new == root).all():
                break
            root = new
        hung = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[hung], "b": ids[root[hung]]})

    return link


def _block_pairs(members: DataFrame) -> DataFrame:
    """Rows (bucket, i, j, side, doc_id): every two blocks of a bucket meet in one group.

    Members fall into blocks by a hash of their id. In a group with i = j all
    members meet each other (side 2); else side 0 meets side 1.
    """
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    own = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return own.withColumn("other", other).select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), side.alias("side"), "doc_id")


def with_bits(docs: DataFrame, ids: DataFrame, **marks: Column) -> DataFrame:
    """Add to every row of `docs`, for each mark, whether some doc_id of `ids` with that mark may be its own.

    False is certain; true is wrong where hashes of two ids meet. The table of
    bits has at most FILTER_BITS / 64 rows, so it can be broadcast at any size.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(_slot % 64 AS int))")
    word = F.expr("_slot div 64").alias("_word")
    words = ids.withColumn("_slot", slot).groupBy(word).agg(*[F.bit_or(F.when(mark, bit)).alias(name) for name, mark in marks.items()])
    found = docs.withColumn("_slot", slot).select("*", word).join(F.broadcast(words), "_word", "left")
    return found.withColumns({name: F.coalesce(F.getbit(name, F.expr("cast(_slot % 64 AS int)")) == 1, F.lit(False)) for name in marks}).drop("_slot", "_word")


def without_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of `docs` without near copies of a row with a lower doc_id; see near_duplicates.

    Bits of kept and of dropped ids decide nearly all rows where they lie; only
    rows that could be either are shuffled to an exact comparison. Rows without
    a doc_id stay.
    """
    judged = stored(near_duplicates(docs, percent).where("doc_id is not null").select("doc_id", "kept"), "judged")
    rows = with_bits(docs.select("doc_id", F.struct("*").alias("row")), judged, _kept=F.col("kept"), _dropped=~F.col("kept"))
    unsure = rows.where("doc_id is not null and _dropped and _kept").join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    return rows.where("doc_id is null or not _dropped").select("row.*").union(unsure.select("row.*"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents of `docs` (doc_id, text) whose shingle sets are at least `percent` alike.

    Returns one row per input row: doc_id, n_shingles, component_id (the least
    doc_id reachable over links, its own included) and kept (doc_id is that
    least id). Other columns are ignored. A NULL text is an empty one; texts
    without words have no shingles and link with nothing. A row with a NULL
    doc_id links with nothing, has a NULL component_id and is kept. Repeated rows
    appear as often as they came. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(docs.mapInArrow(_profiler(percent), "doc_id long, n_shingles long, digest binary, bands array<long>"), "profiles")
    classes = profiles.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.min("bands").alias("bands"))
    classes = stored(classes, "classes")

    members = classes.select(F.col("first").alias("doc_id"), F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")).where("size > 1")
    buckets = buckets.groupBy("size", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    members = stored(_block_pairs(members.join(buckets, "bucket")), "members")

    likely = with_bits(docs, members.select("doc_id"), _wanted=F.lit(True)).where("_wanted").select("doc_id", "text")
    sets = likely.mapInArrow(_sets, "doc_id long, members binary")
    links = members.join(sets, "doc_id").groupBy("bucket", "i", "j").applyInPandas(_linker(percent), "a long, b long")

    groups = components(links)
    classes = classes.select("digest", "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("digest", F.coalesce("component", "first").alias("component"))
    found = profiles.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
