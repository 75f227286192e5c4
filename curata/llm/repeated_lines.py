"""Substring deduplication: a long line or passage that stands in many places stays in the first one only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.bytestext import WHITE_SPACE, WordHasher, mix, texts
from curata.llm.hot_keys import HOT, with_values
from curata.llm.near_duplicates import with_bits
from curata.llm.rows import Compute, with_text_columns
from curata.llm.stored import stored
from curata.sources.tables import read_table

MIN_WORDS = 20  # shorter lines, such as headings, may repeat on their own
PASSAGE_WORDS = 50  # so many words in a row may not repeat, wherever lines and sentences break
ANCHOR_WORDS = 38  # each passage is looked up first by one run of so many of its words
FILTER_BITS = 1 << 27  # of the table of repeated anchors; a full one costs time, not results

_STEP = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64


class _Reader:
    """Words of a text with their places, and hashes of any run of them."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.up = self.down = np.ones(1, np.uint64)

    def words(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets in bytes, and hashes."""
        starts, hashes, at = [], [], 0
        for block in self.hasher.blocks(text):
            found, (whole, *_) = self.hasher.block(block)
            starts.append(found + at)
            hashes.append(whole)
            at += len(block)
        return np.concatenate(starts), np.concatenate(hashes)

    def runs(self, words: np.ndarray, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """A hash of the `size` words from each `first` on."""
        if len(words) > len(self.up):
            self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * len(words), x, np.uint64))) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=sums[1:])
        return mix((sums[first + size] - sums[first]) * self.down[first])

    def anchors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ANCHOR_WORDS, and the least one within each passage: its anchor."""
        if len(words) < PASSAGE_WORDS:
            return words[:0], words[:0]
        runs = self.runs(words, np.arange(len(words) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
        return runs, _sliding(np.minimum, runs, PASSAGE_WORDS - ANCHOR_WORDS + 1)


def _sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least (or greatest) of every `width` neighbours."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = least(values[:-more], values[more:])
        done += more
    return values


def _lines(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each line that has any."""
    line = np.searchsorted(np.flatnonzero(text == 10), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    return first, np.diff(first, append=len(starts))


def _anchors() -> Compute:
    """For each text its anchors; one that stands in several places of the text comes twice."""
    reader, width = _Reader(), PASSAGE_WORDS - ANCHOR_WORDS + 1

    def of(text: np.ndarray) -> np.ndarray:
        runs, least = reader.anchors(reader.words(text)[1])
        if not len(runs):
            return runs.view(np.int64)
        chosen = runs[_sliding(np.maximum, np.pad(least, width - 1), width) == runs]
        values, counts = np.unique(chosen, return_counts=True)
        return np.concatenate((values, values[counts > 1])).view(np.int64)

    return lambda column: [pa.array([of(text) for text in texts(column)], pa.list_(pa.int64()))]


def _units(repeated: np.ndarray) -> Compute:
    """For each text what may repeat: lines of MIN_WORDS and more, and passages whose anchor has its bit in `repeated`."""
    reader = _Reader()

    def of(text: np.ndarray) -> list[np.ndarray]:
        starts, words = reader.words(text)
        first, size = _lines(text, starts)
        lines = (size >= MIN_WORDS) & (size < PASSAGE_WORDS)  # longer ones consist of passages
        slot = reader.anchors(words)[1] % np.uint64(FILTER_BITS)
        passages = np.flatnonzero((repeated[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
        at, size = np.concatenate((first[lines], passages)), np.concatenate((size[lines], np.full(len(passages), PASSAGE_WORDS)))
        if not len(at):
            return [at, at, at]
        return [at, size, reader.runs(words, at, size).view(np.int64)]

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [of(text) for text in texts(column)]
        offsets = pa.array(np.cumsum([0, *[len(x[0]) for x in found]]), pa.int32())
        fields = [pa.array(np.concatenate([x[k] for x in found]) if found else [], pa.int64()) for k in range(3)]
        return [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["at", "size", "hash"]))]

    return compute


def _pieces(spans: pa.StructArray) -> tuple[np.ndarray, ...]:
    """First word, word after the last, and keeper of spans that no longer overlap; which of them don't adjoin the one before."""
    first, last = spans.field("first").to_numpy(), spans.field("last").to_numpy()
    order = np.lexsort((last, first))
    first, last = first[order], last[order]
    first = np.maximum(first, np.append(0, np.maximum.accumulate(last)[:-1]))
    order, first, last = order[last > first], first[last > first], last[last > first]
    keeper = spans.field("kept_in").take(pa.array(order))
    value, known = keeper.fill_null(0).to_numpy(), keeper.is_valid().to_numpy(zero_copy_only=False)
    apart = np.append(True, first[1:] != last[:-1])
    new = apart | np.append(True, (value[1:] != value[:-1]) | (known[1:] != known[:-1]))
    at = np.flatnonzero(new)
    return first[at], last[np.append(at[1:], len(new)) - 1], keeper.take(pa.array(at)).to_pylist(), apart[at]


def _cut(text: bytes, starts: np.ndarray, spans: pa.StructArray) -> tuple[bytes, list[dict]]:
    """`text` without the words of `spans`, and what was cut out.

    Whole lines go with their line break; within a line, the blanks before the words go too.
    """
    first, last, keeper, apart = _pieces(spans)
    starts = np.append(starts, len(text)).tolist()
    heads = np.flatnonzero(apart)
    left, cuts, at, chars = [], [], 0, 0
    for head, following in zip(heads, np.append(heads[1:], len(first))):
        begin, after = starts[first[head]], starts[last[following - 1]]
        end = starts[last[following - 1] - 1]
        end += len(text[end:after].rstrip(WHITE_SPACE))
        margin = at + len(text[at:begin].rstrip(b" \t"))
        if margin and text[margin - 1 : margin] != b"\n":
            begin = margin
        elif (newline := text.find(b"\n", end, after)) >= 0 or after == len(text):
            begin, end = margin, newline + 1 or after
        else:
            end = after
        borders = [begin, *(starts[first[k]] for k in range(head + 1, following)), end]
        left.append(text[at:begin])
        chars += len(left[-1].decode("utf-8", "replace"))
        for k, a, b in zip(range(head, following), borders, borders[1:]):
            size = len(text[a:b].decode("utf-8", "replace"))
            cuts.append({"start": chars, "end": chars + size, "kept_in": keeper[k]})
            chars += size
        at = end
    return b"".join([*left, text[at:]]), cuts


def _whole(text: np.ndarray, starts: np.ndarray, keeper: int | None) -> pa.StructArray:
    """Spans of all that may not repeat in a copy of another text."""
    first, size = _lines(text, starts)
    long = size >= MIN_WORDS
    first, last = ([0], [len(starts)]) if len(starts) >= PASSAGE_WORDS else (first[long], (first + size)[long])
    return pa.StructArray.from_arrays([pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array([keeper] * len(first), pa.int64())], ["first", "last", "kept_in"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut `spans` out of each text; a row that has no such column is a copy of the text of document `first`."""
    reader, kind = _Reader(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kept_in", pa.int64())]))
    for batch in batches:
        ids, column, found = batch.columns
        copies = batch.schema.names[2] == "first"
        left, removed = [], []
        for row, text in enumerate(texts(column)):
            raw, cuts = text.tobytes(), []
            if copies or found[row].is_valid:
                starts = reader.words(text)[0]
                spans = _whole(text, starts, found[row].as_py()) if copies else found[row].values
                raw, cuts = _cut(raw, starts, spans) if len(spans) else (raw, cuts)
            left.append(raw if column[row].is_valid else None)
            removed.append(cuts)
        yield pa.RecordBatch.from_arrays([ids, pa.array(left, pa.binary()).cast(pa.string(), safe=False), pa.array(removed, kind)], ["doc_id", "text", "removed"])


def _split(docs: DataFrame, key: str, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of `docs` whose `key` may be one of `found`, and those whose key certainly isn't."""
    marked = with_bits(docs.select(F.xxhash64(key).alias("doc_id"), F.struct("*").alias("row")), found.select(F.xxhash64(key).alias("doc_id")), _found=F.lit(True))
    return marked.where("_found").select("row.*"), marked.where("NOT _found").select("row.*")


def _without_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` (doc_id, text): rows of the lowest doc_id that has their text, and copies of those (with its doc_id, `first`).

    Only texts that may have copies are shuffled.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    docs = docs.withColumn("digest", F.struct(F.xxhash64("text").alias("a"), F.crc32("text").alias("b"), F.octet_length("text").alias("bytes")))
    classes = docs.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("last"), F.count("*").alias("size"))
    classes = stored(classes.where("first <> last").select("digest", F.col("first.doc_id").alias("first"), "size"), "copied")
    likely, alone = _split(docs, "digest", classes)

    is_hot = F.col("size") * HOT > docs.count()  # fewer than HOT classes; their rows stay where they are
    hot, cold = classes.where(is_hot).drop("size"), classes.where(~is_hot).drop("size")
    likely = likely.join(F.broadcast(hot), "digest", "left")
    likely = likely.where("first IS NOT NULL").unionByName(likely.where("first IS NULL").drop("first").join(cold, "digest", "left"))
    likely = stored(likely.select("doc_id", "text", "first"), "likely")
    is_copy = F.col("first").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("first"))
    return alone.select("doc_id", "text").union(likely.where(~is_copy).select("doc_id", "text")), likely.where(is_copy)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, text) with its repeated lines and passages cut out of the text.

    Whole lines of at least MIN_WORDS words may not repeat, nor may any
    PASSAGE_WORDS words in a row, however they are wrapped and whatever stands
    around them. White space and the case of A-Z don't count. The place with the lowest
    doc_id, then the lowest start, stays. Returns doc_id, text (what is left) and
    removed: start and end (exclusive, in code points) of each piece that was cut from the
    original text, and kept_in, the doc_id that keeps it; what is cut from an exact copy
    of a whole text names the lowest doc_id with that text. Places are only counted and
    ranked, never gathered, so a passage may stand in any number of documents. A NULL text
    stays NULL; a NULL doc_id ranks last; rows equal in both columns are one
    document that comes repeatedly. An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    docs, copies = _without_copies(docs.select(F.col("doc_id").cast("long"), "text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))

    anchors = with_text_columns(docs, [], "anchors array<bigint>", _anchors).select(F.explode("anchors").alias("anchor"))
    slot = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = anchors.groupBy("anchor").count().where("count > 1").select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(anchor & 63 AS int))").alias("bit"))
    bits = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    repeated = np.zeros(FILTER_BITS >> 6, np.uint64)
    repeated[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    shared = context.broadcast(repeated)

    units = with_text_columns(docs, ["doc_id", "key"], "units array<struct<at: bigint, size: bigint, hash: bigint>>", lambda: _units(shared.value))
    units = stored(units.select("doc_id", "key", F.inline("units")), "units")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("doc_id"), F.col("at").alias("at"), F.col("key").alias("key"))
    first = units.groupBy("hash").agg(F.min(place).alias("place"), F.count("*").alias("size")).where("size > 1")
    own = F.col("key") == F.col("place.key")
    begin = F.when(own, F.greatest("at", F.col("place.at") + F.col("size"))).otherwise(F.col("at"))  # the first place stays whole where both overlap
    again = with_values(units, first, "hash", units.count()).where(~(own & (F.col("at") == F.col("place.at"))))
    spans = again.groupBy("key").agg(F.collect_set(F.struct(begin.alias("first"), (F.col("at") + F.col("size")).alias("last"), F.col("place.doc_id").alias("kept_in"))).alias("spans"))
    spans = stored(spans, "spans")

    kind = "array<struct<start: bigint, end: bigint, kept_in: bigint>>"
    schema = f"doc_id bigint, text string, removed {kind}"
    cut, clean = _split(docs, "key", spans)
    cut = cut.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_cut_out, schema)
    return clean.select("doc_id", "text", F.expr(f"cast(array() AS {kind})").alias("removed")).union(cut).union(copies.mapInArrow(_cut_out, schema))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the long lines and passages that an earlier document has."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))
