"""Two tokenizers over the same texts: which ids stand for the same bytes, and how often they do so in a corpus.

Such links carry what one vocabulary has learnt (embeddings, counts, labels of
tokens) over to another.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.llm.bytestext import texts
from curata.llm.packing import SPLIT
from curata.llm.stored import stored
from curata.sources.tables import read_table

# Both tokenizers start a new token at a single space between other characters, so texts fall apart there.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
LONG_WORD = 4096  # characters from which the rank-based encoder, whose time grows with their square, gives way
KNOWN_WORDS = 1 << 18  # whose alignments a task remembers
ROWS_AT_ONCE = 200  # in a batch of results, which are several times as long as the texts
COMMON = 1 << 21  # at most so many links are sent to every task; each makes up at least this part of all

LINKS = "array<struct<a: int, b: int, n: int>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


@dataclass(frozen=True)
class Vocabularies:
    """A byte-level vocabulary (A), as ranks and as its tokenizer's file, and a model of pieces (B)."""

    ranks: bytes
    tokenizer: str
    pieces: bytes

    @classmethod
    def load(cls, folder: str) -> Vocabularies:
        def read(name: str) -> bytes:
            with open(os.path.join(folder, name), "rb") as file:
                return file.read()

        return cls(read("byte_bpe_50k.tiktoken"), read("byte_bpe_50k.json").decode(), read("piece_bpe_32k.model"))

    def encoders(self) -> tuple[Callable[[str], list[int]], list[bytes], Callable[[list[str]], list[list[int]]], list[bytes]]:
        """Functions from a text (A) and from many (B) to ids, special tokens being plain text, each with the bytes of all ids."""
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        quick = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        steady: list[Tokenizer] = []
        model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

        def encode(text: str) -> list[int]:
            if len(text) < LONG_WORD:
                return quick.encode_ordinary(text)
            if not steady:
                steady.append(Tokenizer.from_str(self.tokenizer))
                steady[0].encode_special_tokens = True
            return steady[0].encode(text, add_special_tokens=False).ids

        ids = range(model.get_piece_size())
        pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return encode, sorted(ranks, key=ranks.get), partial(model.encode, num_threads=1), pieces


def align(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Cut two token sequences over the same bytes at every place where tokens of both end.

    Yields the first token and the one after the last of each group, for A and for B.
    """
    index_a, index_b = ({end: k for k, end in enumerate(ends, 1)} for ends in (ends_a, ends_b))
    i = j = 0
    for end in sorted(index_a.keys() & index_b.keys()):
        first_a, first_b, i, j = i, j, index_a[end], index_b[end]
        yield first_a, i, first_b, j


def overlaps(ends_a: list[int], ends_b: list[int], i: int, last_a: int, j: int, last_b: int) -> Iterator[tuple[int, int]]:
    """Pairs of tokens of one group whose bytes overlap. Within a group, no two tokens end together."""
    yield i, j
    while i + 1 < last_a or j + 1 < last_b:
        if ends_a[i] < ends_b[j]:
            i += 1
        else:
            j += 1
        yield i, j


def _aligner(vocabularies: Vocabularies) -> Callable[[list[bytes]], list[tuple[int, int, int, str, np.ndarray]]]:
    """A function that gives each text's tokens of A and of B, number of groups, their listing, and links."""
    encode_a, bytes_a, encode_b, bytes_b = vocabularies.encoders()
    size_a, size_b = ([len(x) for x in each] for each in (bytes_a, bytes_b))
    name_a, name_b = ([str(i) for i in range(len(each))] for each in (bytes_a, bytes_b))
    known: dict[str, tuple | None] = {}
    nothing = 0, 0, 0, "", np.zeros(0, np.int64)

    def word(text: str, b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """None if either tokenizer doesn't give the word back."""
        text = f" {text}"
        a, whole = encode_a(text), text.encode()
        if b"".join([bytes_a[i] for i in a]) != whole or b"".join([bytes_b[i] for i in b]) != whole:
            return None
        ends_a, ends_b = list(accumulate([size_a[i] for i in a])), list(accumulate([size_b[i] for i in b]))
        groups, links = [], []
        for i, last_a, j, last_b in align(ends_a, ends_b):
            if last_a - i == last_b - j == 1:
                groups.append(f"{name_a[a[i]]}|{name_b[b[j]]}")
                links.append(a[i] << 32 | b[j])
            else:
                groups.append(f"{','.join([name_a[x] for x in a[i:last_a]])}|{','.join([name_b[x] for x in b[j:last_b]])}")
                links += [a[k] << 32 | b[m] for k, m in overlaps(ends_a, ends_b, i, last_a, j, last_b)]
        return len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes()

    def words(raw: bytes) -> list[str]:
        try:
            return WORD_GAP.split(raw.decode()) if raw else []
        except UnicodeDecodeError:
            return []

    def read(raws: list[bytes]) -> list[tuple[int, int, int, str, np.ndarray]]:
        nonlocal known
        split = [words(raw) for raw in raws]
        here = set().union(*split)
        if len(known) > KNOWN_WORDS:
            known = {w: known[w] for w in here & known.keys()}
        new = list(here - known.keys())
        known.update(zip(new, map(word, new, encode_b(new))))
        found = []
        for each in split:
            parts = [known[w] for w in each]
            if not parts or None in parts:
                found.append(nothing)
                continue
            n_a, n_b, n_groups, groups, links = zip(*parts)
            found.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)))
        return found

    return read


def with_alignment(docs: DataFrame, keep: list[str], vocabularies: Vocabularies) -> DataFrame:
    """Add the alignment of both tokenizers over every whole text to the columns `keep` of `docs`.

    n_a and n_b, the numbers of tokens; n_groups and n_links; groups, as
    `a1,a2|b1;a3|b2,b3`: ids of A and B that cover the same bytes, in order; links, each
    pair of ids whose bytes overlap with the number of its places. A text that is NULL or empty, or that
    either tokenizer doesn't give back byte for byte, has no tokens. Kept columns
    with one of these names are replaced; repeated rows stay, and an empty table
    gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    new = T.StructType.fromDDL(f"n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")
    keep = [c for c in keep if c not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _aligner(shared.value)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            n_a, n_b, n_groups, groups, links = zip(*read([text.tobytes() for text in texts(batch.column(len(keep)))]))
            pairs = [np.unique(x, return_counts=True) for x in links]
            pair, n = (np.concatenate(x) for x in zip(*pairs))
            parts = [pa.array(x.astype(np.int32)) for x in (pair >> 32, pair & 0xFFFFFFFF, n)]
            listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *[len(p) for p, _ in pairs]]), pa.int32()), pa.StructArray.from_arrays(parts, fields=list(_LINK)))
            counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, [len(x) for x in links])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *counts, pa.array(groups), listed], [*keep, *new.names])

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias("_text_of_row"))
    return rows.mapInArrow(run, T.StructType([*[docs.schema[c] for c in keep], *new.fields]))


def _scorer(common):
    """Sums over the links of each row that are in `common`; the others are passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = common.value
        for batch in batches:
            row, links = batch.columns
            owner = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
            links = links.flatten()
            a, b, n = (links.field(k).to_numpy() for k in range(3))
            pair = a.astype(np.int64) << 32 | b
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            sums = []
            for each in (best, counts):
                sums.append(np.zeros(batch.num_rows, np.int64))
                np.add.at(sums[-1], owner[known], n[known] * each[at[known]])
            sizes = np.bincount(owner[~known], minlength=batch.num_rows)
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), links.filter(pa.array(~known)))
            yield pa.RecordBatch.from_arrays([row, *map(pa.array, sums), rest], ["row", "n_best", "count_sum", "rest"])

    return run


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Replace the column links of `rows` by sums over the links of each row.

    A link's count is the number of rows that have it. count_sum adds up the counts
    of all links, as often as they come; n_best is how many links have the
    highest count of all links of the same id of A, ties included. The most common
    links, at most COMMON, are sent to every task; the others, each in only a small
    part of all rows, are joined.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("links", "n_best", "count_sum")]
    rows = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "links"), "aligned")
    counts = rows.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    counts = stored(counts, "links")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    least = (counts.agg(F.sum("count")).first()[0] or 0) / COMMON
    common = judged.where(F.col("count") >= least).select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "count", "best").toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "count", "best")))

    fields = [rows.schema["row"], *T.StructType.fromDDL(f"n_best long, count_sum long, rest {LINKS}").fields]
    scored = stored(rows.mapInArrow(_scorer(shared), T.StructType(fields)).withColumn("id", F.monotonically_increasing_id()), "scored")
    rest = scored.select("id", F.inline("rest")).join(judged.where(F.col("count") < least), ["a", "b"])
    rest = rest.groupBy("id").agg(F.sum(F.col("n") * F.col("best")).alias("more_best"), F.sum(F.col("n") * F.col("count")).alias("more_count"))
    late = scored.where("size(rest) > 0").join(rest, "id").select("row.*", F.expr("n_best + more_best").alias("n_best"), F.expr("count_sum + more_count").alias("count_sum"))
    return scored.where("size(rest) = 0").select("row.*", "n_best", "count_sum").union(late)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both vocabularies align in every document, with a digest of the groups."""
    docs = with_alignment(read_table(spark, data_dir, "documents"), ["doc_id"], Vocabularies.load(os.environ["TOKENIZER_DIR"]))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(docs.withColumn("groups_sha256", digest).drop("groups"))
