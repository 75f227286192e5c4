"""Exact top-k search by BM25 over inverted indexes with block-max pruning, one index for each shard of documents.

A hundredth of the documents is searched first, then a tenth, then all. The k-th
document that a query finds is its floor in the next search: what ranks behind it is
skipped. So a query gets about ten times k rows back, however many shards there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.bytestext import WordHasher, texts
from curata.llm.rows import with_text_columns
from curata.llm.stored import stored
from curata.sources.tables import read_table

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
K1, B = 1.2, 0.75
BLOCK = 64  # documents that share an upper bound
SHARD = 2048  # documents of a shard at most; bounds the memory of a task
TEXTS_AT_ONCE = 512  # split into words together; bounds the memory of a task too
FREQUENT = 512  # words of a shard that are looked at last, and only in blocks that can still reach the floor
SAMPLES = 100, 10  # one in so many documents is searched before all are; each divides the one before
QUERIES_AT_ONCE = 10_000  # sent to all tasks together
AT_ONCE = 128  # of them scored together
DECIMALS = 6  # of a score; what differs by less is equal
SLACK = 10.0**-DECIMALS
TERMS = "n_terms long, terms array<bigint>, counts array<int>"


def _terms() -> object:
    hasher = WordHasher(SEPARATORS)

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [(len(words := hasher.words(text)), *np.unique(words.view(np.int64), return_counts=True)) for text in texts(column)]
        lengths, terms, counts = zip(*found) if found else ((), (), ())
        return [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int64())), pa.array([c.astype(np.int32) for c in counts], pa.list_(pa.int32()))]

    return compute


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of many ranges, one after the other."""
    sizes = ends - starts
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return np.arange(sizes.sum()) + shift


class Queries:
    """Words and weights of many queries, and the score and doc_id that each has to reach."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        terms, weights = (rows[name].combine_chunks() for name in ("term", "weight"))
        self.ids, self.floor, self.last_id = (rows[name].to_numpy() for name in ("query_id", "floor", "last_id"))
        self.ends = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
        self.terms, self.weights = terms.flatten().to_numpy(), weights.flatten().to_numpy()


class Shard:
    """Inverted index of some documents.

    Documents lie by their most telling frequent word, then by length, so that
    those of a block are alike and its upper bounds tight. Frequent words have a row of
    weights over all documents, the others have postings.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, mean_length: float) -> None:
        document = np.repeat(np.arange(len(ids)), sizes)
        weight = counts * (K1 + 1) / (counts + (K1 * (1 - B + B * lengths / mean_length))[document])
        self.terms, term, df = np.unique(terms, return_inverse=True, return_counts=True)
        frequent = np.argsort(-df, kind="stable")[:FREQUENT]
        self.row = np.full(len(df), -1)
        self.row[frequent] = np.arange(len(frequent))
        row = self.row[term]
        common, rare = np.flatnonzero(row >= 0), np.flatnonzero(row < 0)

        telling = np.zeros((min(BLOCK, len(frequent)), len(ids)))
        chosen = common[row[common] < len(telling)]
        telling[row[chosen], document[chosen]] = weight[chosen] * np.log1p(len(ids) / df[term[chosen]])
        order = np.lexsort((lengths, telling.argmax(axis=0)))
        place = np.argsort(order)
        self.ids, self.blocks = ids[order], -(-len(ids) // BLOCK)
        self.common = np.zeros((len(frequent), self.blocks * BLOCK))
        self.common[row[common], place[document[common]]] = weight[common]
        self.best = self.common.reshape(len(frequent), self.blocks, BLOCK).max(axis=2)

        rare = rare[np.argsort(term[rare], kind="stable")]
        self.document, self.weight = place[document[rare]], weight[rare]
        df[frequent] = 0
        self.heads = np.append(0, np.cumsum(df))

    def top(self, queries: Queries, first: int, last: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, document ids and scores of the k best documents of queries `first` to `last` that reach their floors.

        Rare words are scored in full. A block's frequent words are looked at only if
        their best weights could lift one of its documents to the floor.
        """
        ends = queries.ends[first : last + 1]
        terms, weights = queries.terms[ends[0] : ends[-1]], queries.weights[ends[0] : ends[-1]]
        owner = np.repeat(np.arange(last - first), np.diff(ends))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights, owner = at[known], weights[known], owner[known]
        common = self.row[at] >= 0
        wanted = np.zeros((last - first, len(self.common)))
        wanted[owner[common], self.row[at[common]]] = weights[common]
        at, weights, owner = at[~common], weights[~common], owner[~common]
        borders = np.searchsorted(owner, np.arange(last - first + 1))
        scores = np.zeros((last - first, self.blocks * BLOCK))
        for query, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            begin, end = self.heads[at[a:b]], self.heads[at[a:b] + 1]
            postings = _ranges(begin, end)
            scores[query] = np.bincount(self.document[postings], np.repeat(weights[a:b], end - begin) * self.weight[postings], self.blocks * BLOCK)

        floor = np.maximum(queries.floor[first:last] - SLACK, SLACK)
        by_block = scores.reshape(last - first, self.blocks, BLOCK)
        possible = by_block.max(axis=2) + wanted @ self.best >= floor[:, None] - SLACK
        for block in range(self.blocks):
            mine = np.flatnonzero(possible[:, block])
            by_block[mine, block] += wanted[mine] @ self.common[:, block * BLOCK : (block + 1) * BLOCK]
        by_block[~possible] = 0
        many = np.flatnonzero((scores >= floor[:, None]).sum(axis=1) > k)
        floor[many] = np.partition(scores[many], -k, axis=1)[:, -k] - SLACK
        query, document = np.nonzero(scores >= np.maximum(floor, SLACK)[:, None])
        found, scores = self.ids[document], scores[query, document].round(DECIMALS)
        least = queries.floor[first:last][query]
        ahead = (scores > least) | ((scores == least) & (found <= queries.last_id[first:last][query]))
        query, found, scores = query[ahead], found[ahead], scores[ahead]
        order = np.lexsort((found, -scores, query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        return queries.ids[first + query[order]], found[order], scores[order]


def _searcher(queries: Broadcast, mean_length: float, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(first, SHARD) for batch in batches for first in range(0, len(batch), SHARD)):
            ids, lengths, terms, counts = rows.columns
            shard = Shard(ids.to_numpy(), lengths.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy(), mean_length)
            for first in range(0, len(queries.value.ids), AT_ONCE):
                found = shard.top(queries.value, first, min(first + AT_ONCE, len(queries.value.ids)), k)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["query_id", "doc_id", "score"])

    return search


def _best(index: DataFrame, wanted: DataFrame, mean_length: float, k: int) -> DataFrame:
    """The k best documents of `index` for each query of `wanted`: query_id, doc_id, score, rank."""
    spark, schema = index.sparkSession, "query_id long, doc_id long, score double"
    found = spark.createDataFrame([], schema)
    blocks = -(-wanted.count() // QUERIES_AT_ONCE)
    for number in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).selectExpr("query_id", "floor", "last_id", "terms.term AS term", "terms.weight AS weight")
        found = found.union(index.mapInArrow(_searcher(spark.sparkContext.broadcast(Queries(rows.toArrow())), mean_length, k), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return stored(found, "found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of `docs` (doc_id, text) that fit each text of `queries` (query_id, text) best.

    A query is its whole text; repeated words count repeatedly. Document
    frequencies and the mean length are those of all `docs`, so scores from
    different shards compare. Blocks are skipped only if they can't reach a score that k
    documents have, which loses nothing. Returns query_id, rank (from 1), doc_id,
    score (rounded to DECIMALS); of equal scores the lower doc_id comes first. Rows with a
    NULL id aren't found or asked; NULL or empty texts match nothing. Repeated rows of
    `docs` are found repeatedly, those of `queries` are asked once; different texts with
    one query_id are one query. Other columns are ignored. Empty tables give an empty result.
    """
    index = stored(with_text_columns(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"), ["doc_id"], TERMS, _terms, TEXTS_AT_ONCE).where("n_terms > 0"), "index")
    n, mean_length = index.agg(F.count("*"), F.avg("n_terms")).first()
    asked = with_text_columns(queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text").distinct(), ["query_id"], TERMS, _terms, TEXTS_AT_ONCE)
    asked = asked.select("query_id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("query_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("count"))
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5)) * F.col("count")
    wanted = asked.join(frequency, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
    wanted = stored(wanted.withColumns({"floor": F.lit(0.0), "last_id": F.lit(0).cast("long")}), "queries")

    for share in SAMPLES:
        sample = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).repartition(-(-n // (share * SHARD)) or 1)
        floors = _best(sample, wanted, mean_length, k).where(F.col("rank") == k).selectExpr("query_id", "score AS floor", "doc_id AS last_id")
        wanted = stored(wanted.select("query_id", "terms").join(floors, "query_id", "left").fillna(0, ["floor", "last_id"]), "queries")
    return _best(index, wanted, mean_length, k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth document as a query, the ten documents that fit its text best."""
    docs = read_table(spark, data_dir, "documents")
    return top_k(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))
