"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one of each group of near copies stays, live credentials
are masked, sources are mixed to target weights, and what remains is packed.
Each stage takes (spark, docs, sf_dir) and sees only what the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import mixing, packing, secrets, toxicity
from curata.llm.near_duplicates import without_near_copies
from curata.llm.stored import stored
from curata.sources.tables import read_table

NEAR_PERCENT = 80  # of their shingles that near copies share
MIX_SHARE = 0.8  # of all tokens; the rest gives the mix room to reach its weights


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold. Empty texts stay."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest doc_id of each group of near copies. Rows without a doc_id stay."""
    return without_near_copies(docs, NEAR_PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that only one or two sources have masked in the text."""
    found = secrets.with_secrets(docs, docs.columns, F.col("source"), F.concat_ws("/", "source", "lang"))
    text = secrets.masked(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A choice of documents whose tokens follow the target weights; none comes twice."""
    levels = [mixing.domain(F.col("text")), F.col("lang"), F.col("source")]
    return mixing.mixed(docs, docs.columns, levels, MIX_SHARE, mixing.WEIGHTS).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents and their places in sequences."""
    return packing.packed(docs, packing.Vocabulary.load(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
