"""Credentials in documents, told apart by who has them: an example is copied widely, a live one stays with its owner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.stored import stored
from curata.sources.tables import read_table

# Kind: pattern, its group that holds the value, least length of the value.
PATTERNS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "vendor": (r"gh[opsu]_[A-Za-z0-9]+|xox[abprs]-[A-Za-z0-9-]+|eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 20),
    # A BEGIN line, headers, and base64 text up to the END line, or as far as it goes; that text is the value.
    "private": (
        r"-----BEGIN [A-Z\x20]*PRIVATE\x20KEY-----(?:(?:\s|\\[nr])*+[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+(?:\s|\\[nr])*+"
        r"((?:[A-Za-z0-9+/]{24,}+=*+(?:\s|\\[nr])*+)++(?:[A-Za-z0-9+/]*+=*+(?=(?:\s|\\[nr])*+-----END\x20))?+)(?:(?:\s|\\[nr])*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----)?",
        1, 20,
    ),
}
BASE = ("assign", "access", "hex")
PRIVATE = list(PATTERNS).index("private")
EXAMPLE_OWNERS = 3  # a value that so many owners have is a copied example
MASK = "[secret]"
KEY_WRAPPING = r"\\[nr]|[^A-Za-z0-9+/=]"  # what may differ between copies of one private key

_SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: bigint>>"


def _spans(text: Column, number: int) -> Column:
    """Matches of one kind, left to right: start and end in code points, and a hash of the value.

    The texts between matches come from splitting at the same pattern; running
    sums of both lengths give the positions.
    """
    pattern, group, least = list(PATTERNS.values())[number]
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        value = F.regexp_extract(piece["match"], pattern, group) if group else piece["match"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.xxhash64(F.regexp_replace(value, KEY_WRAPPING, "") if number == PRIVATE else value).alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(value) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    found = F.aggregate(pieces, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    probe = pattern if group else pattern.replace("]+", "]{%d,}" % (least - 4 if number == 1 else least), 1) if number < 3 else pattern
    return F.when(text.rlike(probe), found).otherwise(none)


def with_secrets(docs: DataFrame, keep: list[str], owner: Column, repository: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Add the secrets of every whole text to the columns `keep` of `docs`.

    secrets lists, by start and then kind, start and end (exclusive, in code
    points), kind (an index into PATTERNS), how many owners and repositories of
    the whole table have the same value, and live: fewer than `example_owners`
    owners have it. NULL owners count as one owner. A NULL text is an empty one.
    An existing column named secrets is replaced; repeated rows stay, and an
    empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [F.col(f"`{c}`") for c in keep if c != "secrets"]
    named = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    spans = F.array_sort(reduce(F.concat, [_spans(text, k) for k in range(len(PATTERNS))]))
    rows = docs.select(F.struct(*kept).alias("row"), F.struct(named(owner).alias("owner"), named(repository).alias("repository")).alias("place"), spans.alias("spans"))
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "secrets")

    each = rows.where("size(spans) > 0").select("id", "place.*", F.explode("spans").alias("span"))
    values = each.select(F.col("span.value").alias("value"), "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    values = values.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    secret = F.struct("span.start", "span.kind", "span.end", "owners", "repositories", (F.col("owners") < example_owners).alias("live"))
    judged = each.withColumn("value", F.col("span.value")).join(values, "value").groupBy("id").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    empty = F.array().cast(judged.schema["secrets"].dataType)
    clean = rows.where("size(spans) = 0").select("row.*", empty.alias("secrets"))
    return clean.union(rows.where("size(spans) > 0").join(judged, "id").select("row.*", "secrets"))


def masked(text: Column, secrets: Column) -> Column:
    """`text` with MASK in place of every live secret; overlapping ones are masked together."""

    def step(state: Column, span: Column) -> Column:
        opens = span["start"] >= state["at"]
        out = F.when(opens, F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")), F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    live = F.filter(secrets, lambda s: s["live"])
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, rest)).otherwise(text)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a source is an owner, its texts in one language a repository."""
    docs = read_table(spark, data_dir, "documents")
    found = with_secrets(docs, ["doc_id"], F.col("source"), F.concat_ws("/", "source", "lang"))
    names = F.array(*map(F.lit, PATTERNS))
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE))
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{BASE[k]}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *map(count, range(len(BASE))), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), live.alias("n_live"))
