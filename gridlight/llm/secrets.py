"""Incremental secret scans of every version of every document.

A ledger keeps what has been scanned: one row per distinct text (a blob, named
by its SHA-256) and scan, with the rule versions applied and the secrets found.
A run scans only the pairs of blob and rule version that the ledger lacks, and
then joins the findings back to every document that holds the blob.  All of it
is DataFrame and SQL functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.llm import texts
from gridlight.session import checkpoint_dir

SPANS = "array<struct<start:int,rule:string,end:int>>"
# Spans that are gathered at once.
BLOCK = 256
LEDGER = f"blob binary, rules array<string>, findings {SPANS}"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that known texts are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key from its BEGIN line to its END line.  Without an END line it goes
# on over encryption headers and base64 runs that are long, padded or end a line.
# Line breaks may be written as \n, and lines may be quoted or indented.
# Possessive repeats keep the stack flat on long keys.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\\[nr]|[\s\\>#*|\"',])*+"
    r"(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+"
    r"|[A-Za-z0-9+/=]{16,}+"
    r"|[A-Za-z0-9+/]++=++"
    r"|[A-Za-z0-9+/]++(?=[\x20\t\"',]*+(?:[\r\n\\]|\z))))*+)"
)

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY, version=2),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; an empty one is one block."""
    last = F.greatest(F.floor((F.size(items) - 1) / BLOCK).cast("int"), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def running(items: Column, at: Callable[[Column, Column], Column], out: Callable[[Column, Column], Column], kind: str) -> Column:
    """``out(before, item)`` for each item, where ``before`` starts at 0 and ``at(before, item)`` is the next one's.

    ``kind`` is the type of an array of results.  Results are gathered in blocks
    and the blocks at the end, so long arrays are not copied once per item.
    """
    none = lambda kind: F.array().cast(kind).alias("out")

    def one(held: Column, item: Column) -> Column:
        return F.struct(at(held["at"], item).alias("at"), F.concat(held["out"], F.array(out(held["at"], item))).cast(kind).alias("out"))

    def several(held: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(held["at"].alias("at"), none(kind)), one)
        return once(done, lambda d: F.struct(d["at"].alias("at"), F.concat(held["out"], F.array(d["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), none(f"array<{kind}>"))
    return F.aggregate(once(items, in_blocks), start, several, lambda held: F.flatten(held["out"]))


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """Start and end (exclusive, in code points) of the rule's matches, leftmost first, not overlapping.

    The text before, between and after the matches comes from a split by the
    same pattern, so positions are running sums of lengths.
    """
    lengths = lambda parts: F.transform(parts, lambda x: F.length(x))
    matches = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))).alias("value"),
    )
    end = lambda at, m: at + m["gap"] + F.coalesce(m["size"], F.lit(0))
    span = lambda at, m: F.when(
        m["value"] >= rule.least, F.struct((at + m["gap"]).alias("start"), F.lit(rule.kind).alias("rule"), end(at, m).alias("end"))
    )
    spans = F.filter(running(matches, end, span, SPANS), lambda x: x.isNotNull())
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if nothing was scanned yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan what the ledger lacks, and return the findings of each distinct text.

    ``versions`` has ``doc_id`` and ``text``, one row per version; a null text
    counts as empty.  ``ledger`` is a folder that all executors share; new rows
    are appended to it.  Returns (blob, findings) for the texts that hold a
    secret; a finding has ``start``, ``rule`` and ``end``, sorted by start and
    then in the order of ``rules``.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    known = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    known = known.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    # one version stands for all that hold the same text; only ids and digests are shuffled to pick it
    unseen = (
        with_blob(versions.select("doc_id", "text")).groupBy("blob").agg(F.min("doc_id").alias("holder"))
        .join(known, "blob", "left")
        .select("blob", "holder", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    holders = versions.select(F.col("doc_id").alias("holder_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("held"))
    todo = holders.join(unseen.hint("shuffle_hash"), (F.col("held") == F.col("blob")) & F.col("holder_id").eqNullSafe(F.col("holder")))
    found = [F.when(F.array_contains("rules", r.key), rule_spans(F.col("text"), r)).otherwise(F.array().cast(SPANS)) for r in rules]
    todo.select("blob", "rules", F.concat(*found).alias("findings")).write.mode("append").parquet(ledger)

    current = F.filter("findings", lambda x: F.array_contains("rules", F.concat(x["rule"], F.lit("@"), version_of(x["rule"], rules))))
    held = read_ledger(spark, ledger).select("blob", current.alias("findings")).where(F.size("findings") > 0)
    place = {r.kind: i for i, r in enumerate(rules)}
    rank = lambda x: reduce(lambda rest, k: F.when(x["rule"] == k, F.lit(place[k])).otherwise(rest), place, F.lit(len(place)))
    # sort by (start, place of the rule), then drop repeated findings and the sort key
    ranked = F.transform(F.flatten(F.collect_list("findings")), lambda x: F.struct(x["start"].alias("start"), rank(x).alias("rank"), x["rule"].alias("rule"), x["end"].alias("end")))
    distinct = once(F.array_sort(ranked), lambda held: F.filter(held, lambda x, i: (i == 0) | (x != F.get(held, i - 1))))
    ordered = F.transform(distinct, lambda x: F.struct(x["start"].alias("start"), x["rule"].alias("rule"), x["end"].alias("end")))
    return held.groupBy("blob").agg(ordered.alias("findings"))


def version_of(kind: Column, rules: Sequence[SecretRule]) -> Column:
    """The present version of a rule kind, as text; null for a kind that has no rule any more."""
    return reduce(lambda rest, r: F.when(kind == r.kind, F.lit(str(r.version))).otherwise(rest), rules, F.lit(None).cast("string"))


def with_blob(docs: DataFrame) -> DataFrame:
    """``docs`` with the SHA-256 of the text in place of the text."""
    return docs.withColumn("blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))).drop("text")


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each found span replaced by ``mark``; overlapping spans become one mark."""
    whole = F.struct(F.length(text).alias("start"), F.lit("").alias("rule"), F.length(text).alias("end"))
    between = lambda at, x: F.when((x["start"] >= at), F.struct(at.alias("start"), F.lit("").alias("rule"), x["start"].alias("end")))
    gaps = running(F.concat(findings, F.array(whole)).cast(SPANS), lambda at, x: F.greatest(at, x["end"]), between, SPANS)
    # positions in a long text are slow to reach, so a stretch of it is taken out for every block of gaps
    stretch = lambda b: F.struct(
        b.alias("gaps"), F.get(b, F.lit(0))["start"].alias("from"),
        F.substring(text, F.get(b, F.lit(0))["start"] + 1, F.element_at(b, -1)["end"] - F.get(b, F.lit(0))["start"]).alias("text"),
    )
    joined = lambda s: F.array_join(F.transform(s["gaps"], lambda g: F.substring(s["text"], g["start"] - s["from"] + 1, g["end"] - g["start"])), mark)
    kept = once(F.filter(gaps, lambda x: x.isNotNull()), lambda k: F.array_join(F.transform(F.transform(in_blocks(k), stretch), joined), mark))
    return F.when(F.size(findings) > 0, kept).otherwise(text)


def redact_documents(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with its columns, secrets in ``text`` marked and ``n_chars`` (if there is one) counted anew."""
    found = scan(docs, ledger, rules).select(F.col("blob").alias("__blob"), F.col("findings").alias("__findings"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    held = docs.join(found.hint("shuffle_hash"), digest == F.col("__blob"), "left")
    held = held.withColumn("text", redact(F.col("text"), F.col("__findings")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        held = held.withColumn("n_chars", F.when(F.col("__findings").isNull(), F.col("n_chars")).otherwise(length))
    return held.select(*docs.columns)


def new_ledger(spark: SparkSession) -> str:
    """A fresh ledger folder under the shared checkpoint folder, for a scan that keeps no history."""
    return f"{checkpoint_dir(spark).rstrip('/')}/secrets-{uuid.uuid4().hex}"


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, and all spans."""
    docs = texts.documents(spark, tables_dir)
    found = scan(docs, ledger or new_ledger(spark))
    base = [r.kind for r in RULES[:3]]
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")
    spans = F.coalesce("findings", F.array().cast(SPANS))
    count = lambda kind: F.size(F.filter(spans, lambda x: x["rule"] == kind)).cast("long").alias(f"n_{kind}")
    return with_blob(docs.select("doc_id", "text")).join(found, "blob", "left").select(
        "doc_id",
        *[count(k) for k in base],
        F.sha2(written(F.filter(spans, lambda x: x["rule"].isin(base))), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
