"""SimHash fingerprints of documents and a search within a Hamming radius, in SQL functions.

Terms are shingles of words.  Every occurrence of a term votes on each bit of
the fingerprint, for or against as its hash has the bit, so frequent terms
weigh more.  Votes are summed in packed lanes, eight bits of the
fingerprint to a long.

The search keeps permuted block tables: a fingerprint is cut into blocks, and
each table is keyed by some of them.  Two fingerprints within the radius agree
in enough blocks to meet in at least one table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlight.llm import texts

WORDS = 2  # longs in a fingerprint
BITS = 64 * WORDS
LANES = 0x0101010101010101
# Terms summed in one packed row; the highest lane has 7 bits below the sign.
PACKED_TERMS = 127


def term_hashes(text: Column, shingle: int = 3) -> Column:
    """One 64-bit hash for each run of ``shingle`` lower-cased words; a shorter text is one term."""
    words = F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def terms(words: Column) -> Column:
        shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - shingle + 1, F.lit(0))) for k in range(shingle)]
        joined = shifted[0]
        for other in shifted[1:]:
            joined = F.zip_with(joined, other, lambda a, b: F.xxhash64(a, b))
        return F.when(F.size(words) < shingle, F.array(F.xxhash64(words))).otherwise(joined)

    # as a variable of transform, the words are split once and not at each mention
    return F.get(F.transform(F.array(words), terms), 0)


def fingerprint(terms: DataFrame, keys: list[str], hashes: str = "hashes") -> DataFrame:
    """(keys..., print) from rows of term hashes; ``print`` is an array of longs.

    ``keys`` must be unique per row.  A bit is set if more than half of the
    votes are for it.
    """
    exploded = terms.select(*keys, F.posexplode(hashes).alias("at", "h0"))
    exploded = exploded.withColumn("chunk", F.floor(F.col("at") / PACKED_TERMS))
    hashed = [F.col("h0"), *[F.xxhash64("h0", F.lit(k)) for k in range(1, WORDS)]]
    packed = [
        F.sum(F.shiftrightunsigned(h, lane).bitwiseAND(F.lit(LANES))).alias(f"v{word}_{lane}")
        for word, h in enumerate(hashed)
        for lane in range(8)
    ]
    sums = exploded.groupBy(*keys, "chunk").agg(F.count("*").alias("n"), *packed)
    votes = lambda word, bit: F.sum(F.shiftrightunsigned(f"v{word}_{bit % 8}", bit // 8 * 8).bitwiseAND(F.lit(0xFF)))
    bits = [[F.when(2 * votes(word, bit) > F.sum("n"), F.lit(_signed(1 << bit))).otherwise(F.lit(0)) for bit in range(64)] for word in range(WORDS)]
    return sums.groupBy(*keys).agg(F.array(*[_any(b) for b in bits]).alias("print"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _any(bits: list[Column]) -> Column:
    """Bitwise OR, as a balanced tree."""
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return bits[0]


def differing_bits(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(1, WORDS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Cosine similarity of the term counts as the fingerprints estimate it, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * differing_bits(a, b) / BITS))


def hex_print(a: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(a[k]), 16, "0") for k in reversed(range(WORDS))]))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, agreeing: int = 1) -> DataFrame:
    """Every pair (query, print) of different or equal fingerprints that differ in at most ``radius`` bits.

    Both inputs have one column ``print`` with distinct values.  Fingerprints
    are cut into ``radius + agreeing`` blocks, and there is a table for each
    choice of ``agreeing`` blocks as its key; more of them make keys longer
    and tables more.
    """
    blocks = radius + agreeing
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    written = F.concat(*[F.lpad(F.bin(F.col("print")[k]), 64, "0") for k in range(WORDS)])
    block = lambda k: F.substring(written, edges[k] + 1, edges[k + 1] - edges[k])
    tables = F.array(
        *[F.xxhash64(F.lit(t), *[block(k) for k in chosen]) for t, chosen in enumerate(combinations(range(blocks), agreeing))]
    )
    left = queries.select(F.col("print").alias("query"), F.explode(tables).alias("key"))
    right = prints.select("print", F.explode(tables).alias("key"))
    close = differing_bits(F.col("query"), F.col("print")) <= radius
    return left.join(right, "key").where(close).select("query", "print").distinct()


def close_documents(prints: DataFrame, asked: Column, radius: int = 3) -> DataFrame:
    """(query, n_close): for each distinct ``print`` of the rows that are ``asked``, how many rows of ``prints`` lie within the radius."""
    distinct = prints.groupBy("print").agg(F.count(F.lit(1)).alias("n"))
    pairs = within_radius(prints.where(asked).select("print").distinct(), distinct.select("print"), radius)
    return pairs.join(distinct, "print").groupBy("query").agg(F.sum("n").alias("n_close"))


def with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, place, guest, doc_id, text, next_text) with documents in descending order of ``doc_id``.

    The document after the last one is the first.  Documents are dealt to about
    ``buckets`` ranges of ids, not all alike in size, so no task sorts them all.  The first document of
    each range also comes to the end of the range before it as a guest, where
    it is the next document of the last one.  Rows without an id come last, and
    rows that share an id are ordered by a hash of their text.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), rank.alias("rank"))
    shares = [k / buckets for k in range(1, buckets)]
    least = docs.agg(F.percentile_approx("rank", shares or [0.5], 10_000).alias("cuts"), F.max("rank").alias("top")).first()
    starts = sorted({*(least.cuts or []), *([least.top] if least.top is not None else [])}, reverse=True)
    first = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    bucket = F.aggregate(  # how many ranges start at or above the id, by binary search
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when((at + step <= len(starts)) & (F.get(first, F.least(at + step, F.lit(len(starts))) - 1) >= F.col("rank")), at + step).otherwise(at),
    )
    docs = docs.withColumn("bucket", bucket)
    before = F.when(F.col("bucket") == 1, len(starts)).otherwise(F.col("bucket") - 1)
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(0).alias("guest"))
    starts_range = F.get(first, F.col("bucket") - 1) == F.col("rank")
    seats = F.when(starts_range, F.array(own, F.struct(before.alias("bucket"), F.lit(1).alias("guest")))).otherwise(F.array(own))
    seated = docs.withColumn("seat", F.explode(seats)).select("doc_id", "rank", "text", "seat.bucket", "seat.guest")
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("rank"), F.xxhash64("text"))
    return seated.select(
        "bucket", F.row_number().over(order).alias("place"), "guest", "doc_id", "text", F.lead("text").over(order).alias("next_text")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, with their likeness.

    The edited text has its last third replaced by the beginning of the next
    document.  ``near_next`` is the likeness to that next document itself.
    ``n_close`` is how many documents, itself included, have a fingerprint that
    differs in at most three bits; it is found for ids divisible by 100 and null
    for others.
    """
    docs = texts.documents(spark, tables_dir)
    placed = with_next(docs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = F.length("text")
    changed = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - changed), F.substring(F.col("next_text"), F.lit(1), changed))
    keys = ["bucket", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    both = placed.withColumn("edited", F.when(F.col("guest") == 0, edited)).select(
        *keys[:4],
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("of"),
    )
    terms = both.where("of.text is not null").select(*keys, "of.version", term_hashes(F.col("of.text")).alias("hashes"))
    prints = fingerprint(terms, [*keys, "version"]).groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("print"))).alias("print"), F.max(F.when(F.col("version") == 1, F.col("print"))).alias("edited_print")
    )
    order = Window.partitionBy("bucket").orderBy("place")
    found = prints.withColumn("next_print", F.lead("print").over(order)).where("guest = 0")
    found = texts.saved(found.drop("bucket", "place", "guest"), "fingerprints")
    close = close_documents(found, F.col("doc_id") % 100 == 0)
    return found.join(close, found["print"] == close["query"], "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hex_print(F.col("print")).alias("fingerprint"),
        hex_print(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("n_close")).alias("n_close"),
    )
