"""SimHash fingerprints of documents, and search for fingerprints within a Hamming radius.

Every word of a text votes with the hash of the run of up to five words that it begins, so a run
weighs as much as it occurs; the sign of the votes on each of 64 positions is the fingerprint (Charikar
2002).  Two texts that share most runs agree in most positions, unrelated ones in about half.

The votes on two positions travel in one 64-bit sum, 32 bits each.  Words are counted where their
text lies, and only 32 sums per text are shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE = 5
BITS = 64
TWO_LANES = 0x0000000100000001


def run_hashes(text: Column) -> Column:
    """For each word of a text, the hash of the run of up to five words from there on; none without words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # An array of the one array of hashes: a lambda's argument is computed once, not again for each word.
    hashed = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return F.get(F.transform(hashed, lambda all_of: F.transform(
        all_of, lambda h, i: F.xxhash64(h, *(F.get(all_of, i + k) for k in range(1, SHINGLE))))), F.lit(0))


def fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """The fingerprint (a signed 64-bit integer) of column ``text`` for each distinct combination of ``keys``.

    Texts without words have the fingerprint 0.
    """
    votes = texts.select(*keys, F.explode_outer(run_hashes(F.col(text))).alias("h"))
    lanes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(TWO_LANES))).alias(f"v{i}") for i in range(BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.count("h").alias("n"), *lanes)

    def sign(i: int) -> Column:
        lane = F.col(f"v{i % 32}")
        count = F.shiftrightunsigned(lane, 32) if i >= 32 else lane.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(count * 2 > F.col("n"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))

    bits = sign(0)
    for i in range(1, BITS):
        bits = bits.bitwiseOR(sign(i))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def with_next(rows: DataFrame, order: str, ties: list[str], following: dict[str, str]) -> DataFrame:
    """Add, from the next row by ``order`` (an integer, null first; then ``ties``), the columns that ``following`` maps to new names.

    The last row is followed by the first.  Rows are dealt to ranges of ``order`` with about equally many
    rows; the first row of each range is copied into the range before, so no window spans the table.
    """
    spark = rows.sparkSession
    none = -2 ** 63
    key = F.coalesce(F.col(order).cast("long"), F.lit(none))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    known = rows.select(key.alias("k")).where(F.col("k") > none)
    cuts = sorted(set(known.approxQuantile("k", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    cuts = F.lit(cuts) if cuts else F.array().cast("array<double>")
    ranged = rows.withColumn("_k", key).withColumn("_range", F.size(F.filter(cuts, lambda c: c <= F.col("_k"))))
    starts = ranged.groupBy("_range").agg(F.min("_k").alias("k")).orderBy("_range").collect()  # a row per range
    if not starts:
        return rows.select("*", *(F.col(c).alias(n) for c, n in following.items()))
    places = [r["_range"] for r in starts]
    first_at = F.array_position(F.array(*[F.lit(r["k"]).cast("long") for r in starts]), F.col("_k"))
    before = F.get(F.lit([places[-1], *places[:-1]]), (first_at - 1).cast("int"))
    copies = F.array(F.struct(F.col("_range").alias("part"), F.lit(0).alias("lap"), F.lit(False).alias("copy")),
                     F.when(first_at > 0, F.struct(before.alias("part"), (first_at == 1).cast("int").alias("lap"),
                                                   F.lit(True).alias("copy"))))
    dealt = ranged.withColumn("_to", F.explode(F.filter(copies, lambda c: c.isNotNull())))
    turn = Window.partitionBy("_to.part").orderBy("_to.lap", "_to.copy", "_k", *ties)
    led = dealt.select("*", *(F.lead(c).over(turn).alias(n) for c, n in following.items()))
    return led.where(~F.col("_to.copy")).drop("_k", "_range", "_to")


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The keys under which a fingerprint is filed: each choice of ``blocks - radius`` of its blocks of bits.

    Fingerprints that differ in at most ``radius`` bits agree in at least one choice, for at most
    ``radius`` blocks hold a difference.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    tables = []
    for t, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        mask = mask - (1 << 64) if mask >> 63 else mask
        tables.append(F.struct(F.lit(t).alias("table"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*tables)


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a distinct query ``fingerprint`` and a distinct ``near`` one of ``prints`` within ``radius`` bits.

    Equal fingerprints count once on either side, so copies do not multiply; a query that is itself
    among ``prints`` finds itself at ``distance`` 0.
    """
    filed = prints.select(F.col("fingerprint").alias("near")).where("near IS NOT NULL").distinct()
    filed = filed.select("near", F.explode(block_keys(F.col("near"), radius, blocks)).alias("key"))
    asked = queries.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    asked = asked.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius, blocks)).alias("key"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    return (asked.join(filed, "key").withColumn("distance", distance).where(F.col("distance") <= radius)
            .select("fingerprint", "near", "distance").distinct())
