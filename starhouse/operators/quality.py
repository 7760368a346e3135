"""Data-quality rules: each returns the violating rows (or per-key counts) as a DataFrame.

A row violates a rule only when the rule's predicate is TRUE, so comparisons
with NULL pass.  Rules over several columns of one table are evaluated in a
single scan: each row yields an array of the rules it breaks, which is exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_col(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def _explode_hits(df: DataFrame, keep: list[Column], hits: list[Column]) -> DataFrame:
    """One output row per input row and TRUE hit; ``hits`` are structs that are NULL when not hit."""
    return df.select(*keep, F.explode(F.array_compact(F.array(*hits))).alias("_hit"))


def row_counts(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per table: rows before and after a load that must keep every row, and whether they agree."""
    parts = [
        b.agg(F.count(F.lit(1)).alias("bronze_rows")).crossJoin(s.agg(F.count(F.lit(1)).alias("silver_rows")))
        .select(F.lit(name).alias("table_name"), "bronze_rows", "silver_rows",
                (F.col("bronze_rows") == F.col("silver_rows")).alias("same"))
        for name, b, s in pairs
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(df: DataFrame, table: str, key: str, report_null: bool = False) -> DataFrame:
    """Key values carried by more than one row; optionally one (NULL, 0) row when any key is NULL."""
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") > 1)
           .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows"))
    if not report_null:
        return dup
    null_row = (df.where(F.col(key).isNull()).limit(1)
                .select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
                        F.lit(0).cast("long").alias("rows")))
    return dup.unionByName(null_row)


def missing_values(df: DataFrame, table: str, cols: list[str], where: Column | None = None,
                   record: Column | None = None) -> DataFrame:
    """Rows with a NULL among ``cols`` (optionally only rows matching ``where``), naming the NULL columns."""
    rows = df if where is None else df.where(where)
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (rows.select(F.lit(table).alias("table_name"),
                        (record if record is not None else _first_col(df)).alias("record_id"),
                        missing.alias("missing_columns"))
            .where(F.col("missing_columns") != ""))


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL count of every column, with the table's row count, from one aggregation pass."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(df.columns)])
    return (agg.select(F.lit(table).alias("table_name"), F.inline(cells), F.col("_total").alias("total_rows")))


def out_of_range(df: DataFrame, table: str, rules: list[tuple[str, str]], record: Column | None = None) -> DataFrame:
    """Values breaking ``(column, rule)`` rules, rule being 'positive' (> 0) or 'non_negative' (>= 0)."""
    hits = []
    for c, rule in rules:
        bad = F.col(c) <= 0 if rule == "positive" else F.col(c) < 0
        hits.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))))
    return (_explode_hits(df, [F.lit(table).alias("table_name"),
                               (record if record is not None else _first_col(df)).alias("record_id")], hits)
            .select("table_name", "_hit.column_name", "record_id", "_hit.value"))


def non_positive_except(df: DataFrame, col: str, type_col: str, exempt: list[str]) -> DataFrame:
    """Rows whose ``col`` is at most 0 and whose non-NULL ``type_col`` is not exempt."""
    return df.where((F.col(col) <= 0) & F.col(type_col).isNotNull() & ~F.col(type_col).isin(exempt))


def broken_order(df: DataFrame, table: str, record: str, cols: list[str], where: Column | None = None,
                 all_pairs: bool = True) -> DataFrame:
    """Rows whose earlier column is strictly later than a later one, one row per broken pair.

    With ``all_pairs`` every ordered pair is checked, else only consecutive ones.
    """
    rows = df if where is None else df.where(where)
    pairs = ([(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]] if all_pairs
             else list(zip(cols, cols[1:])))
    hits = [F.when(F.col(a) > F.col(b), F.struct(F.lit(f"{a}>{b}").alias("rule"))) for a, b in pairs]
    return (_explode_hits(rows, [F.lit(table).alias("table_name"), F.col(record).alias("record_id")], hits)
            .select("table_name", "record_id", "_hit.rule"))


def untrimmed(df: DataFrame, table: str, record: str, cols: list[str]) -> DataFrame:
    """Values whose leading or trailing U+0020 spaces would be removed by trimming."""
    hits = [F.when(F.trim(F.col(c)) != F.col(c),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in cols]
    return (_explode_hits(df, [F.lit(table).alias("table_name"), F.col(record).alias("record_id")], hits)
            .select("table_name", "_hit.column_name", "record_id", "_hit.value"))


def orphans(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` equals no non-NULL ``ref_col``.

    Unlike ``NOT IN``, a NULL in the reference hides nothing.
    """
    keys = ref.select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    rows = df.where(F.col(col).isNotNull())
    return rows.join(keys, rows[col] == keys["_ref"], "left_anti")


def repairable_keys(df: DataFrame, key: str, value: str, ref: DataFrame, ref_key: str, ref_value: str) -> DataFrame:
    """Distinct keys of rows whose value is unknown to ``ref`` although their key is known there."""
    unknown = orphans(df, value, ref, ref_value)
    known = ref.select(F.col(ref_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return unknown.join(known, unknown[key] == known["_k"], "left_semi").select(key).distinct()


def key_fanout(df: DataFrame, table: str, key: Column) -> DataFrame:
    """Non-NULL key values carried by several rows, with rows and distinct whole rows per key.

    Rows are told apart by a 64-bit hash, so only keys and hashes are shuffled, and
    identical copies are first collapsed to (hash, copies).  The hash covers which
    columns are NULL, since hashing skips NULLs.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    variants = (df.select(key.alias("_key"), row.alias("_row"))
                .where(F.col("_key").isNotNull())
                .groupBy("_key", "_row").agg(F.count(F.lit(1)).alias("_copies")))
    return (variants.groupBy("_key").agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.col("_key").alias("key_value"), "rows", "variants"))
