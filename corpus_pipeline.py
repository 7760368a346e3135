"""Turn a crawl's documents into encoded training text, stage by stage.

Every stage takes the session, the documents that the stage before kept, and the folder with the other tables, and
returns the documents it keeps.  Between stages the documents are written as Parquet and read again, so a stage can be
repeated on its own and a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import decontaminate, near_copies, pieces, private_data, quality
from starhouse.llm.queries import EXAMPLE_KEY, table
from starhouse.llm.staging import stage


def rows_with(found: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The original columns of ``found.row`` with ``text`` in place of the old one and ``n_chars`` to match it."""
    new = {"text": text, "n_chars": F.length(text).cast(dict(found.select("row.*").dtypes).get("n_chars", "int"))}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the rated ones, does not expect to be good."""
    graded = quality.select_good(docs, table(spark, sf_dir, "labels"))
    return graded.where("selected").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of exact and near copies keep the row with the smallest ``doc_id``; keep repeated rows once.

    Rows are told apart by an id of their own, so a ``doc_id`` may be null or belong to several texts.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "rows")
    groups = near_copies.group_near_copies(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("row_id"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"))
    # Texts without words are in no group; only those repeated with their id are copies.
    wordless = lambda c: F.when(F.col("group").isNull(), c)
    ids = rows.select("row_id", "row.doc_id", F.xxhash64("row.text").alias("text_hash"))
    members = stage(groups.join(ids, "row_id").select("row_id", "doc_id", "group", wordless(F.col("doc_id")).alias("own_id"),
                                                      wordless(F.col("text_hash")).alias("own_text")), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    kept = members.groupBy("group", "own_id", "own_text").agg(first.alias("row_id")).select("row_id")
    copies = stage(members.select("row_id").join(kept, "row_id", "left_anti"), "copies")
    return rows.join(copies, "row_id", "left_anti").select("row.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop those that consist mostly of them."""
    found = decontaminate.remove_passages(docs, table(spark, sf_dir, "benchmark"))
    return rows_with(found, docs.columns, F.col("text"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return rows_with(private_data.replace_private_data(docs, EXAMPLE_KEY), docs.columns, F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``pieces``."""
    encoded = pieces.encode(docs)
    return encoded.select("row.*", F.col("pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("private data", replace_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
