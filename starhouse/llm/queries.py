"""The operators of this package applied to whole tables.

Each query takes a session and the folder holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.session import scratch_path

from . import bottom_k, collocations, decontaminate, hard_negatives as negatives, language, licenses, near_copies, pieces, private_data, quality, simhash, url_filter, warc
from .staging import stage


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document and of an edited copy, with their likeness to each other and to the next document.

    The edited copy has its last half replaced by the beginning of the next document by ``doc_id``.
    ``n_close`` counts the other fingerprints in the table within three bits of the document's own.
    """
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs = simhash.with_next(docs, "doc_id", ["n_chars", "text"], {"text": "next_text"})
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "text", edited.alias("edited"))
    docs = docs.withColumn("edited_sha256", F.sha2("edited", 256))
    sides = F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("text")),
                    F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))
    keys = ["row", "doc_id", "n_chars", "edited_sha256"]
    texts = docs.select(*keys, F.inline(sides))
    found = simhash.fingerprints(texts, "text", [*keys, "edited"])
    found = stage(found.groupBy(*keys).agg(
        F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint")), "fingerprints")
    close = (simhash.within_radius(found, found).groupBy("fingerprint")
             .agg((F.count("*") - 1).alias("n_close")))
    found = simhash.with_next(found, "doc_id", ["n_chars", "fingerprint"], {"fingerprint": "next_fingerprint"})
    own = F.col("fingerprint")
    return found.join(close, "fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", simhash.as_hex(own).alias("fingerprint"),
        simhash.as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        simhash.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        simhash.likeness(own, F.col("next_fingerprint")).alias("near_next"), "n_close")


#: Sites and sections to keep out of a crawl, and the exceptions to keep in: host, path, verdict.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by the crawl rules and by its redirect aliases."""
    pages = table(spark, root, "pages")
    return url_filter.filter_urls(pages, url_filter.rules_table(pages, CRAWL_RULES)).drop("alias_blocked")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store every crawled page in web archives, then describe the records read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, root, "pages").select("page_id", "url", "html"), path)
    return warc.read_archives(spark, path).select(
        F.expr("try_cast(record_id AS BIGINT)").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.expr("try_cast(refers_to AS BIGINT)").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["first"]).cast("long")
    return found.select(
        "row.doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of exact and near copies that each document belongs to."""
    return near_copies.group_near_copies(table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs)).select("row.doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").alias("text"))


#: For trying the operator out; surrogates are only as safe as their key, so real data needs a secret one.
EXAMPLE_KEY = "example key, not a secret"


def documents_with_surrogates(spark: SparkSession, root: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return private_data.replace_private_data(docs, key).select("row.doc_id", "text", "entities")


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of every document, the probability that it is good, and whether to keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality.select_good(docs, table(spark, root, "labels")).select("row.doc_id", "expected_grade", "good", "selected")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them; the others are marked as held out."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    learned = docs.where(~held_out).select("text", "lang")
    return language.identify(docs.select("doc_id", "text"), learned).select(
        F.col("row.doc_id").alias("doc_id"), held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def sketched_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, found by sketches of its four-word runs, and whether to keep it for its group."""
    groups = bottom_k.group_by_sketches(table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector and each of its five best positives, the best vectors of other labels that score nearly as high.

    Every seventh vector counts under the next label, so that labels and directions differ somewhere.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"),
                                                   negatives.integer_vector("embedding", 256).alias("vector"))
    return negatives.mine_hard_negatives(rows, lambda vec_id: vec_id % 100 == 0)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep most closely together."""
    return collocations.mine_collocations(table(spark, root, "documents").select("lang", "text"))
