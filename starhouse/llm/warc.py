"""Write web archives (WARC) from tasks, and read them back in parallel without trusting record marks.

A record begins with the line ``WARC/1.0``, but a payload may hold that line too, for instance a page
about archives.  Readers that split a file at every mark would take such text for records.  Here tasks
split the archives at the marks, and each piece names the offset at which its record ends and the next
one must begin.  Only pieces that this chain reaches from the start of the file are records; all others
are payload.

The chain is followed in two steps.  Within one split of a file, a task finds for each piece where the
chain leaves the split.  Between splits, pointer jumping doubles the length of known hops every round,
so a file of many splits takes few rounds and no task follows a whole file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .staging import stage

MARK = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
#: Payloads of fewer bytes are always stored, as a revisit record would save nothing.
SMALLEST_REVISIT = 100


def with_revisits(payloads: DataFrame, record_id: str, payload: str, at_least: int = SMALLEST_REVISIT) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``refers_to``: the smallest ``record_id`` with an equal payload, if not its own.

    ``refers_to`` is null for payloads under ``at_least`` bytes and for the record with the smallest id.
    Rows repeated with that same id all keep their payload; a null id never counts as the smallest.
    """
    described = payloads.withColumns({"digest": F.sha2(payload, 256), "bytes": F.octet_length(payload).cast("long")})
    repeats = (described.where(F.col("bytes") >= at_least).groupBy("digest")
               .agg(F.min(record_id).alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written first, so that Spark knows its size and, if it is small, sends it to the payloads instead of moving them.
    joined = described.join(stage(repeats, "repeated-payloads"), "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col(record_id)), F.col("first_id"))).drop("first_id")


def record_text(record_id: Column, uri: Column, payload: Column, size: Column, digest: Column,
                refers_to: Column, date: str) -> Column:
    """One response or revisit record without its closing blank lines."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = refers_to.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", size.cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(payload))
    name = lambda i: F.concat(F.lit("<urn:record:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit(MARK), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(record_id)), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\x00-\x20]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.when(revisit, F.concat(line("WARC-Refers-To", name(refers_to)), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", uri: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row to new archive files in the folder ``path``, one file per task.

    Of rows with equal payloads of 100 bytes or more, the one with the smallest id is stored and the others
    refer to it.  A null payload is written as an empty one.  ``record_id`` must not contain line breaks.
    """
    rows = pages.select(F.col(record_id).alias("id"), F.col(uri).alias("uri"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = with_revisits(rows, "id", "payload")
    text = record_text(*(F.col(c) for c in ("id", "uri", "payload", "bytes", "digest", "refers_to")), date)
    rows.select(text.alias("value")).write.option("lineSep", GAP).text(path)


def header(head: Column, name: str) -> Column:
    """The value of a header line, null without one."""
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def pieces_of(spark: SparkSession, path: str) -> DataFrame:
    """What lies between record marks, with its place: file, split of the file, and order in the split."""
    read = spark.read.option("lineSep", MARK).text(path)
    head = F.substring_index("value", GAP, 1)
    length = F.expr("try_cast(length AS BIGINT)")
    return (read.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("turn"), "value", header(head, "Content-Length").alias("length"))
            .select("file", "split", "turn", "value", F.octet_length("value").cast("long").alias("bytes"),
                    (F.octet_length(head) + len(MARK) + 2 * len(GAP) + length).alias("span")))


def with_offsets(pieces: DataFrame) -> DataFrame:
    """Add ``at``, the offset of the mark before each piece, and ``next``, where its record says that it ends."""
    size = F.col("bytes") + len(MARK)
    splits = pieces.groupBy("file", "split").agg(F.sum(size).alias("size"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "split").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    placed = (pieces.select("file", "split", "turn", "bytes", "span", F.coalesce(F.sum(size).over(inside), F.lit(0)).alias("inner"))
              .join(splits, ["file", "split"]).withColumn("at", F.col("base") + F.col("inner") - len(MARK)))
    return placed.where("at >= 0").select("file", "split", "turn", "bytes", "at", (F.col("at") + F.col("span")).alias("next"))


def _successors(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """For pieces sorted by offset, the position of each one's successor among them; its own where there is none."""
    found = np.minimum(np.searchsorted(at, following), len(at) - 1)
    return np.where(at[found] == following, found, np.arange(len(at)))


def chain_exits(split: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each piece leaves its split."""
    split = split.sort_values("at")
    at, following = split["at"].to_numpy(), split["next"].fillna(-1).to_numpy(np.int64)
    jump = _successors(at, following)
    while not np.array_equal(jump, further := jump[jump]):
        jump = further
    return pd.DataFrame({"file": split["file"], "at": at, "exit": following[jump]})


def chain_members(split: pd.DataFrame) -> pd.DataFrame:
    """The pieces on the chain from the split's entry."""
    split = split.sort_values("at")
    at, following = split["at"].to_numpy(), split["next"].fillna(-1).to_numpy(np.int64)
    on_chain, jump = at == split["entry"].to_numpy(), _successors(at, following)
    while True:
        on_chain[jump[on_chain]] = True
        if np.array_equal(jump, further := jump[jump]):
            return split.drop(columns="entry")[on_chain]
        jump = further


def reached_records(pieces: DataFrame) -> DataFrame:
    """The pieces with offsets (as ``with_offsets`` gives them) that the record chain of their file reaches."""
    exits = pieces.groupBy("file", "split").applyInPandas(chain_exits, "file string, at long, exit long")
    exits = stage(exits, "chain-exits")
    entries = exits.where("at = 0").select("file", "at")
    # Only pieces where some chain enters a split matter between splits.
    hops = exits.join(exits.select("file", F.col("exit").alias("at")).union(entries).distinct(), ["file", "at"])
    landings = exits.select("file", F.col("at").alias("exit"))
    hops = stage(hops.join(landings, ["file", "exit"], "left_semi").select("file", "at", "exit"), "hops")
    while not hops.isEmpty():
        entries = stage(entries.union(entries.join(hops, ["file", "at"]).select("file", "exit")).distinct(), "entries")
        onward = hops.select("file", F.col("at").alias("exit"), F.col("exit").alias("end"))
        hops = stage(hops.join(onward, ["file", "exit"]).select("file", "at", F.col("end").alias("exit")), "hops")
    entered = pieces.join(entries, ["file", "at"]).select("file", "split", F.col("at").alias("entry"))
    return (pieces.join(entered, ["file", "split"]).groupBy("file", "split")
            .applyInPandas(chain_members, pieces.schema))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the archives in ``path``: ``record_id``, ``type``, ``uri``, ``refers_to``, ``digest``,
    ``payload_bytes`` and ``payload``.

    ``digest`` and ``payload_bytes`` describe the full payload; for revisits they come from the record's
    headers and ``payload`` is null.  A file that does not begin with a record has none, and a record
    whose end lies behind the end of its file is left out with all that would follow it.
    """
    pieces = stage(pieces_of(spark, path), "pieces", compression="gzip")
    placed = stage(with_offsets(pieces), "places")
    reached = stage(reached_records(placed), "records")
    whole = F.col("next") == F.col("at") + F.col("bytes") + len(MARK)
    # Few pieces are anything but a whole record.  Written first, those few are sent to the payloads, which stay in place.
    place = ["file", "split", "turn"]
    apart = stage(pieces.select(*place).join(reached.where(whole).select(*place), place, "left_anti"), "other-pieces")
    records = pieces.join(apart, place, "left_anti").select("value")
    others = placed.join(apart, place, "left_semi")
    # The pieces of a record that holds marks lie between its offset and its end.
    split_up = reached.where(~whole).select("file", "at", F.col("at").alias("start"), F.col("next").alias("end"))
    spans = Window.partitionBy("file").orderBy("at")
    owned = (others.select(*place, "at", "bytes").join(split_up, ["file", "at"], "left")
             .select(*place, "at", "bytes", F.last("start", True).over(spans).alias("owner"),
                     F.last("end", True).over(spans).alias("end")).where("at < end"))
    owned = stage(owned, "owned-pieces")
    joined = (owned.join(pieces.select(*place, "value"), place).groupBy("file", "owner", "end")
              .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"),
                   F.sum(F.col("bytes") + len(MARK)).alias("size"))
              .where("end = owner + size").select(F.array_join("parts.value", MARK).alias("value")))
    return parsed(records.union(joined))


def parsed(records: DataFrame) -> DataFrame:
    """Split record texts (``value``, without the mark) into headers and payload."""
    head = F.substring_index("value", GAP, 1)
    rows = records.select(head.alias("head"), F.expr(f"substring(value, length(substring_index(value, '{GAP}', 1)) + {len(GAP) + 1})").alias("block"))
    http = F.substring_index("block", GAP, 1)
    body = F.expr(f"substring(block, length(substring_index(block, '{GAP}', 1)) + {len(GAP) + 1}, "
                  f"length(block) - length(substring_index(block, '{GAP}', 1)) - {2 * len(GAP)})")
    name = lambda header_name: F.regexp_extract(header(F.col("head"), header_name), r"^<urn:record:(.*)>$", 1)
    rows = rows.select(name("WARC-Record-ID").alias("record_id"), header(F.col("head"), "WARC-Type").alias("type"),
                       header(F.col("head"), "WARC-Target-URI").alias("uri"), name("WARC-Refers-To").alias("refers_to"),
                       F.regexp_extract(header(F.col("head"), "WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("stated"),
                       header(http, "Content-Length").cast("long").alias("stated_bytes"), body.alias("body"))
    stored = F.col("type") == "response"
    return rows.select("record_id", "type", "uri", "refers_to",
                       F.when(stored, F.sha2("body", 256)).otherwise(F.col("stated")).alias("digest"),
                       F.when(stored, F.octet_length("body").cast("long")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
                       F.when(stored, F.col("body")).alias("payload"))
