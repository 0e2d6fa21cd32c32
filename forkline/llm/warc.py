"""WARC archives written and read by Spark, through a table of payload chunks.

Every record is one or more rows of (record, chunk number, data). A payload above the chunk size is
written as a record and its continuations, as the WARC standard has it for segmented records, so
neither writing nor reading builds a record as a whole. Records that repeat another's payload are
revisits, which keep the digest and the HTTP header but no payload.

Archives are read as text that the version line parts. So that this line starts records only, a
payload that holds it is cut inside it. Digests of payloads in several chunks are carried from chunk
to chunk.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import read_table, stored
from forkline.session import new_workspace

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
CHUNK_CHARS = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """Base32 of a hexadecimal SHA-1: five bytes at a time make eight digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunks(payload: Column, size: int) -> Column:
    """The payload in pieces of at most size characters, none of which holds the version line; one empty piece if it is empty."""
    cut = F.split(payload, r"(?<=WARC/)(?=1\.1\r\n)")
    pieces = F.flatten(F.transform(cut, lambda part: F.regexp_extract_all(part, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))))
    return F.when((F.length(payload) <= size) & ~F.contains(payload, F.lit(VERSION)), F.array(payload)).otherwise(pieces)


def archive_records(pages: DataFrame, min_revisit_bytes: int = 0, chunk_chars: int = CHUNK_CHARS, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """(record, chunk, value): the text of every record to write for pages of (page_id, url, html).

    Of pages with equal payloads of at least min_revisit_bytes bytes, that with the largest page_id
    holds the payload. Null html counts as empty; rows that repeat a page are records of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("record"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20").alias("url"), payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    held = pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("record").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(stored(held, "warc-repeats"), "digest", "left").withColumn("revisit", F.coalesce(F.col("holder") != F.col("record"), F.lit(False)))
    rows = pages.withColumn("pieces", F.when(F.col("revisit"), F.array(F.lit(""))).otherwise(chunks(F.col("payload"), chunk_chars))).drop("payload")
    rows = rows.withColumn("many", F.size("pieces")).select("*", F.posexplode("pieces").alias("chunk", "piece")).drop("pieces")

    name = lambda record: F.concat(F.lit("<urn:x-page:"), F.coalesce(record.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(key + ": "), value, F.lit("\r\n"))
    only = lambda test, text: F.when(test, text).otherwise("")
    first = F.col("chunk") == 0
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    rows = rows.withColumn("block", F.concat(only(first, http), F.col("piece")))
    value = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(first, name(F.col("record"))).otherwise(F.concat(F.lit("<urn:x-page:"), F.col("record").cast("string"), F.lit(":"), F.col("chunk").cast("string"), F.lit(">")))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        only(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest"))))),
        only(F.col("revisit"), F.concat(line("WARC-Refers-To", name(F.col("holder"))), line("WARC-Profile", F.lit(PROFILE)))),
        only(F.col("many") > 1, line("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"))),
        only(~first, line("WARC-Segment-Origin-ID", name(F.col("record")))),
        only(~first & (F.col("chunk") + 1 == F.col("many")), line("WARC-Segment-Total-Length", (F.col("size") + F.octet_length(http)).cast("string"))),
        only(first, F.lit("Content-Type: application/http; msgtype=response\r\n")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END), F.col("block"), F.lit(END),
    )
    return rows.select("record", "chunk", value.alias("value"))


def write_archives(pages: DataFrame, path: str, **options) -> None:
    """Write pages as archives, one for each partition, into a new folder.

    They are not compressed: WARC readers expect each record compressed by itself, which Spark's writers
    cannot do, and Spark can read plain archives in parts.
    """
    records = archive_records(pages, **options)
    # The writer ends each row with a line feed, which is the last character of a record.
    records.select(F.expr("left(value, length(value) - 1)").alias("value")).write.text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives that write_archives wrote to a folder: a row for each record or continuation, with its part of the payload."""
    rows = spark.read.option("lineSep", VERSION).text(path).where("value <> ''").withColumn("head", F.substring_index("value", END, 1))
    rows = rows.withColumn("block", F.expr(f"substring(value, length(head) + {len(END) + 1}, length(value) - length(head) - {2 * len(END)})"))
    head = lambda key: F.nullif(F.regexp_extract(F.concat(F.lit("\r\n"), "head"), rf"\r\n{key}: ([^\r]*)", 1), F.lit(""))
    page = lambda key: F.regexp_extract(head(key), r"<urn:x-page:(-?\d+)", 1).try_cast("long")
    http = F.substring_index("block", END, 1)
    begins = F.col("type") != "continuation"
    rows = rows.withColumn("type", head("WARC-Type")).withColumn("http", F.when(begins, http))
    return rows.select(
        F.coalesce(page("WARC-Segment-Origin-ID"), page("WARC-Record-ID")).alias("record"),
        (F.coalesce(head("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk"),
        head("WARC-Segment-Number").isNotNull().alias("segmented"),
        "type",
        F.regexp_extract(head("WARC-Payload-Digest"), "sha1:(.*)", 1).alias("digest"),
        page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract("http", r"Content-Length: (\d+)", 1).try_cast("long").alias("size"),
        F.when(begins, F.expr(f"substring(block, length(http) + {len(END) + 1})")).otherwise(F.col("block")).alias("data"),
    )


RECORDS = "record long, type string, refers_to long, size long, digest string, payload_bytes long, payload_digest string"


def digest_records(chunk_table: DataFrame) -> DataFrame:
    """One row per record, with the size and digest of the payload that was read.

    For a revisit these are the size and digest that its headers give. Payloads of several chunks
    are digested in chunk order, one chunk in memory at a time. Rows that repeat a segmented record
    give one row each, as their first chunks follow one another.
    """
    whole = chunk_table.where("not segmented")
    revisit = F.col("type") == "revisit"
    whole = whole.withColumns({
        "payload_bytes": F.when(revisit, F.col("size")).otherwise(F.octet_length("data").cast("long")),
        "payload_digest": F.when(revisit, F.col("digest")).otherwise(base32(F.sha1(F.col("data").cast("binary")))),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()], strict=True)))
        open_rows: list[dict] = []
        digest, size, last = hashlib.sha1(), 0, None

        def close() -> pa.RecordBatch:
            found = {"payload_bytes": size, "payload_digest": base64.b32encode(digest.digest()).decode()}
            return pa.RecordBatch.from_pylist([row | found for row in open_rows], schema)

        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(i)[at].as_py() for i, name in enumerate(("record", "chunk", "type", "refers_to", "size", "digest"))}
                place = (row["record"], row["chunk"])
                if row.pop("chunk") == 0:
                    if open_rows and open_rows[0]["record"] != row["record"]:
                        yield close()
                        open_rows = []
                    if not open_rows:
                        digest, size = hashlib.sha1(), 0
                    open_rows.append(row)
                if place != last:
                    data = batch.column(6)[at].as_py().encode()
                    digest.update(data)
                    size += len(data)
                last = place
        if open_rows:
            yield close()

    parts = chunk_table.where("segmented").select("record", "chunk", "type", "refers_to", "size", "digest", "data")
    parts = parts.repartition("record").sortWithinPartitions("record", "chunk").mapInArrow(run, RECORDS)
    return whole.select(*parts.columns).unionByName(parts)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into archives and report every record as it is read back."""
    path = new_workspace(spark, "warc")
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    return digest_records(read_archives(spark, path)).select(F.col("record").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
