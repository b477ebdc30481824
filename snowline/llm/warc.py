"""A content-addressed web archive: WARC record headers beside payloads stored once.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct payload
under its SHA-256 digest; ``records`` holds the exact header block of every record, the HTTP
header before its payload, and the digest of the payload. Original records come back by joining
the two. A record whose payload
is at least ``REVISIT_BYTES`` long and equals that of another record is a ``revisit`` that
refers to the record with the largest id; all other records are ``response``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.llm.shared import stored

REVISIT_BYTES = 1000
NEWLINE = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(record_id: Column, sha1: Column) -> Column:
    """A record's own address; without an id it is named for its payload."""
    return F.coalesce(F.concat(F.lit("urn:page:"), record_id.cast("string")), F.concat(F.lit("urn:sha1:"), sha1))


def http_header(size: Column) -> Column:
    """The answer's header before a payload of ``size`` bytes."""
    return F.concat(F.lit(f"HTTP/1.1 200 OK{NEWLINE}Content-Type: text/html; charset=utf-8{NEWLINE}Content-Length: "), size.cast("string"), F.lit(NEWLINE * 2))


def header_block(record_id: Column, url: Column, kind: Column, refers_to: Column, size: Column, sha1: Column, date: str) -> Column:
    """A record's header lines, each ended by CRLF. Line breaks in an address are percent-encoded.

    A page without an address is archived under that of its record.
    """
    address = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE))
    named = lambda uri: F.concat(F.lit("<"), uri, F.lit(">"))
    revisit = kind == "revisit"
    return F.concat(
        F.lit(f"WARC/1.1{NEWLINE}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", named(record_uri(record_id, sha1))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.when(address != "", address).otherwise(record_uri(record_id, sha1))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", named(record_uri(refers_to, sha1))))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.octet_length(http_header(size)) + F.when(revisit, F.lit(0)).otherwise(size)).cast("string")),
    )


def header_value(header: Column, name: str) -> Column:
    """A header line's value; null where the line is missing."""
    found = F.regexp_extract(header, f"(?:^|\n){name}: ([^\r]*)\r", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html", date: str | None = None) -> None:
    """Write one record per row of ``pages`` into ``folder`` (a null payload is empty).

    Digests travel instead of payloads: the rows of each digest are counted first, then the
    row that keeps the payload is found by its id. Rows with equal id and payload are both
    kept as records. ``date`` is the time of the capture, as ``2020-01-31T12:00:00Z`` (default:
    now). Owners of shared payloads are stored before records are joined to them, so that the
    join can split a payload that very many pages have.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.encode(F.coalesce(F.col(payload).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(record_id).cast("long").alias("record_id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    digested = rows.select("record_id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("size"))
    owners = stored(digested.groupBy("digest").agg(F.max("record_id").alias("owner"), F.count("*").alias("n")), "owners")
    kept = rows.withColumn("digest", F.sha2("payload", 256)).join(owners.select(F.col("digest").alias("owned"), "owner"), (F.col("digest") == F.col("owned")) & F.col("record_id").eqNullSafe(F.col("owner")), "left_semi")
    kept.dropDuplicates(["digest"]).select("digest", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")

    revisit = (F.col("size") >= REVISIT_BYTES) & (F.col("record_id").isNull() | (F.col("record_id") != F.col("owner"))) & F.col("owner").isNotNull()
    typed = digested.join(owners.where("n > 1").drop("n"), "digest", "left").withColumn("kind", F.when(revisit, "revisit").otherwise("response"))
    header = header_block(F.col("record_id"), F.col("url"), F.col("kind"), F.col("owner"), F.col("size"), F.col("sha1"), date)
    typed.select(header.alias("header"), http_header(F.col("size")).alias("http_header"), "digest").write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: both headers, verified payload and the fields of the record's header.

    A payload whose bytes no longer match its SHA-256 digest fails the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    payloads = payloads.select(
        F.when(intact, F.col("digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    header = F.col("header")
    number = lambda name: F.regexp_extract(header_value(header, name), "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    url = header_value(header, "WARC-Target-URI")
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest").select(
        "header", "http_header", "payload", "payload_bytes", "payload_digest",
        number("WARC-Record-ID").alias("record_id"), header_value(header, "WARC-Type").alias("record_type"),
        F.when(F.concat(F.lit("<"), url, F.lit(">")) != header_value(header, "WARC-Record-ID"), url).alias("url"), number("WARC-Refers-To").alias("refers_to"),
    )


def record_bytes(records: DataFrame) -> Column:
    """A record of ``read_archive`` as it stands in a WARC file; revisits hold the HTTP header alone."""
    payload = F.when(records["record_type"] == "revisit", F.lit(b"")).otherwise(records["payload"])
    return F.concat(F.encode(records["header"], "UTF-8"), F.lit(NEWLINE.encode()), F.encode(records["http_header"], "UTF-8"), payload, F.lit((NEWLINE * 2).encode()))
