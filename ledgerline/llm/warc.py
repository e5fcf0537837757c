"""Web archives (WARC 1.1) of pages, written and read by Spark.

A capture is a transaction of three records: the request, the response (or a
revisit that refers to an earlier response with the same payload) and metadata.
The latter two name the response in ``WARC-Concurrent-To``; reading joins them
on it into one nested row.  Spark's text source writes and reads the records,
so archives may lie in any store and large ones are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import materialize, work_folder

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Payloads from this size on are stored once.
LEAST_REVISIT = 0
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write digests: each 10 hexadecimal digits are 8 of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, date: str, block: Column, *fields: Column) -> Column:
    """A record without its closing line ends; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = F.concat_ws("\r\n", F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"WARC-Date: {date}"), *fields, F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(F.lit(VERSION), head, F.lit(END), block)


def _id(kind: str, page_id: Column) -> Column:
    """An id for a page and its payload, as pages with equal ids can have different payloads."""
    code = F.md5(F.concat(F.lit(f"{kind} "), page_id.cast("string"), F.lit(" "), F.col("digest")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, least: int = LEAST_REVISIT, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) of each row as three records.

    Of the pages with equal payloads of at least ``least`` bytes, the one with the smallest id holds it and the others revisit that one.  ``date`` is the capture time of all records, as pages have none."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20").alias("url"), payload.alias("payload"), F.octet_length(payload).alias("size"), base32_sha1(payload.cast("binary")).alias("digest"))
    digests = materialize(pages.filter(F.col("size") >= least).select("page_id", "digest"), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = materialize(digests.join(first, "digest").filter("page_id <> first").select("page_id", "digest", "first").distinct(), "revisits")
    pages = pages.join(revisits, ["page_id", "digest"], "left")

    # a payload that holds the mark between records is parted there by chunked transfer coding
    chunks = F.transform(F.split("payload", r"(?<=WA)(?=RC/1\.1\r\n)"), lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n")))
    parted = F.col("payload").contains(VERSION)
    ok = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    plain = F.concat(F.lit(f"{ok}Content-Length: "), F.col("size"), F.lit(END))
    full = F.when(parted, F.concat(F.lit(f"{ok}Transfer-Encoding: chunked{END}"), F.array_join(chunks, ""), F.lit(f"0{END}"))).otherwise(F.concat(plain, "payload"))
    again, own = F.col("first").isNotNull(), _id("response", F.col("page_id"))
    target = F.concat(F.lit("WARC-Target-URI: "), "url")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), own)
    records = F.array(
        _record("request", _id("request", F.col("page_id")), date, F.concat(F.lit("GET "), "url", F.lit(f" HTTP/1.1{END}")), target, concurrent, F.lit("Content-Type: application/http;msgtype=request")),
        _record(
            F.when(again, "revisit").otherwise("response"), own, date, F.when(again, plain).otherwise(full), target, F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
            F.when(again, F.concat(F.lit("WARC-Refers-To: "), _id("response", F.col("first")))), F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")), F.lit("Content-Type: application/http;msgtype=response"),
        ),
        _record("metadata", _id("metadata", F.col("page_id")), date, F.concat(F.lit("page_id: "), F.col("page_id"), F.lit("\r\n")), target, concurrent, F.lit("Content-Type: application/warc-fields")),
    )
    pages.select(F.explode(records)).write.option("lineSep", END).text(path)


def _field(text: str, name: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"(?im)^{name}: *(.*?)\r?$", 1), F.lit(""))


def _unchunked(body: Column) -> Column:
    """The payload of a chunked body."""

    def step(s: Column, _: Column) -> Column:
        size = F.substring_index(F.decode(F.substring(s["rest"], 1, 16), "ISO-8859-1"), "\r\n", 1)
        n = F.conv(size, 16, 10).cast("int")
        at = F.length(size) + 3
        return F.when(n > 0, F.struct(F.substr(s["rest"], at + n + 2).alias("rest"), F.concat(s["out"], F.substr(s["rest"], at, n)).alias("out"))).otherwise(s)

    marks = F.size(F.split(F.decode(body, "ISO-8859-1"), "\r\n"))
    return F.aggregate(F.sequence(F.lit(1), marks), F.struct(body.alias("rest"), F.lit(b"").alias("out")), step, lambda s: s["out"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives at ``path``: their main fields, ``http`` (header lines) and ``payload``."""
    lines = spark.read.option("lineSep", VERSION).text(path).filter("value <> ''")
    rows = lines.withColumn("head", F.substring_index("value", END, 1))
    block = F.substr(F.col("value").cast("binary"), F.octet_length("head") + 5, _field("head", "Content-Length").cast("int"))
    rows = rows.select(
        *(_field("head", name).alias(alias) for name, alias in (("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Concurrent-To", "concurrent_to"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "url"), ("WARC-Payload-Digest", "digest"))),
        block.alias("block"),
    )
    rows = rows.withColumn("http", F.when(F.col("type") != "metadata", F.substring_index(F.decode("block", "ISO-8859-1"), END, 1)))
    body = F.substr("block", F.length("http") + 5)
    return rows.withColumn("payload", F.when(F.col("type") == "response", F.when(F.col("http").contains("Transfer-Encoding: chunked"), _unchunked(body)).otherwise(body)))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: ``page_id``, ``request``, ``response`` and ``metadata``.

    ``response`` tells the payload's size and digest for revisits too, and in ``refers_to`` the page that holds it.  Repeated captures come back as often as they were written."""
    records = read_records(spark, path)
    answers = records.filter("type in ('response', 'revisit')").select(
        "record_id", "type", "url", "refers_to", "payload",
        F.when(F.col("type") == "response", F.octet_length("payload")).otherwise(_field("http", "Content-Length").cast("int")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "response", base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
    )
    requests = records.filter("type = 'request'").select(F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "http").alias("request")).dropDuplicates(["record_id"])
    page_id = _field("fields", "page_id").cast("long")
    metadata = records.filter("type = 'metadata'").withColumn("fields", F.decode("block", "UTF-8")).select(F.col("concurrent_to").alias("record_id"), page_id.alias("page_id"), F.struct(F.col("record_id").alias("id"), "fields").alias("metadata")).dropDuplicates(["record_id"])
    held = metadata.select(F.col("record_id").alias("held"), F.col("page_id").alias("refers_to_page"))
    # most captures refer to none; a key of their own, which nothing matches, deals them out evenly
    target = F.coalesce("refers_to", F.concat(F.lit("none "), "record_id"))
    return (
        answers.join(requests, "record_id", "left").join(metadata, "record_id", "left").join(held, target == F.col("held"), "left")
        .select("page_id", "request", F.struct("record_id", "type", "url", "payload", "payload_bytes", "payload_digest", F.col("refers_to_page").alias("refers_to")).alias("response"), "metadata")
    )


def page_archive(spark, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    path = work_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_captures(spark, path).select("page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"), "response.refers_to")
