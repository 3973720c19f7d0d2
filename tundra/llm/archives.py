"""Write pages to WARC archives in which repeated payloads are stored once.

The headers of all pages are grouped by payload digest.  The page with the smallest id
becomes the response record; the others become revisit records that refer to it and carry
no payload.  Spark's text writer stores the records, gzipped, with the blank lines that end
a WARC record as its line separator, so any file system that Spark knows will do.  Archives
are read back record by record by their lengths, and payloads are checked against their
digests.

Defined results for unusual rows: a NULL page is an empty payload, and all empty payloads are
equal; rows that repeat both the id and the payload of a page are each a response if the page
is the first with that payload; a NULL id is never the one referred to unless no other page
has the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.common import settle
from tundra.session import fresh_output_dir
from tundra.sources.tables import load

RECORD_END = "\r\n\r\n"
HEX_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: five hex digits make four base32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), *HEX_BASE32)


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(name + ": "), value.cast("string")) for name, value in fields))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into ``folder``.  Payloads
    of fewer than ``min_bytes`` bytes are always stored in full."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    headers = settle(pages.select("page_id", "url", "digest", F.octet_length("html").alias("bytes")))
    firsts = (headers.where(F.col("bytes") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    revisits = (headers.join(firsts, "digest").where("not page_id <=> first")
                .select(F.col("page_id").alias("id"), F.col("digest").alias("same"), "first", "first_url").distinct())

    uri = lambda url: F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("html"))), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", uri(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, uri(F.col("first_url")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    records = (pages.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left")
               .withColumn("block", block)
               .select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(RECORD_END), "block").alias("value")))
    (records.write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC header, HTTP header, payload) of each record; header names in lower case."""
    fields = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    stream = gzip.GzipFile(fileobj=io.BytesIO(data))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode())
        header = fields(lines)
        http, _, payload = stream.read(int(header["content-length"])).partition(b"\r\n\r\n")
        yield header, fields(http.decode().split("\r\n")[1:]), payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda name: int(number) if (number := (name or "")[len("<urn:page:"):-1]) else None
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for header, http, payload in parse_archive(data):
                    digest = header["warc-payload-digest"].removeprefix("sha1:")
                    if header["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in {header['warc-record-id']}")
                    rows.append((page(header["warc-record-id"]), header.get("warc-target-uri"), int(http["content-length"]),
                                 digest, header["warc-type"], page(header.get("warc-refers-to"))))
                table = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the records read back."""
    folder = fresh_output_dir(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).drop("url")
