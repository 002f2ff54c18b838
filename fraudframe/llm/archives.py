"""Web archives (WARC 1.1) in which every payload is stored once.

Records' headers are shuffled by payload digest. Of equal payloads one is a
response; the others become revisit records that refer to it and carry no
payload. All headers are written afresh.

Archives are text files of whole records, written and read by Spark itself, so
they can lie in any store. Each header block starts with the version line and
the id of this archive's description record, a random one made for the run. No
payload can hold it, which makes it a safe mark to split files at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.session import broadcast_if_small, materialize

FEW_REVISITS = 500_000
END = "\r\n"
GAP = END + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a string's UTF-8 bytes."""
    digest = F.sha1(payload.cast("binary"))
    parts = (F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``records`` with payload_bytes, payload_digest, record_type and refers_to.

    Of records whose equal payloads have at least ``least_bytes`` bytes, the one
    with the largest key is the response and the others revisit it. Null
    payloads count as empty; a record without a key is always a response. Only
    keys and digests are shuffled to find revisits, so a very common payload is
    no burden, and payloads move only if there are too many revisits to broadcast.
    """
    full = records.withColumn(payload, F.coalesce(F.col(payload), F.lit("")))
    full = full.withColumns({"payload_bytes": F.octet_length(payload).cast("bigint"), "payload_digest": payload_digest(F.col(payload))})
    headers = materialize(full.filter(F.col("payload_bytes") >= least_bytes).select(key, "payload_digest"))
    copies = headers.groupBy("payload_digest").agg(F.max(key).alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = headers.join(copies.drop("n"), "payload_digest").filter(F.col(key) != F.col("refers_to")).distinct()
    full = full.join(broadcast_if_small(materialize(revisits), FEW_REVISITS), [key, "payload_digest"], "left")
    return full.withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))


def _mark(archive_id: str) -> str:
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{END}"


def write_archives(records: DataFrame, key: str, url: str, payload: str, path: str) -> str:
    """Write resolved ``records`` as archives into the new folder ``path``.

    Returns the archives' id, by which ``read_archives`` splits them. Keys must
    be whole numbers; line breaks in a URL are escaped, and a null URL is left out.
    """
    archive_id = str(uuid.uuid4())
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))

    def urn(value: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), value.cast("string"), F.lit(">"))

    revisit = F.col("record_type") == "revisit"
    target = F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.concat(F.lit(HTTP_HEAD), F.col("payload_bytes").cast("string"), F.lit(GAP), F.when(revisit, "").otherwise(F.col(payload)))
    header = F.concat(
        field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", urn(F.col(key))), field("WARC-Date", now),
        field("WARC-Target-URI", target), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Refers-To", urn(F.col("refers_to"))), field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", F.octet_length("_block").cast("string")),
    )
    rows = records.withColumn("_block", block).select(F.concat(F.lit(_mark(archive_id)), header, F.lit(END), "_block"))
    rows.write.option("lineSep", GAP).text(path)
    return archive_id


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of archives written by ``write_archives``.

    Columns: key, url, record_type, payload_digest, payload_bytes, refers_to and
    payload, which is null for revisits. Size and digest of a response are
    those of the payload found in the file.
    """
    text = spark.read.option("lineSep", _mark(archive_id)).text(path).filter("value <> ''")
    header = F.substring_index("value", GAP, 1)
    http = F.expr("substring(value, length(header) + 5)")
    body = F.expr("substring(http, length(http_header) + 5, length(http) - length(http_header) - 8)")

    def field(name: str, of: str = "header") -> Column:
        found = F.regexp_extract(of, rf"(?m)^{name}: (.*?)\r?$", 1)
        return F.when(found != "", found)

    def number(name: str) -> Column:
        return F.regexp_extract(field(name), r"(-?\d+)>$", 1).try_cast("bigint")

    rows = text.withColumn("header", header).withColumn("http", http)
    rows = rows.withColumn("http_header", F.substring_index("http", GAP, 1)).withColumn("record_type", field("WARC-Type"))
    rows = rows.withColumn("payload", F.when(F.col("record_type") == "response", body))
    digest = F.coalesce(payload_digest(F.col("payload")), F.substring(field("WARC-Payload-Digest"), 6, 32))
    size = F.coalesce(F.octet_length("payload").cast("bigint"), field("Content-Length", "http_header").try_cast("bigint"))
    return rows.select(
        number("WARC-Record-ID").alias("key"), field("WARC-Target-URI").alias("url"), "record_type",
        digest.alias("payload_digest"), size.alias("payload_bytes"), number("WARC-Refers-To").alias("refers_to"), "payload",
    )


def with_payloads(records: DataFrame) -> DataFrame:
    """Read records with every revisit's payload restored from its response."""
    originals = records.filter("record_type = 'response'").select(F.col("key").alias("refers_to"), F.col("payload").alias("original"))
    joined = records.filter("refers_to is not null").join(originals, "refers_to", "left")
    revisits = joined.withColumn("payload", F.col("original")).select(*records.columns)
    return records.filter("refers_to is null").unionByName(revisits)
