"""WARC archives that are read through an index.

Writing leaves, beside the archives, a table with file, offset, length, URL
and digest of every record. Readers select records there, put their byte
ranges in file order, join ranges that lie close together and read each
stretch once. Each record is a gzip member of its own, so any range of whole
records can be unpacked. Of equal payloads one record holds the bytes and the
others revisit it. A page comes as the body of an HTTP response; as only the
page is known, the response has no other headers than its type and length.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import scratch_path

INDEX = ("page_id long, url string, file string, offset long, length long, "
         "payload_bytes long, payload_digest string")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, intact boolean, "
          "payload binary")
#: Ranges that are at most GAP bytes apart are read in one go, up to STRETCH.
GAP, STRETCH = 64 << 10, 8 << 20
#: Archive bytes for one reading task.
READ = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder and its path there. Hadoop's name for S3
    is ``s3a``, Arrow's is ``s3``."""
    return pa.fs.FileSystem.from_uri("s3" + folder[3:] if folder.startswith("s3a:") else folder)


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(row: dict) -> bytes:
    """One record as a gzip member. A line break can't end a header early."""
    kind = "response" if row["html"] is not None else "revisit"
    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{row['page_id']}>"), ("WARC-Date", row["date"]),
              ("WARC-Target-URI", row["url"]), ("WARC-Payload-Digest", f"sha1:{row['digest']}")]
    if kind == "revisit":
        fields += [("WARC-Refers-To", f"<urn:page:{row['leader']}>"), ("WARC-Profile", SAME_PAYLOAD)]
        block = b""
    else:
        fields.append(("Content-Type", "application/http; msgtype=response"))
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                 .encode() + payload)
    fields.append(("Content-Length", len(block)))
    head = "".join(f"{k}: {str(v).translate({10: '%0A', 13: '%0D'})}\r\n" for k, v in fields if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").rpartition(":")[2]).lstrip("-").isdigit() else None
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    stated = fields["WARC-Payload-Digest"].partition(":")[2]
    held = fields["WARC-Type"] == "response"
    digest = _base32_sha1(payload) if held else stated
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": digest, "intact": digest == stated,
            "payload": payload if held else None}


def write_archives(pages: DataFrame, folder: str, fetched: datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) into
    archives below ``folder`` and return their index, which is kept there too.

    A missing html is an empty payload; a missing url has no header. Of equal
    payloads that with the largest page_id is a response; rows that repeat this
    page_id are too. A task that runs again writes a file of its own, and only
    files that the index names count. Records bear the time ``fetched``, or
    that of writing.
    """
    spark = pages.sparkSession
    date = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.unhex(F.sha1(payload)).alias("sha1"))
    leaders = rows.groupBy("sha1").agg(F.max("page_id").alias("leader")).withColumnRenamed("sha1", "equal")
    typed = rows.join(leaders, F.col("sha1") == F.col("equal")).select(
        "page_id", "url", "sha1", "leader", F.octet_length("html").cast("long").alias("payload_bytes"),
        F.when(F.col("page_id").eqNullSafe(F.col("leader")), F.col("html")).alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base)
        name, offset, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                out = out or store.open_output_stream(name, compression=None)
                lengths, digests = [], []
                for row in batch.to_pylist():
                    digests.append(base64.b32encode(row["sha1"]).decode())
                    data = _record(row | {"digest": digests[-1], "date": date})
                    out.write(data)
                    lengths.append(len(data))
                offsets = [offset]
                for length in lengths:
                    offsets.append(offsets[-1] + length)
                offset = offsets.pop()
                n = len(lengths)
                yield pa.RecordBatch.from_arrays([
                    batch["page_id"].cast(pa.int64()), batch["url"], pa.array([name] * n, pa.string()),
                    pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), batch["payload_bytes"],
                    pa.array(digests, pa.string())],
                    ["page_id", "url", "file", "offset", "length", "payload_bytes", "payload_digest"])
        finally:
            if out:
                out.close()

    typed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _stretches(rows: list[dict]) -> Iterator[list[dict]]:
    """Rows in file order, in groups whose ranges are worth one read."""
    own: list[dict] = []
    for row in rows:
        if own and (row["file"] != own[0]["file"] or row["offset"] > own[-1]["offset"] + own[-1]["length"] + GAP
                    or row["offset"] + row["length"] > own[0]["offset"] + STRETCH):
            yield own
            own = []
        own.append(row)
    if own:
        yield own


def read_archives(selected: DataFrame, folder: str) -> DataFrame:
    """The records that some rows of an index name, as RECORD. A revisit has
    no payload of its own, only the digest of the one that it refers to. The
    digest of any other record is that of the payload as read, and ``intact``
    tells whether it is the one stated when it was written."""
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-size // READ), min(selected.sparkSession.sparkContext.defaultParallelism, -(-size // STRETCH)), 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _store(folder)[0]
        for batch in batches:
            for own in _stretches(batch.to_pylist()):
                with store.open_input_file(own[0]["file"]) as file:
                    begin = own[0]["offset"]
                    data = file.read_at(own[-1]["offset"] + own[-1]["length"] - begin, begin)
                records = [_parse(zlib.decompress(data[r["offset"] - begin:r["offset"] - begin + r["length"]], 31)) for r in own]
                yield pa.RecordBatch.from_pylist(records, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())]))

    return selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset") \
        .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read all archives back and tell how each page is
    held: its own payload, or a reference to an equal one."""
    archives = scratch_path(spark, "warc")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    held = read_archives(index, archives).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    held.write.parquet(f"{archives}/read")
    read = spark.read.schema(held.schema).parquet(f"{archives}/read")
    sizes = read.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return read.drop("payload_bytes").join(sizes, "payload_digest", "left") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
