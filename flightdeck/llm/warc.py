"""Writing web pages as sharded WARC archives and reading them back.

Pages go to shards by ranges of their id, sorted inside each shard, and a shard
rolls over to a new file when the current one reaches its size in compressed
bytes.  Headers and digests are made anew from the payload.  A file is written
under a temporary name and renamed when complete; the manifest, a Spark table
committed after all files, names those that belong to the archive.  A task that
runs again writes the same bytes under the same names.

The archive folder must be on storage that PyArrow opens by its URI and that
all executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.tables import read_table, written
from flightdeck.session import job_dir

FILE_BYTES = 256 << 20
SHARD_RECORDS = 4_000
MOST_CELLS = 8_192
"""Equal ranges of ids in which pages are counted to find the borders of shards."""
UNDATED = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")


def base32_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}').urn}>"


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response or, with ``refers_to``, revisit record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = _NOT_IN_URI.sub(lambda found: f"%{ord(found[0]):02X}", url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_uri(refers_to), "Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class ArchiveFile:
    """A file of one shard, visible under its name only once complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.files, root = FileSystem.from_uri(folder)
        self.shard, self.number, self.name = shard, number, f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.path, self.temporary = f"{root}/{self.name}", f"{root}/_{self.name}.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.records = self.bytes = 0

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.records += 1
        self.bytes += len(record)

    def commit(self) -> tuple[str, int, int]:
        self.out.close()
        if self.files.get_file_info(self.path).type != FileType.NotFound:
            self.files.delete_file(self.path)  # left by an earlier attempt of this task
        self.files.move(self.temporary, self.path)
        return self.name, self.records, self.bytes


def shard_ranges(pages: DataFrame, records: int) -> tuple[Column, int]:
    """The shard of a ``page_id``, and how many there are: ranges of ids with about ``records`` pages each."""
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return F.lit(0), 1
    width = (high - low) // MOST_CELLS + 1
    cell = F.floor((F.col("page_id") - low) / width).cast("int")
    counts = {row["cell"]: row["count"] for row in pages.groupBy(cell.alias("cell")).count().collect()}
    shards, shard, filled = [], 0, 0
    for number in range((high - low) // width + 1):
        if filled >= records:
            shard, filled = shard + 1, 0
        shards.append(shard)
        filled += counts.get(number, 0)
    return F.element_at(F.lit(shards), cell + 1), shard + 1


def revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """The pages whose payload an earlier page has, by ``page_id``, and the smallest such id, ``refers_to``.

    Payloads shorter than ``revisit_bytes`` never refer.  Only ids and digests are grouped.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest")).where(F.octet_length(html) >= revisit_bytes)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_records: int = SHARD_RECORDS, revisit_bytes: int = 0, date: str = UNDATED) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files into ``folder``; return the manifest.

    Null pages have an empty payload.  Of pages with equal payloads the one with
    the smallest id is stored, the others are revisits of it.  Repeated rows
    give repeated records.  The manifest has one row of file, records and bytes
    for each file.

    What a page refers to travels to its shard as a row of its own, ahead of the
    page, so that payloads are shuffled once and never joined.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done, revisit = None, [], (None, None)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if isinstance(row.refers_to, str):
                    revisit = row.page_id, int(row.refers_to)
                    continue
                if current is None or row.shard != current.shard or current.bytes >= file_bytes:
                    if current:
                        done.append(current.commit())
                    number = current.number + 1 if current and row.shard == current.shard else 0
                    current = ArchiveFile(folder, row.shard, number)
                refers_to = revisit[1] if revisit[0] == row.page_id else None
                current.add(warc_record(row.page_id, row.url, row.html.encode(), refers_to, date))
        if current:
            done.append(current.commit())
        yield pd.DataFrame(done, columns=["file", "records", "bytes"])

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    shard, shards = shard_ranges(pages, shard_records)
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lit(None).cast("string").alias("refers_to"))
    notes = revisits(pages, revisit_bytes).select("page_id", F.col("refers_to").cast("string"))
    rows = payloads.unionByName(notes, allowMissingColumns=True).withColumn("shard", shard)
    ordered = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last())
    return written(ordered.mapInPandas(write, "file string, records long, bytes long"), "warc-manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, payload size and stored payload of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or fields["WARC-Block-Digest"] != f"sha1:{base32_digest(block)}":
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` names, checked against their digests.

    ``html`` is null for revisits, and for all records unless ``payloads``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, size, payload in read_records(stream):
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base32_digest(payload) != digest:
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                        html = payload.decode() if payloads and kind == "response" else None
                        rows.append((int(fields["Page-ID"]), fields["WARC-Target-URI"], size, digest, kind, fields.get("Refers-To-Page-ID"), html))
                        held += len(html or "") + 200
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, html string"
    spread = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return spread.mapInPandas(read, schema).withColumn("refers_to", F.col("refers_to").cast("long"))


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives, and what the archives hold when read back."""
    folder = job_dir(spark, "llm-warc")
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
