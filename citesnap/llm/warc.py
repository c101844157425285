"""Web pages as WARC archives: deterministic shards, rolled by compressed size, committed by a manifest.

Records are sorted by page id and cut into shards of about equal size, from
exact sums, so equal input gives equal files. A file is written under a
temporary name and renamed when it is complete; a repeated task writes the same
bytes again. Only files in the manifest belong to the archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citesnap.llm.storage import stored

MANIFEST = "file string, records bigint, bytes bigint"
READ_BACK = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_ID_BLOCK = 1000


def plan_records(pages: DataFrame, page_id: str, url: str, html: str, smallest_revisit: int) -> DataFrame:
    """Pages with payload digests, and one row without payload for each page that revisits another.

    The two meet in the sorted shard, so payloads are shuffled once.
    """
    rows = pages.select(
        F.col(f"`{page_id}`").cast("bigint").alias("page_id"), F.col(f"`{url}`").alias("url"),
        F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= smallest_revisit).select("digest", "page_id")
    holders = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(holders, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    return rows.unionByName(revisits, allowMissingColumns=True)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  file_bytes: int = 64 << 20, shard_bytes: int = 64 << 20, smallest_revisit: int = 1000,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to ``folder`` and return the manifest: ``file``, ``records``, ``bytes``.

    ``folder`` is new and shared by all executors. Null pages are empty payloads.
    Rows with one page id are records of their own; if such rows hold a repeated
    payload under the largest id, each of them is a response.
    """
    records = plan_records(pages, page_id, url, html, smallest_revisit)
    block = F.floor(F.coalesce(F.col("page_id"), F.lit(-1)) / _ID_BLOCK)
    # Sums over ranges of page ids: a thousandth of the rows, enough to cut shards of equal size.
    sizes = (
        pages.select(F.col(f"`{page_id}`").alias("page_id"), F.coalesce(F.octet_length(F.col(f"`{html}`")), F.lit(0)).alias("n"))
        .groupBy(block.alias("id_block")).agg(F.sum("n").alias("n"))
    )
    shards = sizes.select("id_block", F.floor((F.sum("n").over(Window.orderBy("id_block")) - F.col("n")) / shard_bytes).alias("shard"))
    placed = records.withColumn("id_block", block).join(shards, "id_block").drop("id_block")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out = temporary = shard = revisit = None
        part = records = size = 0

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{part:04d}.warc.gz"
            files.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["payload"] is None:
                    revisit = row
                    continue
                same = revisit and (revisit["page_id"], revisit["digest"]) == (row["page_id"], row["digest"])
                if out and (row["shard"] != shard or size >= file_bytes):
                    yield close()
                    out, part = None, part + 1
                if row["shard"] != shard:
                    shard, part = row["shard"], 0
                if not out:
                    temporary, records, size = f"{root}/_{uuid.uuid4().hex}.tmp", 0, 0
                    out = files.open_output_stream(temporary)
                member = _record(row["page_id"], row["url"], row["payload"], row["digest"], revisit["refers_to"] if same else None, date)
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            yield close()

    ordered = placed.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.desc_nulls_last("refers_to"), "url")
    manifest = ordered.select("shard", "page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, MANIFEST)
    return stored(manifest, "warc-manifest")


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one record each."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = b""
            if unpacker.eof:
                yield b"".join(parts)
                data, unpacker, parts = unpacker.unused_data, zlib.decompressobj(31), []


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """What the archive's files hold, record by record; digests are computed anew from the payloads.

    A revisit holds no payload: its size and digest are those its headers state.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, root = FileSystem.from_uri(folder)
        number = lambda urn: None if urn is None or urn == "<urn:page:None>" else int(urn[len("<urn:page:") : -1])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
                        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        kind = fields["WARC-Type"]
                        length = int(http.rsplit(b"Content-Length: ", 1)[1]) if kind == "revisit" else len(payload)
                        digest = fields["WARC-Payload-Digest"][5:] if kind == "revisit" else hashlib.sha1(payload).hexdigest()
                        rows.append((number(fields["WARC-Record-ID"]), length, digest, kind, number(fields.get("WARC-Refers-To"))))
                        if len(rows) == 10_000:
                            yield _batch(rows)
                            rows = []
                if rows:
                    yield _batch(rows)

    return manifest.select("file").repartition("file").mapInArrow(read, READ_BACK)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
