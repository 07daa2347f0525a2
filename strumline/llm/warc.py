"""Write web archives, and rewrite whole-file gzip archives so that records can be read alone.

``write_stream_archives`` writes pages as WARC records with Spark's text writer. Its gzip files
are single streams: to read the last record, all must be inflated. ``normalise_archives``
inflates such files once, in order, and writes every record as a gzip member of its own, with
a Parquet index of each record's file, offset and length. ``read_records`` reads records by the
index. Memory holds one record and one Arrow batch at a time, whatever the archives' size.

Archives go to a folder that all executors reach, through pyarrow's file systems. A retried task
replaces its file with the same bytes, by a rename, so a lost executor leaves no partial archive.

Defined results: a null page has an empty payload; null ids and addresses leave their header empty
and are read as null; rows that repeat an id are separate records; an empty table gives archives
without records. Equal payloads of at least ``min_shared`` bytes are stored once: the record with
the smallest id is the response, and the others are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline.session import ship_package

BREAK = b"\r\n\r\n"
_INDEX = "archive string, offset long, length long, record_id string, record_type string, uri string"
_PAYLOAD = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _header(lines: list[tuple[str, object]]):
    """``first\\r\\nname: value...`` as a Column; values are Columns or texts."""
    parts = []
    for i, (name, value) in enumerate(lines):
        parts += [F.lit("\r\n" * (i > 0) + name), value if not isinstance(value, str) else F.lit(value)]
    return F.concat(*parts)


def write_stream_archives(
    pages: DataFrame, target: str, key: str = "page_id", url: str = "url", html: str = "html", min_shared: int = 100
) -> None:
    """Write one WARC record per page to whole-file gzip archives in the folder ``target``."""
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        body.alias("body"),
        F.octet_length(body).alias("n"),
        F.sha2(body, 256).alias("digest"),
    )
    shared = rows.where((F.col("n") >= min_shared) & F.col("id").isNotNull()).groupBy("digest")
    shared = shared.agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = rows.join(shared.select("digest", "first"), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False)) & (F.col("n") >= min_shared)
    http = _header([("HTTP/1.1 200 OK", ""), ("Content-Type: ", "text/html; charset=utf-8"), ("Content-Length: ", F.col("n").cast("string"))])
    name = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    block = F.octet_length("http") + len(BREAK) + F.when(revisit, 0).otherwise(F.col("n"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc = _header(
        [
            ("WARC/1.1", ""),
            ("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID: ", name(F.col("id"))),
            ("WARC-Target-URI: ", F.col("uri")),
            ("WARC-Date: ", now),
            ("WARC-Payload-Digest: sha256:", F.col("digest")),
            ("Content-Type: ", "application/http; msgtype=response"),
            ("Content-Length: ", block.cast("string")),
        ]
    )
    refers = F.concat(
        F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("first"))
    )
    gap = F.lit(BREAK.decode())
    record = F.concat(warc, F.when(revisit, refers).otherwise(""), gap, "http", gap, F.when(revisit, "").otherwise(F.col("body")))
    writer = rows.withColumn("http", http).select(record.alias("value")).write
    writer.option("compression", "gzip").option("lineSep", BREAK.decode()).text(target)


def _records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of pieces, by their Content-Length."""
    buffer, needed = bytearray(), 0
    for piece in pieces:
        buffer += piece
        while len(buffer) > needed:
            end = buffer.find(BREAK)
            if end < 0:
                break
            size = end + 2 * len(BREAK) + int(fields(bytes(buffer[:end])).get("content-length", 0))
            if len(buffer) < size:
                needed = size - 1
                break
            yield bytes(buffer[:size])
            del buffer[:size]
            needed = 0
    if buffer.strip():
        raise ValueError(f"the archive ends inside a record, {len(buffer)} bytes after its start")


def fields(header: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite the archives in ``source`` to ``target`` with a gzip member per record.

    Returns the index, which is stored in ``<target>/index``.
    """
    ship_package(spark)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0), b.column(1).to_pylist()))
        row = next(rows, None)
        while row is not None:  # one turn for each input file
            path = row[1]

            def pieces():
                nonlocal row
                while row is not None and row[1] == path:
                    yield row[0].as_py() + BREAK
                    row = next(rows, None)

            store, folder = _store(target)
            store.create_dir(folder, recursive=True)
            name = path.rsplit("/", 1)[-1].split(".")[0] + ".warc.gz"
            part, offset, found = f"{folder}/.{name}.{uuid.uuid4().hex}", 0, []
            with store.open_output_stream(part, compression=None) as out:
                for record in _records(pieces()):
                    member = gzip.compress(record, level, mtime=0)
                    out.write(member)
                    head = fields(record[: record.find(BREAK)])
                    found.append((name, offset, len(member), head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri")))
                    offset += len(member)
                    if len(found) == 10_000:
                        yield _batch(found, _INDEX)
                        found = []
            store.move(part, f"{folder}/{name}")
            yield _batch(found, _INDEX)

    # Spark's reader inflates each file once, from start to end, and cuts it at empty lines.
    lines = spark.read.option("lineSep", BREAK.decode()).text(source)
    lines = lines.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"))
    lines.mapInArrow(rewrite, _INDEX).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = [c.split() for c in schema.split(", ")]
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for v, (_, k) in zip(values, columns)], [n for n, _ in columns])


def read_records(index: DataFrame, target: str, with_payload: bool = True) -> DataFrame:
    """Read the indexed records from the archives in ``target``: their payload, its size and
    SHA-256, the type, and what a revisit refers to (whose payload is then not repeated)."""
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(target)
        name, file = None, None
        for batch in batches:
            out, held = [], 0
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, file = archive, store.open_input_file(f"{folder}/{archive}")
                file.seek(offset)
                record = gzip.decompress(file.read(length))
                head, _, block = record.partition(BREAK)
                http, _, payload = block.removesuffix(BREAK).partition(BREAK)
                warc = fields(head)
                if warc["warc-type"] == "revisit":
                    size, digest, payload = int(fields(http)["content-length"]), warc["warc-payload-digest"].split(":")[-1], None
                else:
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                payload = payload if with_payload else None
                out.append((warc["warc-record-id"], warc["warc-type"], warc.get("warc-refers-to"), size, digest, payload))
                held += len(payload or b"")
                if held > 32 << 20:
                    yield _batch(out, _PAYLOAD)
                    out, held = [], 0
            yield _batch(out, _PAYLOAD)

    return index.select("archive", "offset", "length").mapInArrow(read, _PAYLOAD)


def record_key(column: str):
    """The page id in a record id, as a number; null if it is empty."""
    return F.regexp_extract(F.col(column), r"^<urn:record:(-?\d+)>$", 1).try_cast("long")
