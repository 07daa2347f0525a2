"""Image headers built in the test: PNG colour types, JPEG frames, WebP VP8X, junk."""

import hashlib
import struct
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strumline.functions.images import jpeg_frame_of
from strumline.plans import files as plans


def png(width, height, colour_type):
    ihdr = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    chunk = struct.pack(">I", len(ihdr)) + b"IHDR" + ihdr + struct.pack(">I", zlib.crc32(b"IHDR" + ihdr))
    return b"\x89PNG\r\n\x1a\n" + chunk + b"\x00" * 16


def jpeg(width, height, components, app1_len=40):
    # An EXIF-like APP1 segment whose payload contains a fake SOF marker that the
    # segment walk must skip.
    app1 = b"\xff\xe1" + struct.pack(">H", app1_len) + (b"\xff\xc0\x00\x11\x08\x00\x01\x00\x01\x03" + b"\x00" * app1_len)[: app1_len - 2]
    sof = b"\xff\xc0" + struct.pack(">HBHHB", 8 + 3 * components, 8, height, width, components) + b"\x01\x11\x00" * components
    return b"\xff\xd8" + b"\xff\xe0\x00\x10JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00" + app1 + b"\xff\xdb\x00\x04\x00\x00" + sof


def webp(width, height, alpha):
    flags = 0x10 if alpha else 0
    body = b"VP8X" + struct.pack("<I", 10) + bytes([flags, 0, 0, 0]) + (width - 1).to_bytes(3, "little") + (height - 1).to_bytes(3, "little")
    return b"RIFF" + struct.pack("<I", len(body) + 4) + b"WEBP" + body


def _py_profile(content):
    if content[:8] == b"\x89PNG\r\n\x1a\n" and content[12:16] == b"IHDR" and len(content) >= 26:
        ch = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}.get(content[25])
        if ch is not None:
            return ("PNG", int.from_bytes(content[16:20], "big"), int.from_bytes(content[20:24], "big"), ch)
    if content[:4] == b"RIFF" and content[8:12] == b"WEBP" and content[12:16] == b"VP8X" and len(content) >= 30:
        return ("WEBP", int.from_bytes(content[24:27], "little") + 1, int.from_bytes(content[27:30], "little") + 1, 4 if content[20] & 0x10 else 3)
    frame = jpeg_frame_of(content)
    if frame:
        return ("JPEG", frame[0], frame[1], frame[2])
    return (None, None, None, None)


def test_profiles_match_python_on_the_file_table(spark, sf001, odd):
    for d in (sf001, odd):
        expected = {r["path"]: _py_profile(r["content"]) for r in pq.read_table(f"{d}/image_files.parquet").to_pylist()}
        got = {r.path: (r.image_format, r.width_px, r.height_px, r.num_channels) for r in plans.profile_images(spark, d).collect()}
        assert got == expected


def test_listing_keeps_hidden_and_empty_files(spark, sf001):
    listed = plans.list_files(spark, sf001, recursive=True)
    hidden = plans.hidden_or_empty_files(spark, sf001).where(F.col("path").startswith("/data/guitar-images/raw/"))
    assert hidden.join(listed, "path", "left_anti").count() == 0
    flat = plans.list_files(spark, sf001, directory="/data/guitar-images/raw/reddit/acoustic", recursive=False).collect()
    assert flat and all("/" not in r.path[len("/data/guitar-images/raw/reddit/acoustic/"):] for r in flat)


def test_ingest_twice_inserts_nothing(spark, sf001, scratch):
    from strumline.sources.catalog import CatalogStore

    store = CatalogStore(spark, f"{scratch}/catalog")
    store.append(spark.read.parquet(f"{sf001}/image_catalog.parquet"), kind="load")
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    first = plans.ingest_into_store(spark, files, store, rejects_path=f"{scratch}/rejects")
    n = first.where("status = 'inserted'").count()
    assert n > 0 and store.read().count() == 400 + n
    second = plans.ingest_into_store(spark, files, store)
    assert second.where("status = 'inserted'").count() == 0
    assert spark.read.parquet(f"{scratch}/rejects").count() == first.where("status = 'rejected'").count()
