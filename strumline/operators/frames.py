"""Camera-frame profiles.

A camera frame arrives decoded, so its logged hash and size describe a lossless PNG
re-encode of the pixels rather than the submitted bytes. Re-encoding needs an image
codec on the workers (Pillow); without one, the hash and size of the submitted bytes
are used and ``hash_basis`` says so.
"""

from __future__ import annotations

import hashlib
import io

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strumline.functions import images as img
from strumline.functions.times import anonymous_filename

try:  # optional codec
    from PIL import Image  # type: ignore
except ImportError:
    Image = None

REENCODED = T.StructType([T.StructField("hash", T.StringType()), T.StructField("size", T.LongType())])


def _reencode(data: bytes | None):
    if data is None or Image is None:
        return None
    try:
        with Image.open(io.BytesIO(data)) as im:
            buf = io.BytesIO()
            im.save(buf, format="PNG")
    except Exception:
        return None
    raw = buf.getvalue()
    return hashlib.sha256(raw).hexdigest(), len(raw)


@F.pandas_udf(REENCODED)
def png_reencode(content: pd.Series) -> pd.DataFrame:
    rows = [_reencode(b) for b in content]
    return pd.DataFrame(
        {
            "hash": [r[0] if r else None for r in rows],
            "size": pd.array([r[1] if r else None for r in rows], dtype="Int64"),
        }
    )


def frame_profiles(subs: DataFrame) -> DataFrame:
    """Profile of each camera frame: hash, size, format (PNG unless detected) and header."""
    header = img.header_profile("camera_bytes", "_jpeg")
    out = subs.withColumn("_jpeg", img.jpeg_frame_column("camera_bytes")).select(
        "submission_id", "submitted_at", "camera_bytes", "camera_length", *[e.alias(n) for n, e in header.items()]
    )
    if Image is not None:
        out = out.withColumn("_re", png_reencode("camera_bytes")).withColumn(
            "hash_basis", F.when(F.col("_re.hash").isNotNull(), "png_reencode").otherwise("submitted_bytes")
        )
        hash_col = F.coalesce(F.col("_re.hash"), img.image_hash("camera_bytes"))
        size_col = F.coalesce(F.col("_re.size"), F.col("camera_length"), F.octet_length("camera_bytes"))
    else:
        out = out.withColumn("hash_basis", F.lit("submitted_bytes"))
        hash_col = img.image_hash("camera_bytes")
        size_col = F.coalesce(F.col("camera_length"), F.octet_length("camera_bytes"))
    return out.select(
        "submission_id",
        anonymous_filename("submitted_at").alias("filename"),
        hash_col.alias("image_hash"),
        size_col.cast("long").alias("file_size_bytes"),
        F.coalesce(F.col("image_format"), F.lit("PNG")).alias("image_format"),
        "width_px",
        "height_px",
        "num_channels",
        "hash_basis",
    )
