"""Image profile from stored bytes: hash, size, format, dimensions and channels.

The format always comes from the content, never the file name. PNG and WebP headers
sit at fixed offsets and are read with native byte expressions. A JPEG's frame header
sits after a variable chain of marker segments, so it is found by walking the chain in
an Arrow-batched pandas UDF that only ever sees JPEG bytes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strumline.schemas import ACCEPTED_FORMATS

PNG_SIGNATURE = "89504E470D0A1A0A"
# PNG colour type -> number of bands: grey, RGB, palette, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# JPEG start-of-frame markers (baseline, progressive, lossless, arithmetic variants).
JPEG_SOF_MARKERS = frozenset(
    [0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF]
)
# Markers that stand alone without a length field: TEM and RST0-RST7.
_STANDALONE = frozenset([0x01] + list(range(0xD0, 0xD8)))

JPEG_FRAME = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
    ]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hex_at(content: Column, pos: int, length: int) -> Column:
    """Upper-case hex of ``length`` bytes at 1-based ``pos``."""
    return F.hex(F.substring(content, pos, length))


def _uint(hex_text: Column) -> Column:
    return F.conv(hex_text, 16, 10).cast("long")


def jpeg_frame_of(data: bytes | None):
    """Walk JPEG marker segments from byte 2 to the first start-of-frame header.

    Returns (width, height, channels), or None when the bytes end or break the
    segment chain before a frame header is found.
    """
    if data is None or len(data) < 4 or data[0] != 0xFF or data[1] != 0xD8:
        return None
    i, n = 2, len(data)
    while i + 1 < n:
        if data[i] != 0xFF:
            return None
        marker = data[i + 1]
        if marker == 0xFF:  # fill byte before a marker
            i += 1
            continue
        if marker in _STANDALONE:
            i += 2
            continue
        if marker in (0xD8, 0xD9, 0xDA):  # a new image, end of image or scan data first
            return None
        if i + 3 >= n:
            return None
        seg_len = (data[i + 2] << 8) | data[i + 3]
        if seg_len < 2:
            return None
        if marker in JPEG_SOF_MARKERS:
            if i + 9 >= n:
                return None
            height = (data[i + 5] << 8) | data[i + 6]
            width = (data[i + 7] << 8) | data[i + 8]
            return (width, height, data[i + 9])
        i += 2 + seg_len
    return None


def _jpeg_frames(content: pd.Series) -> pd.DataFrame:
    rows = [jpeg_frame_of(b) for b in content]
    return pd.DataFrame(
        {
            "width": pd.array([r[0] if r else None for r in rows], dtype="Int32"),
            "height": pd.array([r[1] if r else None for r in rows], dtype="Int32"),
            "channels": pd.array([r[2] if r else None for r in rows], dtype="Int32"),
        }
    )


# Marked non-deterministic only so that filters on the profile are not pushed below
# it; otherwise Spark evaluates the UDF once for the filter and again for the output.
jpeg_frame = F.pandas_udf(_jpeg_frames, JPEG_FRAME).asNondeterministic()


def jpeg_frame_column(content) -> Column:
    """The JPEG frame header, or NULL for other content. Add it as a column once and give its
    name to ``header_profile``: every mention of the expression itself is another Python call."""
    c = _col(content)
    return jpeg_frame(F.when(_hex_at(c, 1, 2) == "FFD8", c))


def header_profile(content, frame: str) -> dict[str, Column]:
    """Format, width, height and channel count read from the header bytes; ``frame`` names the
    column that holds ``jpeg_frame_column``.

    Unrecognised or unreadable content gives NULL for all four.
    """
    c = _col(content)
    is_png = (_hex_at(c, 1, 8) == PNG_SIGNATURE) & (_hex_at(c, 13, 4) == "49484452") & (F.length(c) >= 26)
    png_type = _uint(_hex_at(c, 26, 1))
    png_channels = F.lit(None).cast("int")
    for ctype, bands in sorted(PNG_CHANNELS.items()):
        png_channels = F.when(png_type == ctype, F.lit(bands)).otherwise(png_channels)
    png_ok = is_png & png_channels.isNotNull()

    is_webp = (
        (_hex_at(c, 1, 4) == "52494646")
        & (_hex_at(c, 9, 4) == "57454250")
        & (_hex_at(c, 13, 4) == "56503858")
        & (F.length(c) >= 30)
    )

    def le24(pos: int) -> Column:
        return _uint(F.concat(_hex_at(c, pos + 2, 1), _hex_at(c, pos + 1, 1), _hex_at(c, pos, 1)))

    webp_flags = _uint(_hex_at(c, 21, 1))
    is_jpeg = _hex_at(c, 1, 2) == "FFD8"
    frame = F.col(frame)

    fmt = F.when(png_ok, "PNG").when(is_webp, "WEBP").when(is_jpeg & frame["width"].isNotNull(), "JPEG")
    width = (
        F.when(png_ok, _uint(_hex_at(c, 17, 4)))
        .when(is_webp, le24(25) + 1)
        .when(fmt == "JPEG", frame["width"].cast("long"))
    )
    height = (
        F.when(png_ok, _uint(_hex_at(c, 21, 4)))
        .when(is_webp, le24(28) + 1)
        .when(fmt == "JPEG", frame["height"].cast("long"))
    )
    channels = (
        F.when(png_ok, png_channels)
        .when(is_webp, F.when(F.shiftright(webp_flags, 4) % 2 == 1, 4).otherwise(3))
        .when(fmt == "JPEG", frame["channels"])
    )
    return {
        "image_format": fmt,
        "width_px": width.try_cast("int"),
        "height_px": height.try_cast("int"),
        "num_channels": channels.cast("int"),
    }


def image_hash(content) -> Column:
    """Lower-case SHA-256 hex digest of the bytes."""
    return F.sha2(_col(content), 256)


def is_valid_image(fmt, width, height, channels, formats=ACCEPTED_FORMATS) -> Column:
    """The model's sanity checks: positive size, 1-4 channels and an accepted format."""
    f, w, h, ch = _col(fmt), _col(width), _col(height), _col(channels)
    return F.coalesce(
        f.isNotNull()
        & (w > 0)
        & (h > 0)
        & ch.between(1, 4)
        & F.upper(f).isin(list(formats)),
        F.lit(False),
    )
