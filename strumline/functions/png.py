"""Pixels of PNG images with 8 bits per sample, not interlaced."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

#: Samples per pixel by colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(data: bytes):
    at = len(SIGNATURE)
    while at + 12 <= len(data):
        (length,) = struct.unpack_from(">I", data, at)
        yield data[at + 4 : at + 8], data[at + 8 : at + 8 + length]
        at += 12 + length


def _unfiltered(rows: np.ndarray, samples: int) -> np.ndarray:
    """Undo the row filters. A pixel needs its left, upper and upper left neighbours, so all pixels
    of an anti-diagonal are restored at once, each with its own row's filter."""
    height, width = len(rows), (rows.shape[1] - 1) // samples
    kind = rows[:, 0]
    if kind.max(initial=0) > 4:
        raise ValueError("unknown row filter")
    raw = rows[:, 1:].reshape(height, width, samples)
    out = np.zeros((height + 1, width + 1, samples), dtype=np.int16)  # zeros above and to the left
    for diagonal in range(height + width - 1):
        r = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        c = diagonal - r
        left, up, corner = out[r + 1, c], out[r, c + 1], out[r, c]
        near = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        paeth = np.where((near[0] <= near[1]) & (near[0] <= near[2]), left, np.where(near[1] <= near[2], up, corner))
        guess = np.choose(kind[r][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, paeth])
        out[r + 1, c + 1] = (raw[r, c] + guess) & 255
    return out[1:, 1:].astype(np.uint8)


def decode_png(data: bytes) -> np.ndarray:
    """Height x width x 3 samples. Alpha is dropped without blending; grey is repeated.

    Raises ValueError or zlib.error for what is no complete image of the supported kinds.
    """
    header, palette, packed = None, None, []
    for name, body in _chunks(data):
        if name == b"IHDR" and len(body) == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif name == b"PLTE":
            palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif name == b"IDAT":
            packed.append(body)
    if header is None or header[2] != 8 or header[3] not in _SAMPLES or header[6] != 0 or not header[0] or not header[1]:
        raise ValueError("unsupported PNG")
    width, height, colour = header[0], header[1], header[3]
    size = height * (1 + width * _SAMPLES[colour])
    rows = zlib.decompressobj().decompress(b"".join(packed), size)
    if len(rows) < size:
        raise ValueError("truncated PNG")
    pixels = _unfiltered(np.frombuffer(rows, np.uint8).reshape(height, -1), _SAMPLES[colour])
    if colour == 3:
        if palette is None or pixels.max() >= len(palette):
            raise ValueError("colour missing from the palette")
        return palette[pixels[:, :, 0]]
    return np.repeat(pixels[:, :, :1], 3, axis=2) if colour in (0, 4) else pixels[:, :, :3]


def encode_png(pixels: np.ndarray) -> bytes:
    """An RGB image (height x width x 3 samples of 8 bits) as a PNG file, without loss."""
    height, width = pixels.shape[:2]
    rows = np.concatenate([np.zeros((height, 1), np.uint8), pixels.reshape(height, width * 3)], axis=1)  # no row filter
    parts = [(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)), (b"IDAT", zlib.compress(rows.tobytes())), (b"IEND", b"")]
    chunk = lambda name, body: struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    return SIGNATURE + b"".join(chunk(*part) for part in parts)
