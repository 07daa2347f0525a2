"""Decoded pixels, input tensors and the folder reader. All files are made by the tests."""

import os
import random
import struct
import zlib

import numpy as np
import pytest

from strumline import schemas
from strumline.functions.png import decode_png
from strumline.operators.models import CHANNEL_MEAN, CHANNEL_STD, input_tensors
from strumline.plans.files import read_image_folders


def filtered(pixels, kinds):
    """The rows of an image, each with the given PNG filter, one byte after the other."""
    height, width, samples = pixels.shape
    flat, out = pixels.reshape(height, width * samples).astype(int).tolist(), b""
    for r, row in enumerate(flat):
        line = []
        for k, value in enumerate(row):
            a = row[k - samples] if k >= samples else 0
            b = flat[r - 1][k] if r else 0
            c = flat[r - 1][k - samples] if r and k >= samples else 0
            nearest = min((a, b, c), key=lambda v: abs(a + b - c - v))
            line.append((value - (0, a, b, (a + b) // 2, nearest)[kinds[r]]) % 256)
        out += bytes([kinds[r], *line])
    return out


def png(pixels, colour, palette=None, kinds=None, cut=0):
    height, width = pixels.shape[:2]
    chunk = lambda name, body: struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    body = zlib.compress(filtered(pixels, kinds or [k % 5 for k in range(height)]))
    half = len(body) // 2
    parts = [chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)), chunk(b"PLTE", palette) if palette else b""]
    whole = b"\x89PNG\r\n\x1a\n" + b"".join(parts) + chunk(b"IDAT", body[:half]) + chunk(b"IDAT", body[half:]) + chunk(b"IEND", b"")
    return whole[: len(whole) - cut]


@pytest.mark.parametrize("colour, samples", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_filters_are_undone(colour, samples):
    for seed, shape in enumerate([(1, 1), (9, 5), (4, 13)]):
        pixels = np.random.default_rng(seed).integers(0, 256, (*shape, samples), dtype=np.uint8)
        expected = pixels[:, :, :3] if samples > 2 else np.repeat(pixels[:, :, :1], 3, axis=2)
        assert (decode_png(png(pixels, colour)) == expected).all()


def test_png_palette():
    colours = np.array([[1, 2, 3], [250, 251, 252]], np.uint8)
    pixels = np.array([[[0], [1]], [[1], [0]]], np.uint8)
    assert (decode_png(png(pixels, 3, colours.tobytes())) == colours[pixels[:, :, 0]]).all()
    with pytest.raises(ValueError):
        decode_png(png(pixels, 3, colours[:1].tobytes()))


def test_tensors_and_reasons(spark):
    plain = np.full((30, 50, 3), (255, 0, 51), np.uint8)
    halves = np.zeros((224, 224, 1), np.uint8)
    halves[:, 112:] = 255
    files = [(1, png(plain, 2)), (2, png(halves, 0)), (3, png(plain, 2, cut=60)), (4, b"\xff\xd8\xff\xe0 no picture"), (5, b"text"), (6, b""), (7, None)]
    got = {r["image_id"]: r for r in input_tensors(spark.createDataFrame(files, "image_id long, content binary")).collect()}
    norm = lambda value, channel: (value / 255 - CHANNEL_MEAN[channel]) / CHANNEL_STD[channel]
    tensor = np.array(got[1]["tensor"]).reshape(3, 224, 224)
    assert all(np.allclose(tensor[c], norm(v, c), atol=1e-5) for c, v in enumerate((255, 0, 51)))
    assert (got[1]["width"], got[1]["height"], got[1]["status"]) == (50, 30, "ok")
    kept = np.array(got[2]["tensor"]).reshape(3, 224, 224)  # already of the right size
    assert np.allclose(kept[0, :, :112], norm(0, 0), atol=1e-5) and np.allclose(kept[0, :, 112:], norm(255, 0), atol=1e-5)
    assert got[3]["status"].startswith("broken PNG") and "JPEG" in got[4]["status"]
    assert [got[k]["status"] for k in (5, 6, 7)] == ["not a PNG or JPEG image", "empty", "empty"]
    assert all(got[k]["tensor"] is None for k in range(3, 8))


def test_every_file_of_a_tree_is_read_once(spark, scratch):
    r = random.Random(3)
    names = ["a.jpg", ".hidden.png", "_temporary.png", "ünï cödé 100%20 #?.JPG", "no suffix", "x" * 255, "a=b.png", "deep/er/.still/_here/photo.png", "line\nbreak.png"]
    made = {}
    for k, name in enumerate([*names, *(f"many/{i}.bin" for i in range(40))]):
        path = f"{scratch}/tree/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        made[f"/pictures/{name}"] = (1_700_000_000 + k, r.randbytes(k % 7 * 100))
        with open(path, "wb") as file:
            file.write(made[f"/pictures/{name}"][1])
        os.utime(path, (1_700_000_000 + k,) * 2)
    os.makedirs(f"{scratch}/tree/empty folder")
    table = read_image_folders(spark, f"{scratch}/tree", root="/pictures", out=f"{scratch}/table")
    assert table.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.FILES]
    rows = table.collect()
    assert len(rows) == len(made)
    assert {x["path"]: (x["length"], bytes(x["content"])) for x in rows} == {p: (len(c), c) for p, (_, c) in made.items()}
    times = {x["path"]: x["t"] for x in table.selectExpr("path", "unix_timestamp(modification_time) t").collect()}
    assert times == {p: t for p, (t, _) in made.items()}
    os.makedirs(f"{scratch}/nothing")
    assert read_image_folders(spark, f"{scratch}/nothing").count() == 0
