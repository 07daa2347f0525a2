"""Column helpers: names, suffixes, source ids, rounding, scores and time rules."""

import math
from datetime import datetime

from strumline.functions import paths, times


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_extract_source_id_cases(spark):
    names = [
        ("jane-doe-Ab3_x-9QrSt-unsplash.jpg",),
        ("short-unsplash.jpg",),
        ("Ab3_x-9QrSt-unsplash (1).jpg",),
        ("a.b.png",),
        ("Ab3_x-9QrSt-UNSPLASH.jpg",),
        (".hidden",),
    ]
    got = _one(spark, names, "n string", paths.extract_source_id("n"))
    assert got == ["Ab3_x-9QrSt", "short-unsplash", "Ab3_x-9QrSt-unsplash (1)", "a.b", "Ab3_x-9QrSt-UNSPLASH", ".hidden"]


def test_extensions_ignore_case_and_dot(spark):
    names = [("a.jpg",), ("B.JPG",), ("c.jpeg",), (".jpg",), ("d.jpg.bak",), ("e.",), ("f.png",)]
    assert _one(spark, names, "n string", paths.has_extension("n", ["JPG", ".png"])) == [True, True, False, False, False, False, True]
    assert all(_one(spark, names, "n string", paths.has_extension("n", None)))
    assert not any(_one(spark, names, "n string", paths.has_extension("n", [])))


def test_layout_columns(spark):
    rows = [
        ("/data/guitar-images/raw/reddit/electric/a b.jpg",),
        ("/data/guitar-images/raw/reddit/electric/sub/x.jpg",),
        ("/data/guitar-images/curated/acoustic/y.png",),
        ("/data/guitar-images/splits/val/electric/z.webp",),
        ("/data/guitar-images/raw/flickr/electric/q.jpg",),
    ]
    df = spark.createDataFrame(rows, "path string")
    cols = paths.layout_columns("path")
    got = [tuple(r) for r in df.select(*[cols[k] for k in ("stage", "source", "split", "label", "file_name")]).collect()]
    assert got == [
        ("raw", "REDDIT", None, "electric", "a b.jpg"),
        (None, None, None, None, None),
        ("curated", None, None, "acoustic", "y.png"),
        ("splits", None, "val", "electric", "z.webp"),
        (None, None, None, None, None),
    ]


def test_zoned_time_rules(spark):
    rows = [
        ("2024-01-01T09:00:00+09:00",),
        ("2024-01-01T09:00:00",),
        ("2024-01-01T09:00:00.5Z",),
        ("2024-02-30T00:00:00Z",),
        ("",),
        (None,),
        ("2024-01-01 09:00:00+09:00",),
    ]
    got = _one(spark, rows, "t string", times.parse_iso_zoned("t"))
    assert got[0] == datetime(2024, 1, 1, 0, 0, 0)
    assert got[1] is None
    assert got[2] == datetime(2024, 1, 1, 9, 0, 0, 500000)
    assert got[3:] == [None, None, None, None]
    assert _one(spark, [(datetime(2024, 1, 2, 3, 4, 5, 999),)], "t timestamp", times.anonymous_filename("t")) == ["2024_01_02__03_04_05"]
