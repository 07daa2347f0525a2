"""Streams that start with nothing but bad rows, and a folder ingest stopped between any two writes.
Lines and files are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from test_images import png
from test_logs import _event, _lines

from strumline import schemas


@pytest.fixture
def bad_log(spark, scratch):
    _lines(spark, ["no JSON", _event(confidence_score=7)]).coalesce(1).write.parquet(f"{scratch}/inference_log.parquet")
    return scratch


class Stopped(Exception):
    pass


def arriving(spark, folder):
    root, start = schemas.IMAGE_ROOT, datetime(2024, 1, 1)
    names = ["a-AAAAAAAAAAA-unsplash.png", "b-AAAAAAAAAAA-unsplash.png", "c-BBBBBBBBBBB-unsplash.png", "bad.png", "notes.txt"]
    for part in range(2):
        rows = [
            (f"{root}/raw/unsplash/electric/{part}{name}", start + timedelta(days=part, hours=k), 5, b"junk" if name == "bad.png" else bytes(png(3 + k, 2 + part, 2)))
            for k, name in enumerate(names)
        ]
        spark.createDataFrame(rows, schemas.FILES).coalesce(1).write.mode("append").parquet(folder)


def test_times_and_ids_end_where_their_text_ends(spark):
    rows = [("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",)]
    from strumline.functions.times import parse_iso_utc_default, parse_iso_zoned

    got = spark.createDataFrame(rows, "t string").select(parse_iso_zoned("t").isNotNull(), parse_iso_utc_default("t").isNotNull()).collect()
    assert list(map(tuple, got)) == [(True, True), (False, False)]
