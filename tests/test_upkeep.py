"""Upkeep of the catalog and the event log, drift and calibration, against plain Python."""

import datetime as dt
import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from strumline.operators.monitoring import DRIFT_PROPERTIES, input_drift
from strumline.plans import logs
from strumline.plans.catalog import sync_moved_files

RAW = "/data/guitar-images/raw/unsplash"


def test_moved_files_keep_their_rows(spark, scratch):
    digest = lambda content: hashlib.sha256(content).hexdigest()
    files = [
        (f"{RAW}/acoustic/kept.jpg", b"1"), (f"{RAW}/acoustic/changed.jpg", b"new"), (f"{RAW}/electric/moved.jpg", b"3"),
        (f"{RAW}/electric/other content.jpg", b"4"), (f"{RAW}/electric/deep/er.jpg", b"5"), ("/data/guitar-images/raw/pexels/electric/source.jpg", b"6"),
        (f"{RAW}/electric/twice.jpg", b"7"), (f"{RAW}/acoustic/twice.jpg", b"7"), (f"{RAW}/electric/held.jpg", b"8"), (f"{RAW}/acoustic/empty.jpg", None),
    ]
    row = lambda i, name, content, folder="acoustic": (i, "UNSPLASH", f"{RAW}/{folder}/{name}" if name else None, "acoustic", content and digest(content), f"note {i}")
    catalog = [
        row(1, "kept.jpg", b"1"), row(2, "kept.jpg", None), row(3, "changed.jpg", b"2"), row(4, "moved.jpg", b"3"), row(5, "other content.jpg", b"?"),
        row(6, "er.jpg", b"5"), row(7, "source.jpg", b"6"), row(8, "twice.jpg", b"7", "old"), row(9, "twice.jpg", b"7", "older"), row(10, "twice.jpg", b"7", "oldest"),
        row(11, "held.jpg", b"8"), row(12, "held.jpg", b"8", "electric"), row(13, "moved.jpg", None), row(14, None, b"3"), row(15, "empty.jpg", b"9"),
    ]
    catalog = spark.createDataFrame(catalog, "id long, source string, path string, label string, image_hash string, note string")
    files = spark.createDataFrame(files, "path string, content binary")
    got = {r["id"]: (r["status"], r["path"], r["label"]) for r in sync_moved_files(spark, catalog, files, f"{scratch}/synced").collect()}
    status = {1: "kept", 2: "kept", 3: "changed", 4: "moved", 5: "missing", 6: "missing", 7: "missing", 10: "missing", 11: "missing", 12: "kept", 13: "missing", 15: "changed"}
    assert {i: s for i, (s, _, _) in got.items()} == status | {8: "moved", 9: "moved"}
    assert got[4][1:] == (f"{RAW}/electric/moved.jpg", "electric")
    assert [got[i][1:] for i in (8, 9)] == [(f"{RAW}/acoustic/twice.jpg", "acoustic"), (f"{RAW}/electric/twice.jpg", "electric")]
    written = spark.read.parquet(f"{scratch}/synced")
    assert written.columns == catalog.columns and written.count() == 15
    unchanged = ["id", "source", "image_hash", "note"]
    assert written.select(unchanged).exceptAll(catalog.select(unchanged)).isEmpty()
    again = {r["id"]: (r["status"], r["path"]) for r in sync_moved_files(spark, written, files).collect()}
    assert {i: p for i, (_, p) in again.items()} == {i: p for i, (_, p, _) in got.items()}
    assert "moved" not in {s for s, _ in again.values()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_input_drift(spark, folder, request):
    events = logs.valid_events(spark, request.getfixturevalue(folder))
    values = defaultdict(list)
    for r in events.selectExpr("date_format(image_capture_timestamp, 'yyyy-MM-01') month", *DRIFT_PROPERTIES).collect():
        for p in DRIFT_PROPERTIES:
            values[p, r["month"]].append(r[p])
    months = sorted({m for _, m in values})
    expected = {}
    for old, new in zip(months, months[1:]):
        for p in DRIFT_PROPERTIES:
            a, b = np.sort(values[p, new]), np.sort(values[p, old])
            at = np.concatenate([a, b])
            apart = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            expected[new, p] = (len(a), len(b), pytest.approx(apart, abs=1e-12))
    found = lambda df: {(str(r["month"]), r["property"]): (r["events"], r["previous_events"], r["distance"]) for r in df.collect()}
    got = found(input_drift(events))
    assert got == expected
    doubled = events.withColumns({p: F.col(p) * 2 for p in DRIFT_PROPERTIES})
    assert found(input_drift(doubled)) == got
    assert input_drift(events.limit(0)).count() == 0
