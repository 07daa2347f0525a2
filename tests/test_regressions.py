"""Rules that streams, the event log and validation keep under unusual input. Rows are made up."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from strumline.operators import events as ev
from strumline.operators import monitoring as mon
from strumline.operators.clusters import linked_components
from strumline.plans import quarantine
from strumline.session import prepare_session

LINE = "received_at timestamp, ddsource string, ddtags string, hostname string, service string, message string"


@pytest.fixture(autouse=True)
def prepared(spark):
    prepare_session(spark)


def event(**over):
    fields = {
        "event_id": "e1", "image_capture_timestamp": "2024-01-01T00:00:00Z", "session_id": "s1", "model_version": "beta",
        "image_filename": "f", "image_hash": "h", "image_width_px": 10, "image_height_px": 10, "image_format": "PNG",
        "image_file_size_bytes": 1, "num_channels": 3, "predicted_class": "electric", "confidence_score": 0.9,
        "all_class_probabilities": {"acoustic": 0.1, "electric": 0.9}, "inference_latency_ms": 1.5,
    }
    return fields | over


def lines(spark, events):
    rows = [(e.pop("at", datetime(2024, 1, 2)), "s", "env:x", "h", "g", e if isinstance(e, str) else json.dumps(e)) for e in events]
    return spark.createDataFrame(rows, LINE)


@pytest.mark.parametrize(
    "over, errors",
    [
        ({}, []),
        ({"session_id": 5}, ["session_id"]),
        ({"image_hash": {"a": 1}}, ["image_hash"]),
        ({"image_width_px": "640"}, ["image_width_px"]),
        ({"confidence_score": "0.9"}, ["confidence_score"]),
        ({"all_class_probabilities": {"acoustic": "0", "electric": 1}}, ["all_class_probabilities.acoustic"]),
    ],
)
def test_events_are_checked_by_json_type(spark, over, errors):
    assert ev.validate_log_lines(lines(spark, [event(**over)])).first()["errors"] == errors


def test_text_after_the_object_is_unparsable(spark):
    text = json.dumps(event())
    rows = [(datetime(2024, 1, 2), "s", "t", "h", "g", text + tail) for tail in (" x", "}", ", {}")]
    assert {tuple(r["errors"]) for r in ev.validate_log_lines(spark.createDataFrame(rows, LINE)).collect()} == {("message",)}


def test_lines_without_an_id_stay_separate_events(spark):
    nameless = [{k: v for k, v in event(session_id=s).items() if k != "event_id"} for s in ("a", "b", "b")]
    assert ev.load_events(lines(spark, nameless)).count() == 2


def test_session_windows_split_at_long_pauses_only(spark):
    start = datetime(2024, 1, 1, 23, 0)
    minutes = [0, 30, 61, 61, 90, 200, 229, 260]
    rows = [("s", start + timedelta(minutes=m), 0.5) for m in minutes]
    got = mon.session_windows(spark.createDataFrame(rows, "session_id string, image_capture_timestamp timestamp, confidence_score double"))
    assert sorted(((r["window_start"] - start).seconds // 60, r["events"]) for r in got.collect()) == [(0, 2), (61, 3), (200, 2), (260, 1)]


def test_quarantine_stores_each_record_once(spark, sf001, scratch):
    first = sorted(map(tuple, quarantine.quarantine_bad_records(spark, sf001, scratch).collect()))
    stored = [spark.read.parquet(f"{scratch}/{kind}").count() for kind in ("candidate", "event")]
    assert first == sorted(map(tuple, quarantine.quarantine_bad_records(spark, sf001, scratch).collect()))
    assert stored == [spark.read.parquet(f"{scratch}/{kind}").count() for kind in ("candidate", "event")] and min(stored) > 0


def test_long_chains_form_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(9001, 9000), (9001, 9002), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in linked_components(chain.unionByName(apart)).collect()}
    assert got == {n: 0 for n in range(3001)} | {9000: 9000, 9001: 9000, 9002: 9000}
