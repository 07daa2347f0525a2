"""Inference-log validation, typed events, monitoring laws and streaming restarts."""

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strumline.operators import events as ev
from strumline.operators import monitoring as mon
from strumline.plans import logs as plans

LINE_DDL = "received_at timestamp, ddsource string, ddtags string, hostname string, service string, message string"


def _event(**over):
    # Made-up event for the test.
    base = {
        "event_id": "e1",
        "image_capture_timestamp": "2024-01-01T00:00:00Z",
        "session_id": "s1",
        "model_version": "beta",
        "image_filename": "2024_01_01__00_00_00",
        "image_hash": "h",
        "image_width_px": 10,
        "image_height_px": 10,
        "image_format": "PNG",
        "image_file_size_bytes": 1,
        "num_channels": 3,
        "predicted_class": "electric",
        "confidence_score": 0.9,
        "all_class_probabilities": {"acoustic": 0.9, "electric": 0.9},
        "inference_latency_ms": 1.5,
    }
    base.update(over)
    return {k: v for k, v in base.items() if v is not ...}


def _lines(spark, messages):
    t = datetime(2024, 1, 1, 1)
    rows = [(t, "src", "env:prod,model_version:beta", "h", "svc", m if isinstance(m, str) else json.dumps(m)) for m in messages]
    return spark.createDataFrame(rows, LINE_DDL)


def test_event_rules(spark):
    msgs = [
        _event(),
        _event(num_channels=...),
        _event(confidence_score=1.0001),
        _event(inference_latency_ms=-1),
        _event(predicted_class="not_guitar"),
        _event(image_capture_timestamp="2024-01-01T00:00:00"),
        _event(all_class_probabilities={"acoustic": 0.5}),
        _event(num_channels=5, image_width_px=0),
        '{"event_id": "e9", "image_hash": ',
        "[1, 2]",
    ]
    got = [(r.valid, r.errors) for r in ev.validate_log_lines(_lines(spark, msgs)).collect()]
    assert got[0] == (True, [])
    assert got[1] == (True, [])
    assert got[2] == (False, ["confidence_score"])
    assert got[3] == (False, ["inference_latency_ms"])
    assert got[4] == (False, ["predicted_class"])
    assert got[5] == (False, ["image_capture_timestamp"])
    assert got[6] == (False, ["all_class_probabilities.electric"])
    assert got[7] == (False, ["image_width_px", "num_channels"])
    assert got[8] == (False, ["message"])
    assert got[9] == (False, ["message"])


def test_field_types_are_those_of_the_field_itself(spark):
    repeated = json.dumps(_event())[:-1] + ', "session_id": 5}'
    msgs = [_event(session_id=5, extra={"session_id": "s"}), repeated, _event(image_width_px="10"), _event(num_channels=None), json.dumps(_event()) + " x"]
    got = [r.errors for r in ev.validate_log_lines(_lines(spark, msgs).unionByName(_lines(spark, ["x"]).withColumn("message", F.lit(None).cast("string")))).collect()]
    assert got == [["session_id"], ["session_id"], ["image_width_px"], [], ["message"], ["message"]]


def test_defaults_and_first_delivery(spark):
    msgs = [_event(num_channels=...), _event(event_id="e2")]
    lines = _lines(spark, msgs).unionByName(
        _lines(spark, [_event(event_id="e2", confidence_score=0.5)]).withColumn("received_at", F.lit(datetime(2024, 1, 1, 0, 30)))
    )
    rows = {r.event_id: r for r in ev.load_events(lines).collect()}
    assert rows["e1"].num_channels == 3 and rows["e1"].prob_not_guitar == 0.0 and rows["e1"].env == "prod"
    assert rows["e2"].confidence_score == 0.5


def test_serialize_round_trip(spark, sf001):
    events = plans.valid_events(spark, sf001)
    msgs = plans.serialize_events(spark, sf001)
    back = ev.load_events(
        msgs.join(events.select("event_id", "received_at"), "event_id").select(
            "received_at", F.lit("s").alias("ddsource"), "ddtags", F.lit("h").alias("hostname"), F.lit("svc").alias("service"), "message"
        )
    )
    cols = [c for c in events.columns if c not in ("input_method",)]
    assert sorted(map(tuple, back.select(cols).collect()), key=repr) == sorted(map(tuple, events.select(cols).collect()), key=repr)


def test_percentiles_are_nearest_rank(spark, sf001):
    events = plans.valid_events(spark, sf001)
    got = {(r.day, r.model_version, r.predicted_class): (r.events, r.p50_latency_ms, r.p95_latency_ms) for r in mon.confidence_metrics(events).collect()}
    raw = events.select(F.to_date("image_capture_timestamp").alias("d"), "model_version", "predicted_class", "inference_latency_ms").collect()
    groups = {}
    for r in raw:
        groups.setdefault((r.d, r.model_version, r.predicted_class), []).append(r.inference_latency_ms)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n - 1e-9) - 1])


def test_drift_window_counts_calendar_days(spark):
    rows = [("v", datetime(2024, 1, d), c) for d, c in [(1, 0.9), (3, 0.5), (9, 0.7)]]
    events = spark.createDataFrame(rows, "model_version string, image_capture_timestamp timestamp, confidence_score double")
    out = {r.day.day: (r.rolling_events, round(r.rolling_mean, 6), r.alert) for r in mon.rolling_drift(mon.daily_confidence(events), 0.75).collect()}
    assert out == {1: (1, 0.9, False), 3: (2, 0.7, True), 9: (2, 0.6, True)}
