"""Jobs over the shipped inference log: validation, the typed event table, monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline import schemas
from strumline.operators import events as ev
from strumline.operators import monitoring as mon
from strumline.session import cut_lineage, scratch_path
from strumline.sources import sinks
from strumline.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_log")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, validated, de-duplicated events of the log."""
    return ev.load_events(_lines(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its validity and failing fields."""
    return ev.validate_log_lines(_lines(spark, data_dir)).select("received_at", "event_id", "valid", "errors")


def load_inference_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The typed event table: valid lines, one row per event id. It is kept in ``out/events`` by
    capture day, and bad lines in ``out/quarantine`` with their errors; a second run adds nothing."""
    root = out or scratch_path(spark, "inference-log")
    lines = _lines(spark, data_dir)
    sinks.append_new_records(ev.quarantined_lines(lines), f"{root}/quarantine")
    sinks.append_new_events(ev.load_events(lines), f"{root}/events")
    return sinks.read_events(spark, f"{root}/events").select(*schemas.EVENT_COLUMNS)


def serialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events written back as log messages with their tags."""
    e = valid_events(spark, data_dir)
    return e.select("event_id", ev.log_tags("env", "model_version").alias("ddtags"), ev.event_message(e).alias("message"))


def write_events(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the valid events to a permanent log partitioned by capture day (existing
    event ids are not written again) and summarise the written log per day."""
    target = log_path or scratch_path(spark, "event-log")
    sinks.append_new_events(valid_events(spark, data_dir), target, target + "-dead-letter")
    written = sinks.read_events(spark, target)
    return written.groupBy("day").agg(F.count_distinct("event_id").alias("events"))


def clean_event_log(events: DataFrame, out: str) -> DataFrame:
    """Write the events to a log in ``out``, a new folder, without the file names that users gave their
    pictures. Returns the events whose name was replaced. No table or checkpoint holds an old name."""
    cleaned = cut_lineage(ev.without_user_filenames(events))
    sinks.append_new_events(cleaned.select(*schemas.EVENT_COLUMNS), out)
    return cleaned.where("replaced").select("event_id", "image_filename")


def remove_user_filenames(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the valid events into an event log that holds no file name given by a user."""
    return clean_event_log(valid_events(spark, data_dir), out or scratch_path(spark, "clean-event-log"))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pictures' properties and the model's confidence moved from month to month."""
    return mon.input_drift(valid_events(spark, data_dir)).select("month", "property", "events", "previous_events", "distance")


def confidence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.confidence_metrics(valid_events(spark, data_dir))


def confidence_drift(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    daily = mon.daily_confidence(valid_events(spark, data_dir))
    return mon.rolling_drift(daily, threshold).select("model_version", "day", "events", "rolling_events", "rolling_mean", "alert")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two deployed model versions agree on the images that both scored."""
    return mon.version_agreement(valid_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.session_summary(valid_events(spark, data_dir))


def dedupe_rerun_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.collapse_reruns(valid_events(spark, data_dir))


def late_log_arrivals(spark: SparkSession, data_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    late = mon.late_arrivals(valid_events(spark, data_dir), max_delay_seconds)
    return late.select("event_id", "session_id", "image_capture_timestamp", "received_at", "delay_seconds")


def low_confidence_review(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    e = valid_events(spark, data_dir).where(F.col("confidence_score") < F.lit(threshold))
    return e.select(
        "event_id", "session_id", "image_hash", "model_version", "predicted_class", "confidence_score", mon.capture_day().alias("day")
    )


def busiest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.busiest_sessions(valid_events(spark, data_dir)).select("rank", "session_id", "events", "distinct_images")


def most_submitted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.most_submitted_images(valid_events(spark, data_dir)).select("rank", "image_hash", "sessions", "events")


def daily_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.daily_class_share(valid_events(spark, data_dir))


def input_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.input_method_mix(valid_events(spark, data_dir)).select("day", "method", "events", "share")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.approx_latency_percentiles(valid_events(spark, data_dir))


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.approx_daily_uniques(valid_events(spark, data_dir))


def session_windows(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Batch sessionisation of the valid events (30-minute inactivity gap)."""
    return mon.session_windows(valid_events(spark, data_dir), gap_minutes)
