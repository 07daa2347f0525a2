"""Monitoring aggregates over the valid inference events.

Every aggregate groups by low-cardinality keys (day, model version, class, session,
image) with map-side partial aggregation, so a hot session or a popular image is
reduced before the shuffle. Exact percentiles use ``percentile_disc``, whose buffer
holds one counter per distinct value (latencies come in 0.1 ms steps), not one entry
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strumline.session import cut_lineage


def capture_day(ts: str = "image_capture_timestamp"):
    return F.to_date(F.col(ts))


def _pct_disc(col: str, p: float):
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def confidence_metrics(events: DataFrame) -> DataFrame:
    """Per UTC capture day, model version and class: count, mean confidence, mean
    latency and nearest-rank p50 / p95 latency."""
    return (
        events.withColumn("day", capture_day())
        .groupBy("day", "model_version", "predicted_class")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("confidence_score").alias("mean_confidence"),
            F.avg("inference_latency_ms").alias("mean_latency_ms"),
            _pct_disc("inference_latency_ms", 0.5).alias("p50_latency_ms"),
            _pct_disc("inference_latency_ms", 0.95).alias("p95_latency_ms"),
        )
    )


def daily_confidence(events: DataFrame) -> DataFrame:
    """Per model version and capture day: event count and confidence sum."""
    return (
        events.withColumn("day", capture_day())
        .groupBy("model_version", "day")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("confidence_score").alias("conf_sum"))
    )


def rolling_drift(daily: DataFrame, threshold: float, days: int = 7) -> DataFrame:
    """Rolling ``days``-day mean confidence per version, over calendar days (days
    without events add nothing), with ``alert`` when it is strictly below ``threshold``.

    The window runs over the daily table (versions x days), never over events.
    """
    w = (
        Window.partitionBy("model_version")
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-(days - 1), 0)
    )
    return (
        daily.withColumn("rolling_events", F.sum("events").over(w))
        .withColumn("rolling_mean", F.sum("conf_sum").over(w) / F.col("rolling_events"))
        .withColumn("alert", F.col("rolling_mean") < F.lit(threshold))
    )


#: What the service records of each picture, and how sure the model was.
DRIFT_PROPERTIES = ("image_width_px", "image_height_px", "image_file_size_bytes", "num_channels", "confidence_score")


def input_drift(events: DataFrame, properties: tuple[str, ...] = DRIFT_PROPERTIES) -> DataFrame:
    """How far each property's distribution moved between a month and the one with events before it: the
    largest difference, over all values v, of the shares of events whose property is at most v.

    Events are first counted by value. The counts are sorted over all tasks, and summed within and
    then across them, so a month of many values is not put into one task.
    """
    month = F.trunc(capture_day(), "month").alias("month")
    value = lambda p: F.struct(F.lit(p).alias("property"), F.col(p).cast("double").alias("value"))
    counts = events.select(month, F.inline(F.array(*map(value, properties)))).groupBy("month", "property", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.where("value is not null"))
    sizes = counts.groupBy("month", "property").agg(F.sum("n").alias("events"))  # a row per month and property
    earlier = Window.partitionBy("property").orderBy("month")
    pairs = sizes.select("*", *(F.lag(c).over(earlier).alias(f"previous_{c}") for c in ("month", "events"))).where("previous_month is not null")
    now = counts.join(pairs.select("month", "property"), ["month", "property"]).select("month", "property", "value", "n", F.lit(0).alias("before"))
    old = pairs.select("month", "property", F.col("previous_month").alias("_old"))
    before = counts.withColumnRenamed("month", "_old").join(old, ["_old", "property"]).select("month", "property", "value", F.lit(0).alias("n"), F.col("n").alias("before"))
    both = now.unionByName(before).groupBy("month", "property", "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    placed = cut_lineage(both.repartitionByRange("month", "property", "value").withColumn("part", F.spark_partition_id()))

    key = ["month", "property"]
    sums = placed.groupBy(*key, "part").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    ahead = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sums.select(*key, "part", *(F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in ("n", "before")))
    within = Window.partitionBy(*key, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sofar = placed.select(*key, "part", *(F.sum(c).over(within).alias(c) for c in ("n", "before")))
    share = lambda c, total: (F.col(c) + F.col(f"{c}_ahead")) / F.col(total)
    apart = F.max(F.abs(share("n", "events") - share("before", "previous_events"))).alias("distance")
    return sofar.join(ahead, [*key, "part"]).join(pairs, key).groupBy(*key, "events", "previous_events").agg(apart)


def version_agreement(events: DataFrame) -> DataFrame:
    """How often each pair of model versions agrees on the images that both scored.

    An image's latest event counts for each version, whoever submitted it.
    """
    latest = F.max(F.struct("image_capture_timestamp", "event_id", "predicted_class", "confidence_score"))
    scored = cut_lineage(events.groupBy("image_hash", "model_version").agg(latest.alias("e")))
    side = lambda s: scored.select(
        "image_hash", F.col("model_version").alias(f"version_{s}"), F.col("e.predicted_class").alias(f"class_{s}"), F.col("e.confidence_score").alias(f"score_{s}")
    )
    pairs = side("a").join(side("b"), "image_hash").where("version_a < version_b")
    return pairs.groupBy("version_a", "version_b").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("class_a") == F.col("class_b")).alias("agreeing"),
        F.avg("score_a").alias("mean_confidence_a"),
        F.avg("score_b").alias("mean_confidence_b"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("image_hash").alias("distinct_images"),
        F.min("image_capture_timestamp").alias("first_capture"),
        F.max("image_capture_timestamp").alias("last_capture"),
        F.avg("confidence_score").alias("mean_confidence"),
    )


def collapse_reruns(events: DataFrame) -> DataFrame:
    """One row per (session, image): the first event's id, the event count and re-runs."""
    return (
        events.groupBy("session_id", "image_hash")
        .agg(
            F.min(F.struct("image_capture_timestamp", "event_id")).alias("_first"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("session_id", "image_hash", F.col("_first.event_id").alias("event_id"), "events", (F.col("events") - 1).alias("reruns"))
    )


def late_arrivals(events: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    delay = (F.unix_micros("received_at") - F.unix_micros("image_capture_timestamp")) / F.lit(1_000_000.0)
    return events.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > F.lit(max_delay_seconds))


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``rank`` (a top-k, then a
    window over at most ``n`` rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_sessions(events: DataFrame, n: int = 20) -> DataFrame:
    per = events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("image_hash").alias("distinct_images")
    )
    return top_n(per, [F.desc("events"), F.asc("session_id")], n)


def most_submitted_images(events: DataFrame, n: int = 20) -> DataFrame:
    per = events.groupBy("image_hash").agg(
        F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("events")
    )
    return top_n(per, [F.desc("sessions"), F.desc("events"), F.asc("image_hash")], n)


def daily_class_share(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("day", capture_day())
        .groupBy("day", "model_version")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg((F.col("predicted_class") == "electric").cast("double")).alias("electric_share"),
            F.avg("confidence_score").alias("mean_confidence"),
        )
    )


def input_method_mix(events: DataFrame) -> DataFrame:
    per = (
        events.withColumn("day", capture_day())
        .withColumn("method", F.coalesce("input_method", F.lit("unknown")))
        .groupBy("day", "method")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return per.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("day")))


def approx_latency_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p95/p99 latency per version from a quantile sketch (rank error <= 1/accuracy)."""
    q = F.percentile_approx("inference_latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        events.withColumn("day", capture_day())
        .groupBy("day", "model_version")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("day", "model_version", "events", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))
    )


def approx_daily_uniques(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Daily event count and HyperLogLog++ estimates of distinct images and sessions."""
    return (
        events.withColumn("day", capture_day())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("image_hash", rsd).alias("images"),
            F.approx_count_distinct("session_id", rsd).alias("sessions"),
        )
    )


def _join_close(pieces: DataFrame, keys: list[str], gap_micros: int) -> DataFrame:
    """Join the pieces of each key whose pause is at most the gap."""
    order = Window.partitionBy(*keys).orderBy("start", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.unix_micros("start") - F.unix_micros(reached) > gap_micros).cast("int"), F.lit(1))
    numbered = pieces.withColumn("_opens", opens).withColumn("_window", F.sum("_opens").over(order))
    return numbered.groupBy(*keys, "_window").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("total").alias("total")
    )


def session_windows(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each session's events where the capture gap exceeds ``gap_minutes``.

    A window runs from its first capture to its last capture plus the gap. Events are first
    joined within each session and hour, then the few resulting pieces within each session,
    so no task sorts all events of a busy session.
    """
    gap = gap_minutes * 60 * 1_000_000
    single = events.select(
        "session_id",
        F.date_trunc("hour", "image_capture_timestamp").alias("_hour"),
        F.col("image_capture_timestamp").alias("start"),
        F.col("image_capture_timestamp").alias("last"),
        F.lit(1).cast("long").alias("events"),
        F.col("confidence_score").alias("total"),
    )
    windows = _join_close(_join_close(single, ["session_id", "_hour"], gap).drop("_window"), ["session_id"], gap)
    return windows.select(
        "session_id",
        F.col("start").alias("window_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("window_end"),
        "events",
        (F.col("total") / F.col("events")).alias("mean_confidence"),
    )
