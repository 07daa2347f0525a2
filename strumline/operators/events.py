"""Inference events: validation of logged messages, typed event tables, building events
from scored submissions, and serialising them back into log-service messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.ids import stable_uuid
from strumline.functions.times import anonymous_filename, has_zone, iso_utc_text
from strumline.session import prepare_session

PROBS = "all_class_probabilities"
_STRING_FIELDS = ("session_id", "model_version", "image_filename", "image_hash", "image_format")


def _in_unit(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0.0) & (c <= 1.0)


def _failing(checks: list[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the failing checks (each check is True when it passes)."""
    flagged = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def typed_event_errors(df: DataFrame) -> Column:
    """Sorted failing field names of typed event rows (flattened probabilities)."""
    checks = [
        ("image_capture_timestamp", F.col("image_capture_timestamp").isNotNull()),
        *[(name, F.col(name).isNotNull()) for name in _STRING_FIELDS],
        ("image_width_px", F.col("image_width_px") >= 1),
        ("image_height_px", F.col("image_height_px") >= 1),
        ("image_file_size_bytes", F.col("image_file_size_bytes") >= 0),
        ("num_channels", F.col("num_channels").isNull() | F.col("num_channels").between(1, 4)),
        ("predicted_class", F.col("predicted_class").isin(list(schemas.CLASSES))),
        ("confidence_score", _in_unit(F.col("confidence_score"))),
        (f"{PROBS}.acoustic", _in_unit(F.col("prob_acoustic"))),
        (f"{PROBS}.electric", _in_unit(F.col("prob_electric"))),
        (f"{PROBS}.not_guitar", F.col("prob_not_guitar").isNull() | _in_unit(F.col("prob_not_guitar"))),
        (
            "inference_latency_ms",
            F.col("inference_latency_ms").isNotNull()
            & ~F.isnan("inference_latency_ms")
            & (F.col("inference_latency_ms") >= 0.0),
        ),
    ]
    return _failing(checks)


# Top-level fields of a shipped event message, in message order.
MESSAGE_FIELDS = [
    "event_id",
    "image_capture_timestamp",
    "session_id",
    "model_version",
    "image_filename",
    "image_hash",
    "image_width_px",
    "image_height_px",
    "image_format",
    "image_file_size_bytes",
    "num_channels",
    "predicted_class",
    "confidence_score",
    PROBS,
    "inference_latency_ms",
    "input_method",
]
PROB_FIELDS = ["acoustic", "electric", "not_guitar"]


_INTS = {"image_width_px": "int", "image_height_px": "int", "image_file_size_bytes": "bigint", "num_channels": "int"}
_DOUBLES = ("confidence_score", "inference_latency_ms")

# How a JSON value's type is written.
_JSON_TEXT = "STRING"
_JSON_INTEGER = r"BIGINT|DECIMAL\(\d+,0\)"
_JSON_NUMBER = r"BIGINT|DECIMAL.*|DOUBLE|FLOAT"


def parse_messages(lines: DataFrame) -> DataFrame:
    """Parse each message once, and read its typed fields from the parsed value.

    Adds ``is_object`` (the message is a JSON object), the typed fields (``m_<name>``) and the
    JSON type of each (``t_<name>``), null if it is absent or null; values of another type become
    NULL. If a message repeats a name, the last value counts.
    """
    prepare_session(lines.sparkSession)
    # In brackets, text after the object's end makes the whole malformed. As generated rows, the
    # parsed value and its fields are computed once, whatever is filtered or read from them later.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("message"), F.lit("]")))
    rows = lines.select("*", F.explode(F.array(parsed)).alias("_all"))
    value = lambda path, kind: F.try_variant_get("_all", f"$[0]{path}", kind)
    single = value("", "variant").isNotNull() & F.try_variant_get("_all", "$[1]", "variant").isNull()
    is_object = F.coalesce(single & F.startswith(F.schema_of_variant(value("", "variant")), F.lit("OBJECT")), F.lit(False))
    kinds = {f: _INTS.get(f, "double" if f in _DOUBLES else "string") for f in MESSAGE_FIELDS if f != PROBS}
    fields = {f: (f".{f}", kind) for f, kind in kinds.items()} | {f"prob_{f}": (f".{PROBS}.{f}", "double") for f in PROB_FIELDS}
    columns = [is_object.alias("is_object")]
    for name, (path, kind) in fields.items():
        columns += [value(path, kind).alias(f"m_{name}"), F.nullif(F.schema_of_variant(value(path, "variant")), F.lit("VOID")).alias(f"t_{name}")]
    return rows.select(*lines.columns, F.inline(F.array(F.struct(*columns))))


def _is_json(field: str, kind: str) -> Column:
    return F.col(f"t_{field}").rlike(f"^({kind})$")


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each log line's message and add the typed fields, ``event_id``, ``valid``
    and ``errors`` (sorted failing field names; ['message'] when the message is not a
    JSON object)."""
    parsed = parse_messages(lines)
    ts = F.col("m_image_capture_timestamp")
    whole = lambda name: _is_json(name, _JSON_INTEGER)
    share = lambda name: _is_json(name, _JSON_NUMBER) & _in_unit(F.col(f"m_{name}"))
    latency = F.col("m_inference_latency_ms")
    checks = [
        ("image_capture_timestamp", _is_json("image_capture_timestamp", _JSON_TEXT) & has_zone(ts) & ts.try_cast("timestamp").isNotNull()),
        *[(name, _is_json(name, _JSON_TEXT)) for name in _STRING_FIELDS],
        ("image_width_px", whole("image_width_px") & (F.col("m_image_width_px") >= 1)),
        ("image_height_px", whole("image_height_px") & (F.col("m_image_height_px") >= 1)),
        ("image_file_size_bytes", whole("image_file_size_bytes") & (F.col("m_image_file_size_bytes") >= 0)),
        ("num_channels", F.col("t_num_channels").isNull() | (whole("num_channels") & F.col("m_num_channels").between(1, 4))),
        ("predicted_class", F.col("m_predicted_class").isin(list(schemas.CLASSES))),
        ("confidence_score", share("confidence_score")),
        (f"{PROBS}.acoustic", share("prob_acoustic")),
        (f"{PROBS}.electric", share("prob_electric")),
        (f"{PROBS}.not_guitar", F.col("t_prob_not_guitar").isNull() | share("prob_not_guitar")),
        ("inference_latency_ms", _is_json("inference_latency_ms", _JSON_NUMBER) & ~F.isnan(latency) & (latency >= 0.0)),
    ]
    errors = F.when(~F.col("is_object"), F.array(F.lit("message"))).otherwise(_failing(checks))
    return (
        parsed.withColumn("errors", errors)
        .withColumn("valid", F.size("errors") == 0)
        .withColumn("event_id", F.when(F.col("is_object"), F.col("m_event_id")))
    )


def env_of(tags) -> Column:
    """The text between 'env:' and the next comma of a tag string."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.when(F.contains(t, F.lit("env:")), F.regexp_extract(t, r"env:([^,]*)", 1))


def typed_events(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed event columns of parsed lines, with defaults applied."""

    def m(field: str) -> Column:
        return F.col(f"m_{field}")

    # A valid line without an id gets one that its fields decide, so a second delivery has it too.
    fields = [m(f) for f in MESSAGE_FIELDS if f not in ("event_id", PROBS)]
    own_id = stable_uuid("logged-event", *fields)
    return checked.select(
        F.coalesce("event_id", own_id).alias("event_id"),
        m("image_capture_timestamp").try_cast("timestamp").alias("image_capture_timestamp"),
        *[m(n).alias(n) for n in ("session_id", "model_version", "image_filename", "image_hash")],
        m("image_width_px").alias("image_width_px"),
        m("image_height_px").alias("image_height_px"),
        m("image_format").alias("image_format"),
        m("image_file_size_bytes").alias("image_file_size_bytes"),
        F.coalesce(m("num_channels"), F.lit(3)).alias("num_channels"),
        m("predicted_class").alias("predicted_class"),
        m("confidence_score").alias("confidence_score"),
        m("prob_acoustic").alias("prob_acoustic"),
        m("prob_electric").alias("prob_electric"),
        F.coalesce(m("prob_not_guitar"), F.lit(0.0)).alias("prob_not_guitar"),
        m("inference_latency_ms").alias("inference_latency_ms"),
        m("input_method").alias("input_method"),
        F.col("received_at"),
        env_of("ddtags").alias("env"),
        F.coalesce(F.col("ddtags"), F.lit("")).alias("_tags"),
        *[F.col(k) for k in keep],
    )


def first_delivery(typed: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest ``received_at``, then the smallest message
    (then tags, so the choice is deterministic).

    Event ids are unique per prediction and only repeat through re-delivery, so each
    window partition holds a handful of lines and no id piles rows into one task; the
    window needs a single shuffle on ``event_id``.
    """
    w = Window.partitionBy("event_id").orderBy("received_at", "message", "_tags")
    return typed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(*schemas.EVENT_COLUMNS)


def load_events(lines: DataFrame) -> DataFrame:
    """The valid events: typed, defaulted and de-duplicated by ``event_id``."""
    valid = validate_log_lines(lines).where("valid")
    return first_delivery(typed_events(valid, keep=("message",)))


def without_user_filenames(events: DataFrame) -> DataFrame:
    """Replace every file name that is no bare capture time by the event's own, and tell in ``replaced``
    which events had one."""
    anonymous = F.coalesce(F.col("image_filename").rlike(r"\A[0-9]{4}(_[0-9]{2}){2}__[0-9]{2}(_[0-9]{2}){2}\z"), F.lit(False))
    name = F.when(F.col("replaced"), anonymous_filename("image_capture_timestamp")).otherwise(F.col("image_filename"))
    return events.withColumn("replaced", ~anonymous).withColumn("image_filename", name)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with their errors."""
    return validate_log_lines(lines).where(~F.col("valid")).select(
        "received_at", "event_id", "errors", "message", "ddtags", "hostname"
    )


def event_message(events: DataFrame, with_input_method: bool = False) -> Column:
    """JSON text of an event in the shipped message layout (probabilities nested,
    the capture time as ISO text with offset and microseconds, NULLs written out)."""
    fields = [
        "event_id",
        iso_utc_text("image_capture_timestamp").alias("image_capture_timestamp"),
        "session_id",
        "model_version",
        "image_filename",
        "image_hash",
        "image_width_px",
        "image_height_px",
        "image_format",
        "image_file_size_bytes",
        "num_channels",
        "predicted_class",
        "confidence_score",
        F.struct(
            F.col("prob_acoustic").alias("acoustic"),
            F.col("prob_electric").alias("electric"),
            F.col("prob_not_guitar").alias("not_guitar"),
        ).alias(PROBS),
        "inference_latency_ms",
    ]
    if with_input_method and "input_method" in events.columns:
        fields.append("input_method")
    return F.to_json(F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields]), {"ignoreNullFields": "false"})


def log_tags(env, model_version) -> Column:
    """'env:<lower-cased env>,model_version:<version>'."""
    e = F.col(env) if isinstance(env, str) else env
    v = F.col(model_version) if isinstance(model_version, str) else model_version
    return F.concat(F.lit("env:"), F.lower(e), F.lit(",model_version:"), v)


def envelope(
    events: DataFrame, env: str, host: str, log_source: str, service: str = "guitar-classifier", with_input_method: bool = True
) -> DataFrame:
    """Wrap events in the log-service envelope: source, service, host, tags, message."""
    return events.select(
        "*",
        F.lit(log_source).alias("ddsource"),
        F.lit(service).alias("service"),
        F.lit(host).alias("hostname"),
        log_tags(F.lit(env), F.col("model_version")).alias("ddtags"),
        event_message(events, with_input_method).alias("message"),
    )
