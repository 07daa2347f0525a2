"""Declared schemas and enum values of the catalog, image profiles and inference events."""

from __future__ import annotations

from pyspark.sql import types as T

# Class names in the model's output order.
CLASSES = ("acoustic", "electric")
# Image sources known to the catalog; folders use the lower-cased names.
SOURCES = ("UNSPLASH", "REDDIT", "MANUFACTURER_SITE", "MYSELF")
# Stages and splits of the folder layout.
STAGES = ("raw", "curated", "splits")
SPLITS = ("train", "val", "test")
# Image formats the model accepts, after upper-casing.
ACCEPTED_FORMATS = ("JPEG", "JPG", "PNG", "WEBP")
# File extensions the upload form and the folder ingest admit.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
# Upload size limit of the form: 5 MB.
MAX_UPLOAD_BYTES = 5 * 1024 * 1024
# Root of the image folder tree as stored in the file listing.
IMAGE_ROOT = "/data/guitar-images"

FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("internal_id", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("source_id", T.StringType(), True),
        T.StructField("image_url", T.StringType(), True),
        T.StructField("original_filename", T.StringType(), False),
        T.StructField("search_query", T.StringType(), True),
        T.StructField("acquired_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("license", T.StringType(), True),
        T.StructField("width", T.IntegerType(), False),
        T.StructField("height", T.IntegerType(), False),
        T.StructField("filesize_bytes", T.LongType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("image_hash", T.StringType(), True),
    ]
)

CANDIDATES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("internal_id", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("source_id", T.StringType(), True),
        T.StructField("image_url", T.StringType(), True),
        T.StructField("original_filename", T.StringType(), True),
        T.StructField("search_query", T.StringType(), True),
        T.StructField("acquired_at", T.StringType(), True),
        T.StructField("ingested_at", T.StringType(), True),
        T.StructField("license", T.StringType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("filesize_bytes", T.LongType(), True),
        T.StructField("image_hash", T.StringType(), True),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), False),
        T.StructField("session_id", T.StringType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        T.StructField("client_time", T.StringType(), True),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("upload_name", T.StringType(), True),
        T.StructField("upload_bytes", T.BinaryType(), True),
        T.StructField("upload_length", T.LongType(), True),
        T.StructField("camera_bytes", T.BinaryType(), True),
        T.StructField("camera_length", T.LongType(), True),
        T.StructField("logits", T.ArrayType(T.DoubleType()), True),
        T.StructField("latency_s", T.DoubleType(), True),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("ddsource", T.StringType(), False),
        T.StructField("ddtags", T.StringType(), False),
        T.StructField("hostname", T.StringType(), False),
        T.StructField("service", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
    ]
)

FEATURES = T.StructType(
    [
        T.StructField("image_hash", T.StringType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("source", T.StringType(), False),
        T.StructField("features", T.ArrayType(T.FloatType()), True),
    ]
)

EVAL_SCORES = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("image_hash", T.StringType(), False),
        T.StructField("logits", T.ArrayType(T.DoubleType()), False),
        T.StructField("evaluated_at", T.TimestampType(), False),
    ]
)

# The JSON message of one inference event as shipped to the log service.
EVENT_MESSAGE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("image_capture_timestamp", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("image_filename", T.StringType()),
        T.StructField("image_hash", T.StringType()),
        T.StructField("image_width_px", T.IntegerType()),
        T.StructField("image_height_px", T.IntegerType()),
        T.StructField("image_format", T.StringType()),
        T.StructField("image_file_size_bytes", T.LongType()),
        T.StructField("num_channels", T.IntegerType()),
        T.StructField("predicted_class", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField(
            "all_class_probabilities",
            T.StructType(
                [
                    T.StructField("acoustic", T.DoubleType()),
                    T.StructField("electric", T.DoubleType()),
                    T.StructField("not_guitar", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("inference_latency_ms", T.DoubleType()),
        T.StructField("input_method", T.StringType()),
    ]
)

# Typed, validated inference event with flattened probabilities.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("image_capture_timestamp", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("image_filename", T.StringType()),
        T.StructField("image_hash", T.StringType()),
        T.StructField("image_width_px", T.IntegerType()),
        T.StructField("image_height_px", T.IntegerType()),
        T.StructField("image_format", T.StringType()),
        T.StructField("image_file_size_bytes", T.LongType()),
        T.StructField("num_channels", T.IntegerType()),
        T.StructField("predicted_class", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("prob_acoustic", T.DoubleType()),
        T.StructField("prob_electric", T.DoubleType()),
        T.StructField("prob_not_guitar", T.DoubleType()),
        T.StructField("inference_latency_ms", T.DoubleType()),
        T.StructField("input_method", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("env", T.StringType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENTS.fields]

WHOLE_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)
