"""Model operators: image preprocessing into the classifier's input tensor, and batch
inference with a caller-supplied model loaded once per Python worker."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strumline.functions import scores as sc
from strumline.functions.png import SIGNATURE, decode_png
from strumline.session import ship_package

try:  # optional JPEG codec
    from PIL import Image  # type: ignore
except ImportError:
    Image = None

# Per-channel normalisation of the classifier's input (ImageNet statistics).
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)
INPUT_SIZE = 224


def _resample_axis(arr: np.ndarray, out_len: int, axis: int) -> np.ndarray:
    """Antialiased linear resampling along one axis (triangle filter widened by the
    scale factor when shrinking)."""
    in_len = arr.shape[axis]
    scale = in_len / out_len
    support = max(scale, 1.0)
    centers = (np.arange(out_len) + 0.5) * scale
    lo = np.floor(centers - support).astype(int)
    hi = np.ceil(centers + support).astype(int)
    width = int((hi - lo).max()) + 1
    idx = lo[:, None] + np.arange(width)[None, :]
    w = np.maximum(0.0, 1.0 - np.abs((idx + 0.5 - centers[:, None]) / support))
    valid = (idx >= 0) & (idx < in_len)
    w = np.where(valid, w, 0.0)
    w = w / np.maximum(w.sum(axis=1, keepdims=True), 1e-12)
    idx = np.clip(idx, 0, in_len - 1)
    moved = np.moveaxis(arr, axis, 0)
    out = np.einsum("ow,ow...->o...", w, moved[idx])
    return np.moveaxis(out, 0, axis)


def resized(rgb: np.ndarray, height: int, width: int) -> np.ndarray:
    """The image's samples at another size, not rounded."""
    return _resample_axis(_resample_axis(rgb.astype(np.float64), height, 0), width, 1)


def to_input_tensor(rgb: np.ndarray) -> np.ndarray:
    """HxWx3 uint8 RGB -> flat float32 CHW tensor resized to 224x224 and normalised."""
    x = resized(rgb, INPUT_SIZE, INPUT_SIZE) / 255.0
    x = (x - np.array(CHANNEL_MEAN)) / np.array(CHANNEL_STD)
    return np.ascontiguousarray(x.transpose(2, 0, 1), dtype=np.float32).reshape(-1)


def decode_image(data: bytes | None) -> tuple[np.ndarray | None, str]:
    """The image's pixels (height x width x RGB) and ``ok``, or None and why there are none."""
    data = data or b""
    if data.startswith(SIGNATURE):
        try:
            return decode_png(data), "ok"
        except (ValueError, zlib.error) as err:
            return None, f"broken PNG: {err}"
    if data.startswith(b"\xff\xd8\xff"):
        if Image is None:
            return None, "no JPEG codec installed"
        try:
            with Image.open(io.BytesIO(data)) as picture:
                return np.asarray(picture.convert("RGB")), "ok"
        except OSError as err:
            return None, f"broken JPEG: {err}"
    return None, "not a PNG or JPEG image" if data else "empty"


def input_tensors(images: DataFrame, content: str = "content") -> DataFrame:
    """Replace the encoded images in ``content`` by ``status``, ``width``, ``height`` and the
    classifier's input ``tensor``, which is null unless the status is ``ok``.

    Images are decoded and sent on one by one, so a task holds few tensors at a time.
    """
    kept = [c for c in images.columns if c != content]
    added = [("status", T.StringType()), ("width", T.IntegerType()), ("height", T.IntegerType()), ("tensor", T.ArrayType(T.FloatType()))]
    schema = T.StructType([images.schema[c] for c in kept] + [T.StructField(*field) for field in added])

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                pixels, status = decode_image(batch.column(content)[k].as_py())
                height, width = pixels.shape[:2] if pixels is not None else (None, None)
                tensor = None if pixels is None else to_input_tensor(pixels)
                values = [
                    pa.array([status]),
                    pa.array([width], pa.int32()),
                    pa.array([height], pa.int32()),
                    pa.array([tensor], pa.list_(pa.float32())),
                ]
                row = [batch.column(c).slice(k, 1) for c in kept]
                yield pa.RecordBatch.from_arrays([*row, *values], [*kept, *(name for name, _ in added)])

    ship_package(images.sparkSession)
    return images.select(*kept, content).mapInArrow(run, schema)


def recorded_outputs_model() -> Callable[[np.ndarray], np.ndarray]:
    """A model that replays the outputs the serving model recorded for each input."""
    return lambda x: x


def classify(
    df: DataFrame,
    model_factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
    input_col: str,
    input_size: int = 2,
    batch_size: int = 64,
) -> DataFrame:
    """Score ``input_col`` with a model built once per Python worker, then turn its two
    outputs into rounded class scores and the predicted class.

    ``model_factory()`` returns a function from a (batch, features) float array to
    (batch, 2) logits; batches stay small because image tensors are large.
    """
    from pyspark.ml.functions import predict_batch_udf

    def make():
        model = model_factory()

        def predict(inputs: np.ndarray) -> np.ndarray:
            return np.asarray(model(inputs), dtype=np.float64)

        return predict

    predict = predict_batch_udf(
        make, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size, input_tensor_shapes=[[input_size]]
    )
    usable = F.coalesce(F.size(input_col) == input_size, F.lit(False))
    # The model only sees rows that have an input; the rest keep NULL outputs.
    scored = df.where(usable).withColumn("logits_out", predict(F.col(input_col).cast("array<double>"))).unionByName(
        df.where(~usable).withColumn("logits_out", F.lit(None).cast("array<double>"))
    )
    scored = sc.with_class_scores(scored, "logits_out")
    cls, conf = sc.top_class("acoustic", "electric")
    return scored.withColumn("predicted_class", cls).withColumn("confidence_score", conf)
