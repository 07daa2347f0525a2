"""Group pictures that are resized or re-encoded copies of each other.

Pictures are compared as thumbnails of 16 x 16 RGB values. Their distance is the mean absolute
difference of these values (0 to 255). All pictures within ``distance`` of each other share a group,
and the steps that link a group's pictures are at most 1.5 times as long. No pair is missed:

* Equal thumbnails are compared once.
* A thumbnail that almost equals another one of its block is represented by it. The blocks are small,
  so a large group of near copies shrinks before its pairs are compared.
* A few signed means of the values (brightness, left against right, ...) differ by no more than the
  pictures do. They span a grid, and each picture is put into all cells that lie within half the
  distance. Two pictures that are close enough then share a cell.
* Busy cells are dealt to blocks that meet in pairs. A task holds two blocks, and passes on which pictures
  hang together instead of all their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strumline.operators.clusters import linked_components
from strumline.operators.models import decode_image, resized
from strumline.session import cut_lineage, ship_package

DISTANCE = 2.0
THUMBNAIL = 16
BLOCK_ROWS = 512

_CELL = 12.0  # grid width, in sample values
_ROUNDING = 0.001  # thumbnails are stored as single floats


def _views() -> np.ndarray:
    """The grid's axes: weights from -1 to 1 for every value of a thumbnail."""
    half = np.where(np.arange(THUMBNAIL) < THUMBNAIL // 2, 1.0, -1.0)
    quarter = np.where(np.arange(THUMBNAIL) // (THUMBNAIL // 4) % 3 == 0, 1.0, -1.0)  # outside against middle
    flat, grey = np.ones(THUMBNAIL), np.ones(3)
    shapes = [(flat, flat, grey), (half, flat, grey), (flat, half, grey), (half, half, grey), (quarter, quarter, grey), (flat, flat, np.array([1.0, 0.0, -1.0]))]
    return np.stack([np.einsum("r,c,k->rck", *shape).ravel() for shape in shapes])


def thumbnails(pictures: DataFrame, content: str = "content") -> DataFrame:
    """Replace the encoded images by ``width``, ``height`` and ``thumbnail`` (single floats). Images
    that cannot be decoded are left out."""
    kept = [c for c in pictures.columns if c != content]

    def run(batches):
        for batch in batches:
            found = {"row": [], "width": [], "height": [], "thumbnail": []}
            for k, data in enumerate(batch.column(content)):
                pixels, _ = decode_image(data.as_py())
                if pixels is not None:
                    small = resized(pixels, THUMBNAIL, THUMBNAIL).astype("<f4")
                    for name, value in zip(found, (k, pixels.shape[1], pixels.shape[0], small.tobytes())):
                        found[name].append(value)
            rows = pa.array(found.pop("row"), pa.int64())
            columns = [pa.array(v, t) for v, t in zip(found.values(), (pa.int32(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in kept), *columns], [*kept, *found])

    ship_package(pictures.sparkSession)
    fields = ", ".join([*(f"`{c}` {pictures.schema[c].dataType.simpleString()}" for c in kept), "width int, height int, thumbnail binary"])
    return pictures.select(*kept, content).mapInArrow(run, fields)


def _samples(rows: pa.StructArray) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_py(), "<f4") for v in rows.field("thumbnail")])


def _blocks(shapes: DataFrame, cell: str = "cell") -> DataFrame:
    """The shapes of each cell in blocks of about ``BLOCK_ROWS``: ``cell``, ``part``, ``parts``, ``rows``."""
    busy = shapes.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts")).where("parts > 1")
    dealt = shapes.join(busy, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("picture"), F.col("parts")))
    return dealt.groupBy(cell, "part", "parts").agg(F.collect_list(F.struct("picture", "reach", "thumbnail")).alias("rows"))


def _represented(blocks: DataFrame, radius: float) -> DataFrame:
    """For each picture of a block the ``leader`` that stands for it, at most ``radius`` away."""

    def run(batches):
        for batch in batches:
            for rows in batch.column("rows"):
                ids, samples = rows.values.field("picture").to_numpy(), _samples(rows.values)
                order = np.argsort(ids)
                ids, samples = ids[order], samples[order]
                leader, away, left = ids.copy(), np.zeros(len(ids)), np.arange(len(ids))
                while len(left):
                    far = np.abs(samples[left] - samples[left[0]]).mean(axis=1, dtype=np.float64)
                    near = far <= radius
                    leader[left[near]], away[left[near]] = ids[left[0]], far[near]
                    left = left[~near]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(leader), pa.array(away)], ["picture", "leader", "away"])

    return blocks.select("rows").mapInArrow(run, "picture long, leader long, away double")


def _hanging_together(pairs: DataFrame, distance: float) -> DataFrame:
    """Links (a, b) that connect what is connected among the rows of two blocks."""

    def run(batches):
        for batch in batches:
            for rows, others in zip(batch.column("rows"), batch.column("others")):
                sides = [rows.values] if others.as_py() is None else [rows.values, others.values]
                ids, reach = (np.concatenate([s.field(c).to_numpy() for s in sides]) for c in ("picture", "reach"))
                samples = np.concatenate([_samples(s) for s in sides])
                links, left = [], np.arange(len(ids))
                while len(left):
                    front, left = [left[0]], left[1:]
                    while front and len(left):
                        at = front.pop()
                        far = np.abs(samples[left] - samples[at]).mean(axis=1, dtype=np.float64)
                        near = far <= distance + reach[left] + reach[at] + _ROUNDING
                        links += [(ids[at], b) for b in ids[left[near]]]
                        front += left[near].tolist()
                        left = left[~near]
                a, b = np.array(links, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.select("rows", "others").mapInArrow(run, "a long, b long")


def near_copy_links(shapes: DataFrame, distance: float = DISTANCE) -> DataFrame:
    """Links (a, b) that join all of ``shapes`` (``picture``, a number, and ``thumbnail``) within ``distance``."""
    views = _views()

    @F.arrow_udf("array<double>")
    def profile(column: pa.Array) -> pa.Array:
        samples = np.stack([np.frombuffer(v.as_py(), "<f4") for v in column]) if len(column) else np.empty((0, views.shape[1]))
        return pa.array((samples @ views.T / views.shape[1]).tolist(), pa.list_(pa.float64()))

    placed = shapes.select("picture", "thumbnail", profile("thumbnail").alias("profile"), F.lit(0.0).alias("reach"))
    placed = cut_lineage(placed)
    home = placed.withColumn("cell", F.transform("profile", lambda v: F.floor(v / _CELL)))
    stands = cut_lineage(_represented(_blocks(home), distance / 4 - _ROUNDING))
    reach = stands.groupBy(F.col("leader").alias("picture")).agg(F.max("away").alias("reach"))
    cells = placed.drop("reach").join(reach, "picture")
    room = distance / 2 + F.col("reach") + _ROUNDING
    for k in range(len(views)):
        at = F.col("profile")[k]
        cells = cells.withColumn(f"c{k}", F.explode(F.sequence(F.floor((at - room) / _CELL), F.floor((at + room) / _CELL))))
    cells = cells.select("picture", "reach", "thumbnail", F.array(*(f"c{k}" for k in range(len(views)))).alias("cell"))
    blocks = cut_lineage(_blocks(cells).where((F.size("rows") > 1) | (F.col("parts") > 1)))
    alone = blocks.where("parts = 1").select("rows", F.lit(None).cast(blocks.schema["rows"].dataType).alias("others"))
    left = blocks.where("parts > 1").select("cell", "part", "rows", F.explode(F.sequence(F.lit(0).cast("long"), "part")).alias("other"))
    right = blocks.select("cell", F.col("part").alias("other"), F.col("rows").alias("others"))
    # A block that meets itself is compared with an equal copy, which adds no link of its own.
    tiles = left.join(right, ["cell", "other"]).select("rows", F.when(F.col("part") != F.col("other"), F.col("others")).alias("others"))
    found = _hanging_together(alone.unionByName(tiles), distance)
    return stands.where("picture != leader").select(F.col("leader").alias("a"), F.col("picture").alias("b")).unionByName(found)


def group_near_copies(pictures: DataFrame, prefer: list, distance: float = DISTANCE, content: str = "content") -> DataFrame:
    """The pictures that can be decoded, with ``width``, ``height``, ``group_id`` and ``keep``, which is true for
    one picture of each group: the one of most pixels, then the first by ``prefer``.

    ``group_id`` is a number that exactly the group's pictures share; another run may give others.
    Repeated rows are pictures of their own in one group.
    """
    known = cut_lineage(thumbnails(pictures, content).withColumn("_picture", F.monotonically_increasing_id()))
    known = known.withColumn("_digest", F.sha2("thumbnail", 256))
    shapes = cut_lineage(known.groupBy("_digest").agg(F.min("_picture").alias("picture"), F.any_value("thumbnail").alias("thumbnail")))
    groups = linked_components(near_copy_links(shapes.select("picture", "thumbnail"), distance))
    group = shapes.select("_digest", "picture").join(groups.withColumnRenamed("node", "picture"), "picture", "left")
    group = group.select("_digest", F.coalesce("component", "picture").alias("group_id"))
    grouped = cut_lineage(known.drop("thumbnail").join(group, "_digest").drop("_digest"))
    size = F.col("width").cast("long") * F.col("height")
    order = F.struct((-size).alias("s"), *(c.alias(f"p{k}") for k, c in enumerate(prefer)), F.col("_picture").alias("at"))
    best = grouped.groupBy("group_id").agg(F.min(order)["at"].alias("_picture")).select("_picture", F.lit(True).alias("keep"))
    return grouped.join(best, "_picture", "left").withColumn("keep", F.coalesce("keep", F.lit(False))).drop("_picture")
