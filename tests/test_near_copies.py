"""Near copies of pictures against plain comparison of all pairs. All pictures are made by the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strumline.functions.png import decode_png, encode_png
from strumline.operators import near_copies
from strumline.operators.clusters import linked_components
from strumline.operators.models import resized
from strumline.plans.files import group_near_copies


def components(near):
    """The smallest member of each row's component, for a matrix of links."""
    found = np.arange(len(near))
    while True:
        smaller = np.array([found[row].min() for row in near])
        if (smaller == found).all():
            return found
        found = smaller


@pytest.mark.parametrize("block", [512, 8])
def test_no_close_pair_is_missed(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)  # small blocks meet in pairs
    rng = np.random.default_rng(5)
    centres = rng.uniform(20, 230, (25, 768))
    steps = rng.choice([0.2, 1.0, 1.9, 2.4], 300)[:, None] * rng.choice([-1, 1], (300, 768))
    chain = centres[0] + 1.95 * np.arange(12)[:, None]  # each picture is close to the next one only
    crowd = centres[1] + rng.uniform(-0.4, 0.4, (80, 768))
    samples = np.concatenate([centres, centres[rng.integers(0, 25, 300)] + steps, chain, crowd]).astype("<f4")
    rows = [(k * 7, row.tobytes()) for k, row in enumerate(samples)]
    links = near_copies.near_copy_links(spark.createDataFrame(rows, "picture long, thumbnail binary").repartition(5))
    group = {r["node"]: r["component"] for r in linked_components(links).collect()}
    got = np.array([group.get(k * 7, k * 7) for k in range(len(rows))])
    apart = np.array([np.abs(samples - row).mean(axis=1, dtype=float) for row in samples])
    assert (got[:, None] == got)[apart <= 2].all()
    loosest = components(apart <= 3)
    assert all(len(set(loosest[got == g])) == 1 for g in set(got))
    assert len(set(got)) > 25


def test_copies_are_grouped_and_the_largest_is_kept(spark):
    rng = np.random.default_rng(2)
    scene = lambda: np.clip(resized(rng.integers(0, 256, (5, 7, 3)), 90, 121), 0, 255).astype(np.uint8)
    first, second = scene(), scene()
    small = np.rint(resized(first, 45, 61)).clip(0, 255).astype(np.uint8)
    assert (decode_png(encode_png(first)) == first).all()
    rows = [
        (1, "half", encode_png(small)), (2, "original", encode_png(first)), (3, "original", encode_png(first)),
        (3, "original", encode_png(first)), (4, "half", encode_png(first)), (5, "original", encode_png(second)),
        (6, "original", b"text"), (7, "original", None), (None, "original", encode_png(second[:1, :1])),
    ]
    pictures = spark.createDataFrame(rows, "image_id long, variant string, content binary")
    got = group_near_copies(spark, pictures).collect()
    groups = {}
    for r in got:
        groups.setdefault(r["group_id"], []).append(r)
    assert sorted(sorted(str(r["image_id"]) for r in g) for g in groups.values()) == [["1", "2", "3", "3", "4"], ["5"], ["None"]]
    assert {r["image_id"] for r in got if r["keep"]} == {2, 5, None}
    assert sum(r["keep"] for r in got) == 3
    assert group_near_copies(spark, pictures.where(F.lit(False))).count() == 0
