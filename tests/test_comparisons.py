"""Comparisons between versions, runs and models, and the tables that dataset jobs write, against plain Python."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from strumline.plans import datasets, files, logs


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _manifest(rows):
    """Label of each image whose copies agree."""
    labels = defaultdict(set)
    for r in rows:
        if r["image_hash"] is not None and r["width"] > 0 and r["height"] > 0:
            labels[r["image_hash"]].add(r["label"])
    return {h: next(iter(found)) for h, found in labels.items() if len(found) == 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dataset_changes(spark, folder, request):
    folder = request.getfixturevalue(folder)
    catalog = _rows(folder, "image_catalog")
    since = dt.datetime(2024, 3, 1, tzinfo=catalog[0]["ingested_at"].tzinfo)
    old, new = _manifest([r for r in catalog if r["ingested_at"] < since]), _manifest(catalog)
    expected = {(h, "added", new[h]) for h in new.keys() - old.keys()} | {(h, "removed", old[h]) for h in old.keys() - new.keys()}
    got = datasets.dataset_changes(spark, folder).collect()
    assert expected and sorted(expected) == sorted((r.image_hash, r.change, r.label) for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_compare_eval_runs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    labels, right, started = defaultdict(set), {}, {}
    for r in _rows(folder, "image_features"):
        if r["label"] is not None:
            labels[r["image_hash"]].add(r["label"])
    for r in _rows(folder, "eval_scores"):
        run, image, logits = r["run_id"], r["image_hash"], r["logits"]
        started[run] = min(started.get(run, r["evaluated_at"]), r["evaluated_at"])
        if len(labels[image]) == 1 and len(logits) == 2 and all(x is not None and math.isfinite(x) for x in logits):
            top = max(logits)
            e = [math.exp(x - top) for x in logits]
            scores = [round(x / sum(e), 4) for x in e]
            hit = labels[image] == {"electric" if scores[1] > scores[0] else "acoustic"}
            right[run, image] = right.get((run, image), True) and hit
    order = sorted(started, key=lambda run: (started[run], run))
    expected = []
    for before, run in zip(order, order[1:]):
        pairs = [(right[before, i], now) for (r, i), now in right.items() if r == run and (before, i) in right]
        count = lambda *pair: sum(p == pair for p in pairs)
        expected.append((run, before, len(pairs), count(False, True), count(True, False), count(True, True), count(False, False)))
    assert sorted(expected) == sorted(map(tuple, datasets.compare_eval_runs(spark, folder).collect()))


def test_compare_model_versions(spark, sf001):
    latest = {}
    for e in logs.valid_events(spark, sf001).collect():
        key = (e.image_hash, e.model_version)
        latest[key] = max(latest.get(key, ()), (e.image_capture_timestamp, e.event_id, e.predicted_class, e.confidence_score))
    versions = sorted({v for _, v in latest})
    expected = {}
    for a, b in combinations(versions, 2):
        both = [(latest[h, a], latest[h, b]) for h, v in latest if v == a and (h, b) in latest]
        if both:
            expected[a, b] = (len(both), sum(x[2] == y[2] for x, y in both), sum(x[3] for x, _ in both) / len(both))
    got = {(r.version_a, r.version_b): (r.images, r.agreeing, pytest.approx(r.mean_confidence_a)) for r in logs.compare_model_versions(spark, sf001).collect()}
    assert expected and expected == got


def test_daily_ingest_runs_add_up(spark, sf001, scratch):
    runs = files.ingest_run_stats(spark, sf001, f"{scratch}/runs").collect()
    statuses = [r.status for r in files.ingest_image_folders(spark, sf001, f"{scratch}/catalog").collect()]
    assert all(r.seen == r.inserted + r.skipped + r.rejected + r.ignored for r in runs)
    for status in ("inserted", "skipped", "rejected", "ignored"):
        assert sum(r[status] for r in runs) == statuses.count(status)
    stored = spark.read.parquet(f"{scratch}/catalog/ingest_counts").first()
    assert (stored.seen, stored.inserted) == (len(statuses), statuses.count("inserted"))


def test_training_runs(spark, sf001, scratch):
    runs = datasets.track_training_runs(spark, sf001, (0.005, 0.5), f"{scratch}/runs").collect()
    best = [r for r in runs if r.best]
    assert len(runs) == 2 and len(best) == 1 and best[0].val_log_loss == min(r.val_log_loss for r in runs)
    for r in spark.read.parquet(f"{scratch}/runs").collect():
        cells = {(a, b): r[f"{a}_as_{b}"] for a in ("acoustic", "electric") for b in ("acoustic", "electric")}
        assert sum(cells.values()) == r.val_rows
        assert r.val_accuracy == pytest.approx((cells["acoustic", "acoustic"] + cells["electric", "electric"]) / r.val_rows)
    datasets.train_head(spark, sf001, f"{scratch}/head")
    assert {r.data_version for r in spark.read.parquet(f"{scratch}/head").collect()} == {runs[0].data_version}


def test_dataset_jobs_write_their_tables(spark, sf001, scratch):
    curated = datasets.curate_images(spark, sf001, f"{scratch}/curated")
    manifest = datasets.export_splits(spark, sf001, f"{scratch}/splits")
    written = spark.read.option("header", "true").csv(f"{scratch}/splits")
    assert written.columns == ["image_url", "label", "split", "part"]
    assert written.count() == manifest.count() == curated.where("not label_conflict").count()
    assert written.where("split != part").count() == 0


def test_log_is_loaded_once(spark, odd, scratch):
    events = logs.load_inference_log(spark, odd, scratch).count()
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    assert events and bad
    assert logs.load_inference_log(spark, odd, scratch).count() == events
    assert spark.read.parquet(f"{scratch}/quarantine").count() == bad
