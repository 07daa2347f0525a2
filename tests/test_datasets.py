"""Splits, fingerprints, the linear head and evaluation metrics against plain Python."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq

from strumline.plans import datasets as plans


def _split(h):
    b = int(hashlib.md5(h.encode()).hexdigest()[:8], 16) % 100
    return "train" if b < 80 else "val" if b < 90 else "test"


def _training_rows(d):
    rows = pq.read_table(f"{d}/image_features.parquet").to_pylist()
    labels = {}
    for r in rows:
        if r["label"] is not None:
            labels.setdefault(r["image_hash"], set()).add(r["label"])
    seen, out = set(), []
    for r in rows:
        f = r["features"]
        key = (r["image_hash"], r["label"], r["source"], None if f is None else tuple(f))
        if key in seen:
            continue
        seen.add(key)
        if r["label"] is None or f is None or len(f) != 64 or not all(math.isfinite(x) for x in f):
            continue
        if len(labels.get(r["image_hash"], ())) != 1 or _split(r["image_hash"]) != "train":
            continue
        out.append((np.array(f, dtype=np.float64), 1.0 if r["label"] == "electric" else 0.0))
    return out


def _newton(rows, l2=0.005):
    x = np.array([np.concatenate([[1.0], f]) for f, _ in rows])
    y = np.array([t for _, t in rows])
    w = np.zeros(x.shape[1])
    pen = np.full(x.shape[1], 2 * l2)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y) + pen * w
        hess = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_train_head_reaches_the_optimum(spark, sf001):
    expected = _newton(_training_rows(sf001))
    got = {r.term: r.weight for r in plans.train_head(spark, sf001).collect()}
    fitted = np.array([got["intercept"]] + [got[f"f{i}"] for i in range(64)])
    assert np.all((np.abs(fitted - expected) <= 1e-4) | (np.abs(fitted - expected) <= 0.01 * np.abs(expected)))


def test_splits_and_fingerprint(spark, sf001):
    manifest = plans.export_splits(spark, sf001).collect()
    assert all(r.split == _split(r.image_hash) for r in manifest)
    total = 0
    for r in manifest:
        text = "|".join([r.image_hash, r.image_url or "", r.label, r.split])
        total += int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)
    version = {r.split: (r.rows, int(r.checksum)) for r in plans.dataset_version(spark, sf001).collect()}
    assert version["all"] == (len(manifest), total)
    assert sum(v[0] for k, v in version.items() if k != "all") == len(manifest)


def test_confusion_sums_to_n(spark, sf001):
    ev = {(r.run_id, r["class"]): r for r in plans.evaluate_predictions(spark, sf001).collect()}
    cm = plans.confusion_matrix(spark, sf001).collect()
    runs = {r.run_id for r in cm}
    for run in runs:
        cells = [r for r in cm if r.run_id == run]
        assert len(cells) == 4
        assert sum(r.images for r in cells) == ev[(run, "acoustic")].n
        correct = sum(r.images for r in cells if r.label == r.predicted_class)
        assert abs(correct / ev[(run, "acoustic")].n - ev[(run, "acoustic")].accuracy) < 1e-12


def test_duplicate_clusters_are_connected(spark, sf001):
    rows = plans.duplicate_clusters(spark, sf001).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault((r.cluster_kind, r.cluster_key), []).append(r)
    for (kind, key), members in by_cluster.items():
        assert len(members) == members[0].cluster_size >= 2
        assert (kind, key) in {(m.kind, m.record_key) for m in members}
        order = sorted(((0 if m.kind == "catalog" else 1), m.record_key) for m in members)
        assert order[0] == ((0 if kind == "catalog" else 1), key)
