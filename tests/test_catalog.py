"""Catalog merge, strict append, deletes, ids and paging."""

import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strumline import schemas
from strumline.operators import catalog as cat
from strumline.operators.ranking import with_global_rank
from strumline.plans import catalog as plans
from strumline.sources.catalog import CatalogStore

CANDIDATE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CANDIDATES.fields)


def _candidate(seq, name, source, source_id, label="acoustic"):
    """A valid record whose id is derived from a short name."""
    return (seq, str(uuid.uuid5(uuid.NAMESPACE_OID, name)), source, label, source_id, None, f"f{seq}.jpg", None, "2024-01-01T00:00:00Z", "2024-01-02T00:00:00", None, 10, 10, 100, None)


def test_greedy_merge_two_keys(spark):
    rows = [
        _candidate(1, "i1", "UNSPLASH", "k1"),
        _candidate(2, "i2", "UNSPLASH", "k1"),
        _candidate(3, "i2", "UNSPLASH", "k2"),
        _candidate(4, "i3", "MYSELF", None),
        _candidate(5, "i4", "MYSELF", None),
        _candidate(6, "i1", "UNSPLASH", "k3"),
        _candidate(7, "i5", "UNSPLASH", "k3"),
        _candidate(8, "i6", "REDDIT", "k1"),
        _candidate(9, "i7", "FLICKR", None),
    ]
    cands = spark.createDataFrame(rows, CANDIDATE_DDL)
    empty = spark.createDataFrame([], schemas.CATALOG)
    got = {r.seq: (r.status, r.id) for r in cat.merge_candidates(cands, empty).collect()}
    assert got == {
        1: ("inserted", 1),
        2: ("skipped", None),
        3: ("inserted", 2),
        4: ("inserted", 3),
        5: ("inserted", 4),
        6: ("skipped", None),
        7: ("inserted", 5),
        8: ("inserted", 6),
        9: ("rejected", None),
    }


def _sequential(cands, catalog):
    ids = {r["internal_id"] for r in catalog}
    keys = {(r["source"], r["source_id"]) for r in catalog if r["source_id"] is not None}
    out = {}
    for r in sorted(cands, key=lambda r: r["seq"]):
        iid = r["internal_id"] or f"fresh-{uuid.uuid4()}"
        key = (r["source"], r["source_id"]) if r["source_id"] is not None else None
        if iid in ids or (key and key in keys):
            out[r["seq"]] = "skipped"
        else:
            out[r["seq"]] = "inserted"
            ids.add(iid)
            if key:
                keys.add(key)
    return out


def test_merge_matches_sequential_loop(spark, sf001, odd):
    for d in (sf001, odd):
        merged = plans.merge_candidates_into_catalog(spark, d).collect()
        valid = {r.seq for r in merged if r.status != "rejected"}
        cands = [r for r in pq.read_table(f"{d}/ingest_candidates.parquet").to_pylist() if r["seq"] in valid]
        catalog = pq.read_table(f"{d}/image_catalog.parquet").to_pylist()
        expected = _sequential(cands, catalog)
        assert {r.seq: r.status for r in merged if r.status != "rejected"} == expected
        top = max(r["id"] for r in catalog)
        inserted = sorted((r.seq, r.id) for r in merged if r.status == "inserted")
        assert [i for _, i in inserted] == list(range(top + 1, top + 1 + len(inserted)))


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7 % 5003).alias("k")).repartition(5)
    ranked = with_global_rank(df, "k", "r").collect()
    assert sorted((r.k, r.r) for r in ranked) == [(k, i + 1) for i, k in enumerate(sorted(r.k for r in ranked))]


def test_store_round_trip(spark, sf001, scratch):
    store = CatalogStore(spark, f"{scratch}/catalog")
    store.append(spark.read.parquet(f"{sf001}/image_catalog.parquet"), kind="load")
    cands = spark.read.parquet(f"{sf001}/ingest_candidates.parquet")
    first = plans.merge_into_store(spark, cands, store)
    n_inserted = first.where("status = 'inserted'").count()
    assert n_inserted > 0
    assert store.read().count() == 400 + n_inserted
    second = plans.merge_into_store(spark, cands, store)
    assert second.where("status = 'inserted'").count() == 0
    _, high = store.state()
    report = plans.delete_from_store(spark, cands, store)
    deleted = report.where("deleted").count()
    assert store.read().count() == 400 + n_inserted - deleted
    assert store.state()[1] == high
    again = plans.merge_into_store(spark, cands, store)
    ids = [r.id for r in again.where("status = 'inserted'").collect()]
    assert ids and min(ids) > high


def test_strict_append_writes_nothing_on_conflict(spark, sf001, scratch):
    store = CatalogStore(spark, f"{scratch}/catalog")
    store.append(spark.read.parquet(f"{sf001}/image_catalog.parquet"), kind="load")
    conflicts = plans.append_strict_into_store(spark, spark.read.parquet(f"{sf001}/ingest_candidates.parquet"), store)
    assert conflicts.count() > 0
    assert store.read().count() == 400
    clean = spark.createDataFrame([_candidate(1, str(uuid.uuid4()), "MYSELF", None)], CANDIDATE_DDL)
    assert plans.append_strict_into_store(spark, clean, store).count() == 0
    assert store.read().count() == 401


def test_merge_rejects_malformed_ids_and_fills_missing_ones(spark):
    valid = _candidate(1, "a", "MYSELF", None)
    rows = [valid, (2, None, *valid[2:]), (3, "no-uuid", *valid[2:])]
    batch = spark.createDataFrame(rows, CANDIDATE_DDL)
    run = lambda: {r.seq: (r.status, r.internal_id) for r in cat.merge_candidates(batch, spark.createDataFrame([], schemas.CATALOG)).collect()}
    first = run()
    assert [first[i][0] for i in (1, 2, 3)] == ["inserted", "inserted", "rejected"]
    assert uuid.UUID(first[2][1]) and first == run()


def test_stopped_write_leaves_no_rows(spark, sf001, scratch):
    store = CatalogStore(spark, f"{scratch}/catalog")
    rows = spark.read.parquet(f"{sf001}/image_catalog.parquet")
    rows.write.parquet(f"{store.root}/data/never-recorded")
    assert store.read().count() == 0
    store.append(rows, kind="load")
    assert store.read().count() == rows.count()


def test_jobs_write_what_they_report(spark, sf001, scratch):
    store = CatalogStore(spark, f"{scratch}/catalog")
    merged = plans.merge_candidates_into_catalog(spark, sf001, store.root).collect()
    by_status = {s: sum(r.status == s for r in merged) for s in ("inserted", "skipped", "rejected")}
    assert by_status["inserted"] and by_status["rejected"]
    assert store.read().count() == 400 + by_status["inserted"]
    rejects = spark.read.parquet(f"{store.root}/rejects")
    assert {r.seq for r in rejects.collect()} == {r.seq for r in merged if r.status == "rejected"}
    assert rejects.where("size(errors) = 0").count() == 0
    again = plans.merge_candidates_into_catalog(spark, sf001, store.root)
    assert again.where("status = 'inserted'").count() == 0
    assert spark.read.parquet(f"{store.root}/rejects").count() == by_status["rejected"]
    counts = spark.read.parquet(f"{store.root}/merge_counts").orderBy("merged_at").collect()
    assert [r.inserted for r in counts] == [by_status["inserted"], 0]

    before = store.read().count()
    assert plans.append_strict(spark, sf001, store.root).count() > 0
    assert store.read().count() == before
    deleted = plans.delete_records(spark, sf001, store.root).where("deleted").count()
    assert deleted and store.read().count() == before - deleted


def test_paging_edges(spark):
    df = spark.range(1, 11).select(F.col("id"), (F.lit(1_700_000_000) + F.col("id") % 3).cast("timestamp").alias("ingested_at"))
    assert cat.page(df, limit=0).count() == 0
    assert cat.page(df, limit=-1).count() == 10
    assert cat.page(df, limit=None, offset=3).count() == 7
    page = cat.page(df, limit=4, offset=2).orderBy("position").collect()
    full = sorted(df.collect(), key=lambda r: (r.ingested_at, r.id), reverse=True)
    assert [r.id for r in page] == [r.id for r in full[2:6]]
    assert [r.position for r in page] == [1, 2, 3, 4]


def test_validation_lists_every_failing_field(spark):
    bad = (7, "not-a-uuid", "flickr", "Acoustic", None, None, None, None, "2024-01-01", "junk", None, None, 5, 5, None)
    df = spark.createDataFrame([bad], CANDIDATE_DDL)
    row = cat.validate_candidates(df).first()
    assert row.valid is False
    assert row.errors == ["acquired_at", "ingested_at", "internal_id", "label", "original_filename", "source", "width"]
