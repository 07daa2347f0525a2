"""Keep invalid records with the reasons, so that collectors and services can be mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline.operators import catalog, events
from strumline.session import scratch_path
from strumline.sources.sinks import append_new_records
from strumline.sources.tables import read_table


def quarantine_bad_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store every invalid catalog candidate and log line once, whole and with its errors, and
    count the stored records per kind and failing field."""
    target = out or scratch_path(spark, "quarantine")
    checks = {
        "candidate": ("ingest_candidates", catalog.validate_candidates),
        "event": ("inference_log", events.validate_log_lines),
    }
    counts = []
    for kind, (table, validate) in checks.items():
        rows = read_table(spark, data_dir, table)
        bad = validate(rows).where(~F.col("valid")).select(*rows.columns, "errors")
        stored = append_new_records(bad, f"{target}/{kind}")
        per_field = stored.select(F.explode("errors").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("records"))
        counts.append(per_field.select(F.lit(kind).alias("kind"), "field", "records"))
    return counts[0].unionByName(counts[1])
