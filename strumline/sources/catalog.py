"""The stored image catalog: typed reads and versioned writes on plain Parquet.

Parquet has no unique indexes, DELETE or transactions, so the store keeps:

* ``<root>/data/<part>/`` - the rows that one change wrote;
* ``<root>/meta/`` - one row per change: ``version``, ``high_water`` (the highest id ever
  issued, so deleted ids are never reused), ``kind``, and the ``part`` it wrote. Appends add a
  part to the current version; a delete writes the surviving rows as a new version.

A part counts from when its change is recorded, so a write that was stopped leaves no rows.

A single writer is assumed; concurrent writers need a transactional table format.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline import schemas
from strumline.session import prepare_session

META_SCHEMA = "version int, high_water bigint, kind string, rows bigint, part string"


def read_catalog(spark: SparkSession, *paths: str) -> DataFrame:
    """Read catalog rows with the declared schema; an absent table reads as empty."""
    prepare_session(spark)
    try:
        df = spark.read.schema(schemas.CATALOG).parquet(*paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schemas.CATALOG)
    return df.select([F.col(f.name).cast(f.dataType) for f in schemas.CATALOG.fields])


@dataclass
class CatalogStore:
    """A catalog table folder with a kept high-water id."""

    spark: SparkSession
    root: str

    @property
    def _meta_path(self) -> str:
        return f"{self.root.rstrip('/')}/meta"

    def _data_path(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/data/{part}"

    def meta(self) -> DataFrame:
        try:
            return self.spark.read.schema(META_SCHEMA).parquet(self._meta_path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], META_SCHEMA)

    def state(self) -> tuple[int, int | None]:
        """(current version, highest id ever issued); version 0 and None when empty."""
        row = self.meta().agg(F.max("version"), F.max("high_water")).first()
        return (row[0] or 0, row[1])

    def read(self) -> DataFrame:
        version, _ = self.state()
        parts = self.meta().where((F.col("version") == version) & F.col("part").isNotNull()).select("part").collect()
        if not parts:
            return self.spark.createDataFrame([], schemas.CATALOG)
        return read_catalog(self.spark, *(self._data_path(row["part"]) for row in parts))

    def _write(self, rows: DataFrame, version: int, kind: str) -> int:
        """Write ``rows`` as a new part of ``version``, then record the change."""
        _, high = self.state()
        part = uuid.uuid4().hex
        rows.select([F.col(f.name).cast(f.dataType) for f in schemas.CATALOG.fields]).write.parquet(self._data_path(part))
        n, top = read_catalog(self.spark, self._data_path(part)).agg(F.count(F.lit(1)), F.max("id")).first()
        high = max([v for v in (high, top) if v is not None], default=None)
        change = self.spark.createDataFrame([(version, high, kind, n, part if n else None)], META_SCHEMA)
        change.coalesce(1).write.mode("append").parquet(self._meta_path)
        return n

    def append(self, rows: DataFrame, kind: str = "append") -> int:
        """Append catalog rows to the current version and raise the high-water id."""
        return self._write(rows, max(self.state()[0], 1), kind)

    def replace(self, rows: DataFrame, kind: str = "delete") -> int:
        """Write ``rows`` as the next table version, keeping the high-water id."""
        return self._write(rows, self.state()[0] + 1, kind)
