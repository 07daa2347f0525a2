"""Stable identifiers derived from record content.

Random UUIDs make a re-run or a retried task create a second record. These ids are a
UUID-shaped SHA-256 of stable fields, so the same input always gets the same id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_hex(h: Column) -> Column:
    """Format the first 32 hex digits as a lower-case 8-4-4-4-12 UUID (version 5 layout)."""
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(
            F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1),
            F.substring(h, 18, 3),
        ),
        F.substring(h, 21, 12),
    )


def stable_uuid(namespace: str, *cols) -> Column:
    """UUID from a namespace and the JSON of the given columns (NULLs included)."""
    payload = F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))
    return uuid_from_hex(F.sha2(F.concat(F.lit(namespace + "|"), payload), 256))
