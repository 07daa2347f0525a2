"""File-name and folder-layout expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strumline import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def last_suffix(name) -> Column:
    """The text from the last '.', unless that '.' is the first or last character; else NULL."""
    s = F.regexp_extract(_col(name), r"(?s)^.+(\.[^.]+)$", 1)
    return F.when(s != "", s)


def stem(name) -> Column:
    """The name without its last suffix."""
    n = _col(name)
    suffix = last_suffix(n)
    return F.when(suffix.isNull(), n).otherwise(F.left(n, F.length(n) - F.length(suffix)))


def normalise_extensions(extensions: Iterable[str]) -> list[str]:
    """Lower-case extensions with a leading dot, as compared against ``last_suffix``."""
    out = []
    for e in extensions:
        e = e.lower()
        out.append(e if e.startswith(".") else "." + e)
    return out


def has_extension(name, extensions: Iterable[str] | None) -> Column:
    """True when the last suffix, ignoring case, is one of ``extensions`` (dot optional).

    ``None`` keeps every file and an empty list keeps none.
    """
    if extensions is None:
        return F.lit(True)
    wanted = normalise_extensions(extensions)
    if not wanted:
        return F.lit(False)
    return F.coalesce(F.lower(last_suffix(name)).isin(wanted), F.lit(False))


def extract_source_id(name) -> Column:
    """Stock-photo id: the 11 id characters before a final '-unsplash' in the stem, else the stem."""
    st = stem(name)
    found = F.regexp_extract(st, r"([A-Za-z0-9_-]{11})-unsplash$", 1)
    return F.when(found != "", found).otherwise(st)


def _layout_patterns(root: str) -> dict[str, str]:
    r = re.escape(root.rstrip("/"))
    sources = "|".join(s.lower() for s in schemas.SOURCES)
    labels = "|".join(schemas.CLASSES)
    splits = "|".join(schemas.SPLITS)
    return {
        "raw": rf"^{r}/raw/({sources})/({labels})/([^/]+)$",
        "curated": rf"^{r}/curated/({labels})/([^/]+)$",
        "splits": rf"^{r}/splits/({splits})/({labels})/([^/]+)$",
    }


def layout_columns(path, root: str = schemas.IMAGE_ROOT) -> dict[str, Column]:
    """Stage, source, split, label and file name of a path in the folder layout.

    Paths outside ``raw/<source>/<label>/<name>``, ``curated/<label>/<name>`` or
    ``splits/<split>/<label>/<name>`` (including files in deeper folders) get a NULL stage.
    """
    p = _col(path)
    pat = _layout_patterns(root)
    is_raw = p.rlike(pat["raw"])
    is_cur = p.rlike(pat["curated"])
    is_spl = p.rlike(pat["splits"])
    stage = F.when(is_raw, "raw").when(is_cur, "curated").when(is_spl, "splits")
    source = F.when(is_raw, F.upper(F.regexp_extract(p, pat["raw"], 1)))
    split = F.when(is_spl, F.regexp_extract(p, pat["splits"], 1))
    label = (
        F.when(is_raw, F.regexp_extract(p, pat["raw"], 2))
        .when(is_cur, F.regexp_extract(p, pat["curated"], 1))
        .when(is_spl, F.regexp_extract(p, pat["splits"], 2))
    )
    name = F.when(stage.isNotNull(), file_name(p))
    return {"stage": stage, "source": source, "split": split, "label": label, "file_name": name}


def stage_path(root: str, stage: str, *parts) -> Column:
    """``root/stage/part1/part2/...``; NULL when any part is NULL (unlike ``concat_ws``)."""
    pieces = [F.lit(root.rstrip("/")), F.lit(stage)] + [_col(p) for p in parts]
    return F.concat(*[x for pair in zip(pieces, [F.lit("/")] * len(pieces)) for x in pair][:-1])
