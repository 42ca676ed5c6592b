"""Renaming, copying and stamping columns on the way to a target."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_mapping(df: DataFrame, mapping: Mapping[str, str | list[str]], keep_unmapped: bool = False) -> DataFrame:
    """Select and rename columns by ``{source: target}`` (a list of targets copies a column).

    Sources that are absent are ignored, so one mapping serves variants of a table.
    Unmapped columns are dropped unless ``keep_unmapped``.
    """
    present = set(df.columns)
    cols = []
    for src, dst in mapping.items():
        if src not in present:
            continue
        for name in ([dst] if isinstance(dst, str) else dst):
            cols.append(F.col(f"`{src}`").alias(name))
    if keep_unmapped:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in mapping]
    return df.select(*cols)


def stamp_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns (the same value on every row)."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def provenance(tag: str, run_date: _dt.date) -> str:
    """The ``"<tag> - <yyyy-MM-dd>"`` text stamped on synced records."""
    return f"{tag} - {run_date.isoformat()}"
