"""Whole-record renderings: dates as text at any depth, JSON objects, text sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import blank_null, date_text

_DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _render_dates(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, _DATETIME_TYPES):
        return date_text(c)  # formatting would convert through the session's zone
    if isinstance(dtype, T.StructType):
        return F.struct(*[_render_dates(c.getField(f.name), f.dataType).alias(f.name)
                          for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _render_dates(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: _render_dates(v, dtype.valueType))
    return c


def dates_to_text(df: DataFrame) -> DataFrame:
    """Render every date and timestamp, nested ones too, as yyyy-MM-dd text; other values untouched.

    The walk runs over the schema on the driver and yields one projection; the data is
    transformed by native higher-order functions.
    """
    return df.select(*[_render_dates(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def json_records(df: DataFrame, key: str) -> DataFrame:
    """(key, json): one JSON object per row, decimals as strings, NULL members kept."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(
        F.col(key),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def blank_nulls(df: DataFrame) -> DataFrame:
    """Every column as text with NULL rendered as "" (numbers in plain digits)."""
    return df.select(*[blank_null(F.col(f"`{c}`")).alias(c) for c in df.columns])
