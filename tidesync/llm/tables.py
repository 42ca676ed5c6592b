"""Intermediate tables in the shared folder, and small helpers every corpus operator uses."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.iterate import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Later steps start from these files: nothing upstream runs again when they are read twice or
    when an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, doc_id: str, text: str, whole: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` of each row; with ``whole`` also all columns but the text, as struct ``source``."""
    others = [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("source")] if whole else []
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), *others)


def and_whole(schema: str, rows: DataFrame) -> StructType:
    """A result's schema, followed by ``text`` and ``source`` where ``rows`` (of ``with_text``) have a source."""
    fields = rows.select("text", "source").schema.fields if "source" in rows.columns else []
    return StructType([*StructType.fromDDL(schema).fields, *fields])


def in_slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text, so that working arrays stay small.

    Rows are never split; a longer text is a slice of its own.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def in_groups(key: str, each: Callable[[pa.Table], pa.RecordBatch | None]) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over rows sorted by ``key``: call ``each`` with whole runs of equal keys.

    A call gets as many complete groups as one batch ended, so many small groups cost one call;
    only the group still open at a batch's end waits for the next batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(batch.schema.get_field_index(key))
            last = keys[-1]
            if waiting and waiting[-1].column(key)[0].equals(last):
                waiting.append(batch)
                continue
            cut = int(pc.index(keys, last).as_py())
            waiting.append(batch.slice(0, cut))
            out = each(pa.Table.from_batches(waiting).combine_chunks())
            if out is not None and out.num_rows:
                yield out
            waiting = [batch.slice(cut)]
        if waiting:
            out = each(pa.Table.from_batches(waiting).combine_chunks())
            if out is not None and out.num_rows:
                yield out
    return run
