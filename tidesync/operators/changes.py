"""Change-log operators: read pending rows, compact, route, capture and enqueue.

The change log holds keys, not row images: ``(trigger_id, id, created_at, operation,
table_name, is_processed)``. Everything here is a lazy DataFrame transformation; nothing
collects keys to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ROUTES
from ..schemas import LOG_COLUMNS


def pending(log: DataFrame, table_name: str | list[str] | None = None) -> DataFrame:
    """Unprocessed log rows, optionally of one table (exact, case-sensitive name).

    Both predicates are simple comparisons, so they reach the parquet scan as pushed
    filters.
    """
    out = log.where(~F.col("is_processed"))
    if table_name is None:
        return out
    names = [table_name] if isinstance(table_name, str) else list(table_name)
    return out.where(F.col("table_name").isin(names))


def compact(changes: DataFrame, *more: Column) -> DataFrame:
    """One row per (table_name, id): greatest sequence, greatest date, INSERT if any was.

    ``more`` are further aggregates to compute in the same pass.

    The group-by runs as a partial aggregate before the shuffle, so a key logged millions
    of times is reduced on the map side and never lands whole in one task.
    """
    return changes.groupBy("table_name", "id").agg(
        F.max("trigger_id").alias("trigger_id"),
        F.max("created_at").alias("created_at"),
        F.when(F.max(F.col("operation") == "INSERT"), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        F.count(F.lit(1)).alias("n_changes"),
        *more,
    )


def route(compacted: DataFrame, routes: dict[str, list[str]] | None = None) -> DataFrame:
    """(table_name, id, handler): one row per key and handler; NULL handler if unrouted.

    The routing table is a literal map expression, so the fan-out is a projection and an
    ``explode``, without a join.
    """
    routes = ROUTES if routes is None else routes
    handlers = F.create_map(*[x for t, hs in routes.items()
                              for x in (F.lit(t), F.array(*[F.lit(h) for h in hs]))])
    return compacted.select(
        "table_name", "id",
        F.explode_outer(F.try_element_at(handlers, F.col("table_name"))).alias("handler"))


def ids_for(changes: DataFrame, table_name: str) -> DataFrame:
    """Distinct changed ids of one table, as a one-column key set for semi joins."""
    return changes.where(F.col("table_name") == table_name).select("id").distinct()


#: A filter of ids holds at most this many numbers of 64 ids each.
FILTER_WORDS = 1 << 20


def near_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in column ``id`` of ``ids``, and perhaps some others.

    A table is far larger than what changed in it, so its other rows are dropped as they are read,
    before any shuffle. Every task gets the ids as bits, 64 neighbours in one number. That filter has
    a bounded size however many ids there are; ids further than 64 million apart may share a bit,
    so what follows has to drop the rows that are left over.
    """
    def word(column: str) -> Column:
        return F.pmod(F.shiftright(F.col(column).cast("bigint"), 6), F.lit(FILTER_WORDS))

    bits = ids.where("id is not null").groupBy(word("id").alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(pmod(id, 64)))")).alias("__bits"))
    held = F.getbit("__bits", F.pmod(F.col(key), F.lit(64)).cast("int")) == 1
    return df.join(F.broadcast(bits), (word(key) == F.col("__word")) & held, "left_semi")


def changed_rows(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Restrict ``df`` to the changed keys with a left-semi join (keys stay distributed)."""
    return near_ids(df, key, ids).join(ids.select(F.col("id").alias(key)), key, "left_semi")


def unrouted(changes: DataFrame, routes: dict[str, list[str]] | None = None) -> DataFrame:
    """Pending rows of tables no handler reads, summarised per table."""
    routes = ROUTES if routes is None else routes
    return (pending(changes).where(~F.col("table_name").isin(list(routes)))
            .groupBy("table_name").agg(
                F.count(F.lit(1)).alias("pending_rows"),
                F.count_distinct("id").alias("distinct_ids"),
                F.min("trigger_id").alias("first_trigger_id"),
                F.max("trigger_id").alias("last_trigger_id"),
                F.min("created_at").alias("oldest_created_at")))


def acknowledge(log: DataFrame, hwm: Column | int, tables: list[str]) -> DataFrame:
    """The log as it is after acknowledging ``tables`` up to sequence ``hwm``."""
    hwm_col = hwm if isinstance(hwm, Column) else F.lit(hwm)
    handled = F.col("table_name").isin(tables) & (F.col("trigger_id") <= hwm_col)
    return log.withColumn("is_processed", F.col("is_processed") | handled)


def log_rows(keys: DataFrame, table_name: str | Column, operation: str, run_date: _dt.date,
             base_id: Column) -> DataFrame:
    """New log rows for the key column ``id`` of ``keys``.

    ``trigger_id`` is ``base_id`` (the current log maximum) plus a positive id that is
    unique within this append; values are spread out but distinct and above ``base_id``.
    """
    tname = F.lit(table_name) if isinstance(table_name, str) else table_name
    return keys.select(
        (base_id + F.monotonically_increasing_id() + F.lit(1)).alias("trigger_id"),
        F.col("id").cast("bigint").alias("id"),
        F.lit(run_date).cast("date").alias("created_at"),
        F.lit(operation).alias("operation"),
        tname.alias("table_name"),
        F.lit(False).alias("is_processed"),
    )


def capture_inserts(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Keys present in the new snapshot and absent from the old one, as column ``id``."""
    return new.select(F.col(key).alias("id")).join(old.select(F.col(key).alias("id")), "id", "left_anti")


def capture_updates(new: DataFrame, old: DataFrame, key: str, columns: list[str] | None = None,
                    null_safe: bool = True) -> DataFrame:
    """Keys in both snapshots whose rows differ in ``columns`` (all by default).

    The comparison is exact (case and spaces matter) and NULL-safe by default: NULL
    equals NULL and differs from any value.
    """
    columns = columns or new.columns
    a = new.select(*[F.col(c).alias(f"n_{c}") for c in columns if c != key], F.col(key).alias("id"))
    b = old.select(*[F.col(c).alias(f"o_{c}") for c in columns if c != key], F.col(key).alias("id"))
    same = [F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")) if null_safe else (F.col(f"n_{c}") == F.col(f"o_{c}"))
            for c in columns if c != key]
    differs = ~F.coalesce(_all(same), F.lit(not null_safe)) if same else F.lit(False)
    return a.join(b, "id", "inner").where(differs).select("id")


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def as_log(df: DataFrame) -> DataFrame:
    """The six log columns in their declared order."""
    return df.select(*LOG_COLUMNS)
