"""Allow and block rules for URLs, by a sort-merge range join.

A host is written with its labels reversed, so a host and all its subdomains are one interval of
keys. URLs and rules are dealt out by ranges of keys and sorted; one sweep over each range keeps
a stack of the rules whose intervals are open, and each URL takes the longest that fits its path.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL_RULE = "host string, path string, verdict string"
_END = "\x01"  # after each label; sorts before every character of a host or path
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), _END), F.lit(_END))


def _boundaries(keyed: DataFrame, ranges: int, seed: int = 17) -> list[str]:
    """Keys that cut the URLs into about equal ranges, from a random sample of at most 100 for each range."""
    n = keyed.count()
    rows = keyed.select("key").sample(min(1.0, 60 * ranges / max(n, 1)), seed).limit(100 * ranges).collect()
    keys = sorted(r[0].encode() for r in rows)
    return [keys[len(keys) * i // ranges].decode() for i in range(1, ranges)] if keys else []


def judge_urls(pages: DataFrame, rules: DataFrame, keep: tuple[str, ...] = (), url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """The verdict on every URL by the longest rule that fits.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where
    the URL's path begins with the rule's; the longest host and path together win, then the longer
    host; of equal rules ``block`` wins. Rules with a NULL are ignored. Returns the ``keep`` columns
    (integers), ``host``, ``path``, ``rule`` (host and path, NULL if none fits) and ``verdict``
    (``otherwise`` if none fits), one row per input row. A URL that is NULL or has no ``://`` has
    neither host nor path.

    Only a bounded sample of keys, which places the cuts, reaches the driver. Rows of one very
    frequent key are spread over all ranges that it touches; a rule goes to every range that its
    interval touches.
    """
    host, path = split_url(F.col("url"))
    ids = [f"id_{i}" for i in range(len(keep))]
    keyed = pages.select(F.col(url).cast("string").alias("url"), *(F.col(c).cast("long").alias(i) for c, i in zip(keep, ids))) \
        .select(*ids, host.alias("host"), path.alias("path")) \
        .withColumn("key", F.concat(_key(F.col("host")), "path"))
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [c.encode() for c in _boundaries(keyed, ranges)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            parts = []
            for key in batch.column("key").to_pylist():
                low, high = bisect_left(cuts, key.encode()), bisect_right(cuts, key.encode())
                parts.append(low + row % (high - low + 1))
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *batch.columns], ["part", *batch.schema.names])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k.encode() for k in batch.column("key").to_pylist()]
            rows = [(part, i) for i, k in enumerate(keys)
                    for part in range(bisect_left(cuts, k), bisect_right(cuts, k + b"\xff") + 1)]
            taken = batch.take(pa.array([i for _, i in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int32()), *taken.columns],
                                             ["part", *batch.schema.names])

    kinds = "".join(f"{i} long, " for i in ids)
    own = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna() \
        .select(*(F.lit(None).cast("long").alias(i) for i in ids), "host", "path", _key(F.col("host")).alias("key"), "verdict")
    events = keyed.mapInArrow(place, f"part int, {kinds}host string, path string, key string") \
        .withColumn("verdict", F.lit(None).cast("string")) \
        .unionByName(own.mapInArrow(spread, f"part int, {kinds}host string, path string, key string, verdict string"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []  # open intervals: key, host and the verdicts by path
        for batch in batches:
            rows, found = [], []
            for i, (at, host, path, key, verdict) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("part", "host", "path", "key", "verdict")))):
                if at != part:
                    part, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}))
                    paths = stack[-1][2]
                    paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict
                    continue
                best = (-1, -1, None, otherwise)
                for _, name, paths in stack:
                    for size in {len(p) for p in paths}:
                        if (known := paths.get(path[:size])) and len(path) >= size:
                            best = max(best, (len(name) + size, len(name), name + path[:size], known), key=lambda b: b[:2])
                rows.append(i)
                found.append(best[2:])
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(taken.column(c) for c in [*ids, "host", "path"]), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.string())], [*ids, "host", "path", "rule", "verdict"])

    swept = events.repartition(ranges, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull()) \
        .mapInArrow(sweep, f"{kinds}host string, path string, rule string, verdict string")
    return swept.select(*(F.col(i).alias(c) for i, c in zip(ids, keep)), "host", "path", "rule", "verdict")
