"""Groups of nearly parallel vectors: spherical k-means cells, and products of blocks within each cell.

A vector belongs to the cell of its most similar centre. Two vectors on different sides of the plane
between two cells are no closer to each other than their distances to it add up to, so of a pair that
counts, one is within half the pair's distance of that plane. Such vectors are also compared in the cell
beyond it. Hence no pair is missed, whatever the centres are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import in_groups, stored

_SAMPLED = 50  # vectors for each cell that the centres are fitted on


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # squares of tiny or huge values stay in range
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _centres(vectors: DataFrame, cell_rows: int, most_cells: int) -> dict[int, np.ndarray]:
    """Centres for the commonest vector length, one for about ``cell_rows`` vectors; none if one cell is enough."""
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    cells = min(most_cells, math.ceil(sizes["count"] / cell_rows)) if sizes else 1
    if cells < 2:
        return {}
    some = vectors.where(F.size("embedding") == sizes["size"]).sample(min(1.0, _SAMPLED * cells / sizes["count"]), seed=7)
    fitted = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=5, seed=7, featuresCol="v").fit(
        some.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("v")))
    return {sizes["size"]: np.array(fitted.clusterCenters())}


def _with_cells(vectors: DataFrame, centres: dict[int, np.ndarray], least: float) -> DataFrame:
    """Add each vector's own cell ``home`` and the cells ``beyond`` a plane that is near enough."""
    near = math.sqrt((1 - least) / 2) + 1e-9
    apart = {size: np.sqrt(((c[:, None] - c[None]) ** 2).sum(axis=2)) if len(c) <= 512 else None for size, c in centres.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                home, beyond = np.zeros(batch.num_rows, np.int32), [[] for _ in range(batch.num_rows)]
                length = batch.column("embedding").value_lengths().to_numpy()
                for size, own in centres.items():
                    rows = np.flatnonzero(length == size)
                    if len(rows):
                        alike = _units(batch.column("embedding").take(pa.array(rows))) @ own.T
                        home[rows] = first = alike.argmax(axis=1)
                        gap = apart[size][first] if apart[size] is not None else np.stack(
                            [np.sqrt(((own[f] - own) ** 2).sum(axis=1)) for f in first])
                        close = alike.max(axis=1, keepdims=True) - alike <= near * gap
                        close[(gap == 0)] = False
                        for row, cell in zip(*np.nonzero(close)):
                            beyond[rows[row]].append(cell)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home), pa.array(beyond, pa.list_(pa.int32()))],
                    [*batch.schema.names, "home", "beyond"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{schema}, home int, beyond array<int>")


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of linked rows; ``root`` leads each row to the first of its group."""
    while len(a):
        a, b = root[a], root[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(rows: pa.Table, least: float) -> list[np.ndarray]:
    """Links between the vectors of one cell, or of two blocks of it: vector, its links, one vector of its group here."""
    vectors = _units(rows.column("embedding").combine_chunks())
    number, n, cell, home, block = (rows.column(c).to_numpy() for c in ("number", "n", "cell", "home", "block"))
    mixed = rows.column("first")[0] != rows.column("second")[0]
    cell = int(cell[0])
    own = home == cell
    beyond = rows.column("beyond").combine_chunks()
    reach = np.repeat(np.arange(len(rows)), beyond.value_lengths().to_numpy())
    reached = reach * (1 << 32) + beyond.flatten().to_numpy(zero_copy_only=False)
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    inside = np.flatnonzero(own)
    for at in range(0, len(inside), 256):
        part = inside[at: at + 256]
        alike = vectors[part] @ vectors.T >= least
        alike[np.arange(len(part)), part] = False
        if mixed:  # pairs within a block have a task of their own
            alike &= block[part][:, None] != block
        a, b = np.nonzero(alike)
        a = part[a]
        guest = ~own[b]
        if guest.any():
            # Where both vectors are in both cells, the pair counts in the first.
            other = home[b[guest]]
            twice = (other < cell) & np.isin(a[guest] * (1 << 32) + other, reached)
            stay = np.ones(len(a), dtype=bool)
            stay[np.flatnonzero(guest)[twice]] = False
            a, b, guest = a[stay], b[stay], guest[stay]
            np.add.at(links, b[guest], n[a[guest]])
        np.add.at(links, a, n[b])
        _join(root, a, b)
    found = links > 0
    return [number[found], links[found], number[root[found]]]


def group_embeddings(rows: DataFrame, least: float = 0.98, cell_rows: int = 2000, most_cells: int = 8192,
                     block_rows: int = 8000, vec_id: str = "vec_id", embedding: str = "embedding",
                     label: str = "label") -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``least``, and keep one of each group.

    Returns one row for each row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether it is the row's own). All pairs are found.
    Vectors that are NULL, empty, zero or hold a NULL or non-finite component, and rows without a label or
    an id, are linked with nothing and kept; vectors of different lengths are never linked. Rows that
    share an id are compared each on its own, and kept if one of them would be. Other columns are not read.

    Equal vectors are compared once. The centres are fitted on about 50 vectors for each of at most
    ``most_cells`` cells, which bounds what is sent to the workers; every vector gets a cell. A cell of more
    than ``block_rows`` vectors is compared in pairs of blocks, each in a group of its own.
    """
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"),
                       F.col(label).cast("string").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    fit = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
           & F.exists("embedding", lambda x: x != 0))
    different = stored(rows.where(fit).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")).withColumn("number", F.monotonically_increasing_id()),
        "vectors")
    placed = stored(_with_cells(different.select("number", "n", "label", "embedding"),
                                _centres(different, cell_rows, most_cells), least), "placed")
    cells = placed.select("*", F.explode(F.array_append("beyond", F.col("home"))).alias("cell")).withColumn(
        "kind", F.concat_ws(":", F.size("embedding"), "cell", "label"))
    large = cells.groupBy("kind").count().where(F.col("count") > block_rows).select(
        "kind", F.ceil(F.col("count") / (block_rows // 2)).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (cells.join(large, "kind", "left").withColumn("block", F.pmod(F.xxhash64("number"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
             .withColumn("task", F.concat_ws(":", "first", "second", "kind")).drop("kind", "label", "blocks", "other"))

    def each(table: pa.Table) -> pa.RecordBatch | None:
        if not table.num_rows:
            return None
        task = table.column("task").combine_chunks().dictionary_encode()
        task = (task.combine_chunks() if isinstance(task, pa.ChunkedArray) else task).indices.to_numpy()
        edges = np.append(np.flatnonzero(np.diff(task, prepend=-1)), len(task)).tolist()
        parts = [_compare(table.slice(a, b - a), least) for a, b in zip(edges, edges[1:]) if b - a > 1]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]).astype(np.int64))
                                           for i in range(3)], ["number", "links", "other"])
    found = stored(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(
        in_groups("task", each), "number long, links long, other long"), "links")
    groups = components(found.select(F.col("number").alias("a"), F.col("other").alias("b")))
    linked = different.select("number", "vec_id").join(groups.withColumnRenamed("node", "number"), "number")
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = (different.join(found.groupBy("number").agg(F.sum("links").alias("links")), "number", "left")
             .join(groups.withColumnRenamed("node", "number"), "number", "left").join(smallest, "component", "left")
             .where("n > 1 or links > 0")
             .select("label", "embedding", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")))
    joined = rows.where(fit).join(known, ["label", "embedding"], "left").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(fit, F.lit(False))).select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
