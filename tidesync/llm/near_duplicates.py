"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds the hashes of its distinct five-word shingles. Documents with equal sets
are collapsed first. The others get a signature of minwise tokens and walk down independent
trees: at every node a document follows the branches of the node's chosen coordinates, labelled
with its own minwise tokens there, so similar documents tend to meet in the same nodes. A node
small enough for one task is compared exhaustively; a larger one branches further. Signatures
only propose groups; the links are confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import in_groups, in_slices, stored
from .words import hash_words, mix, shingles


#: Most ids that are broadcast (8 bytes each, about 40 in a hash table).
BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how thoroughly to search.

    ``trees`` independent trees follow 1/``threshold`` coordinates on average at each node; twelve
    of them miss a pair at the threshold about once in ten million when nodes need no second
    level. ``node_shingles`` bounds the set elements that one exhaustive comparison holds.
    """

    words: int = 5
    threshold_pct: int = 75
    trees: int = 12
    coordinates: int = 64
    node_shingles: int = 4_000_000

    def multipliers(self) -> np.ndarray:
        return np.random.default_rng(7).integers(1, 1 << 63, self.coordinates, dtype=np.uint64) * np.uint64(2) \
            + np.uint64(1)

    def chosen(self, tree: int, depth: int) -> tuple[int, int]:
        """The coordinate every record of a node follows, and the one that some nodes add."""
        order = np.random.default_rng(1000 + tree).permutation(self.coordinates)
        return int(order[(2 * depth) % self.coordinates]), int(order[(2 * depth + 1) % self.coordinates])

    @property
    def levels(self) -> int:
        """Levels until a tree has used every coordinate."""
        return self.coordinates // 2


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order."""
    hashes, firsts = shingles(*hash_words(texts), size)
    for a, b in zip(firsts[:-1], firsts[1:]):
        own = np.sort(hashes[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if b - a > 1 else own


def signatures(docs: DataFrame, like: Similarity, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, a digest of the whole set and the minwise tokens (NULL without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = like.multipliers()
        for batch in in_slices(batches):
            counts, digests, minima = [], [], []
            for own in _sets(batch.column(1), like.words):
                counts.append(len(own))
                if not len(own):
                    digests.append(None)
                    minima.append(None)
                    continue
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                least = np.full(like.coordinates, 0xFFFFFFFF, dtype=np.uint64)
                for at in range(0, len(own), 1024):
                    np.minimum(least, ((own[at:at + 1024, None] * multipliers) >> np.uint64(32)).min(0), out=least)
                minima.append(least.astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(minima, pa.binary())], ["doc_id", "n_shingles", "digest", "minima"])
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, n_shingles long, digest binary, minima binary")


def _minima(column: pa.Array, coordinates: int) -> np.ndarray:
    """The signatures of a batch as one array, a row for each document."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(len(column), coordinates)


def _branches(records: DataFrame, like: Similarity, depth: int) -> DataFrame:
    """Where records go from their nodes: ``(tree, node, doc_id, n_shingles)`` at the next depth."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = _minima(batch.column("minima"), like.coordinates)
            ids, sizes = batch.column("doc_id").to_numpy(), batch.column("n_shingles").to_numpy()
            trees = batch.column("tree").to_numpy() if depth else None
            nodes = batch.column("node").to_numpy().view(np.uint64) if depth else None
            for tree in range(like.trees):
                rows = np.flatnonzero(trees == tree) if depth else np.arange(len(ids))
                if not len(rows):
                    continue
                at = nodes[rows] if depth else np.full(len(rows), tree, dtype=np.uint64)
                first, second = like.chosen(tree, depth)
                more = mix(at + np.uint64(depth + 1)) % np.uint64(1000) < (100_000 // like.threshold_pct - 1000)
                for coordinate, take in ((first, np.ones(len(rows), dtype=bool)), (second, more)):
                    own = rows[take]
                    child = mix(mix(at[take] * np.uint64(64 * 1024) + np.uint64(coordinate)) + minima[own, coordinate])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), tree, np.int32)), pa.array(child.view(np.int64)),
                         pa.array(ids[own]), pa.array(sizes[own])], ["tree", "node", "doc_id", "n_shingles"])
    return records.mapInArrow(run, "tree int, node long, doc_id long, n_shingles long")


def small_nodes(records: DataFrame, like: Similarity) -> DataFrame:
    """Walk all trees down until every node fits one comparison: ``(node, doc_id)``, two records or more each.

    Where a tree has used all its coordinates, what is still together has nearly equal sets: such
    a node is dealt into parts that all keep its smallest document, so none is left uncompared.
    """
    found, here = None, records
    for depth in range(like.levels + 1):
        entries = _branches(here, like, depth)
        sizes = entries.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"),
                                            F.min("doc_id").alias("least")).where("n > 1")
        met = stored(entries.join(sizes, "node"), "nodes")
        fits = (F.col("weight") <= like.node_shingles) | (F.col("n") == 2)
        small = met.where(fits).select("node", "doc_id")
        found = small if found is None else found.unionByName(small)
        large = met.where(~fits)
        if large.isEmpty():
            break
        if depth == like.levels:
            parts = F.ceil(F.col("weight") / like.node_shingles).cast("int")
            dealt = large.select(F.xxhash64("node", F.pmod(F.xxhash64("doc_id"), parts)).alias("node"), "doc_id", "least")
            found = found.unionByName(dealt.select("node", "doc_id")).unionByName(
                dealt.select("node", F.col("least").alias("doc_id"))).distinct()
            break
        here = large.select("tree", "node", "doc_id").join(records, "doc_id")
    return found


def _together(n: int, near) -> Iterator[np.ndarray]:
    """Components of records 0 to n-1; ``near(i, rest)`` tells which of the others a record is linked with.

    Records already reached are not compared again, so a tight cluster costs about one comparison
    for each member.
    """
    rest = np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        for i in queue:
            if not len(rest):
                break
            hit = near(i, rest)
            queue.extend(rest[hit])
            rest = rest[~hit]
        yield np.array(queue)


def candidate_groups(nodes: DataFrame, records: DataFrame, like: Similarity) -> DataFrame:
    """Documents of a node whose signatures look alike, as distinct lists ``members`` with a key ``grp``."""
    # 4.5 standard deviations below the threshold: one link in 300,000 at the threshold is missed.
    p = like.threshold_pct / 100
    least = int(like.coordinates * (p - 4.5 * (p * (1 - p) / like.coordinates) ** 0.5))

    def each(table: pa.Table) -> pa.RecordBatch:
        minima, ids = _minima(table.column("minima"), like.coordinates), table.column("doc_id").to_numpy()
        nodes = table.column("node").to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
        sizes, groups = np.diff(bounds), []
        pairs = bounds[:-1][sizes == 2]
        for at in pairs[(minima[pairs] == minima[pairs + 1]).sum(1) >= least]:
            groups.append(ids[at:at + 2])
        for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
            own = minima[a:b]
            for found in _together(b - a, lambda i, rest, own=own: (own[rest] == own[i]).sum(1) >= least):
                if len(found) > 1:
                    groups.append(ids[a + found])
        return pa.RecordBatch.from_arrays([pa.array([np.sort(g) for g in groups], pa.list_(pa.int64()))], ["members"])

    placed = nodes.join(records.select("doc_id", "minima"), "doc_id").repartition("node").sortWithinPartitions("node")
    groups = placed.mapInArrow(in_groups("node", each), "members array<long>")
    return groups.withColumn("grp", F.xxhash64("members")).dropDuplicates(["grp"])


def confirmed_links(groups: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Links ``(a, b)`` that join the documents of each group whose full sets reach the threshold.

    ``docs`` has ``doc_id`` and ``text``. A link leads from each document to the smallest one
    that a chain of similar documents inside the group reaches.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in _sets(batch.column(1), like.words)], pa.binary())],
                ["doc_id", "shingles"])

    def each(table: pa.Table) -> pa.RecordBatch:
        ids, keys = table.column("doc_id").to_numpy(), table.column("grp").to_numpy()
        own = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        links = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            sizes = np.array([len(s) for s in own[a:b]])

            def near(i: int, rest: np.ndarray, a: int = a, sizes: np.ndarray = sizes) -> np.ndarray:
                hit = 100 * np.minimum(sizes[rest], sizes[i]) >= like.threshold_pct * np.maximum(sizes[rest], sizes[i])
                if hit.any():
                    other = [own[a + j] for j in rest[hit]]
                    every, mine = np.concatenate(other), own[a + i]
                    found = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
                    both = np.add.reduceat(found, np.concatenate([[0], np.cumsum([len(s) for s in other])[:-1]]))
                    hit[hit] = 100 * both >= like.threshold_pct * (sizes[rest[hit]] + sizes[i] - both)
                return hit

            for found in _together(b - a, near):
                links += [(int(ids[a + j]), int(ids[a + found].min())) for j in found if len(found) > 1]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    members = stored(groups.select("grp", F.explode("members").alias("doc_id")), "groups")
    wanted = stored(members.select("doc_id").distinct(), "grouped")
    # Few documents are in groups. Up to a known number their ids are broadcast and all other texts
    # stay where they are; beyond it Spark joins by id.
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")
    placed = members.join(texts.dropDuplicates(["doc_id"]), "doc_id")
    return placed.repartition("grp").sortWithinPartitions("grp").mapInArrow(in_groups("grp", each), "a long, b long")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Which documents are near duplicates of each other, through any chain of similar documents.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable) and ``kept`` (true for that document alone). Texts that are NULL or have no word
    are linked with nothing, whatever else shares their state. Rows that share a doc_id count as
    one document and get the same decision; rows without one are kept and linked with nothing.
    Other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    every = stored(signatures(docs, like), "signatures")
    usable = every.where("doc_id is not null and digest is not null")
    firsts = usable.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = stored(firsts.where("n > 1").select("digest", "first"), "copies")
    originals = usable.join(copies, "digest", "left").where("first is null or first = doc_id") \
        .select("doc_id", "n_shingles", "minima").dropDuplicates(["doc_id"])
    records = stored(originals, "originals")
    links = confirmed_links(candidate_groups(small_nodes(records, like), records, like), docs, like)
    reached = components(links)
    return (every.join(copies, "digest", "left")
            .withColumn("node", F.coalesce("first", "doc_id")).join(reached, "node", "left")
            .withColumn("component_id", F.least("doc_id", F.coalesce("component", "node")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
