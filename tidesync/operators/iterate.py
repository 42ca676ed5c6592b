"""Iterative graph walks over DataFrames, with lineage cut at every round.

Each round is a distributed join; the driver only checks whether a round produced
anything (``isEmpty``). Rounds are cut with reliable ``checkpoint()`` into the
directory the session names in ``spark.checkpoint.dir``, so a lost executor never
forces a replay of earlier rounds and plans do not grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the cluster names; required for iterative jobs."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fixpoint(first: DataFrame, step: Callable[[DataFrame, DataFrame, int], DataFrame]) -> DataFrame:
    """Semi-naive iteration: ``step(frontier, known, round)`` returns only new rows.

    Stops when a round adds nothing.
    """
    known = cut(first)
    frontier = known
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        frontier = cut(step(frontier, known, depth))
        if frontier.isEmpty():
            break
        known = cut(known.unionByName(frontier))
    return known


def pointer_jump(state: DataFrame, links: DataFrame) -> DataFrame:
    """Walk ``links`` (ID -> post_parent) from every linked node to the end of its chain.

    ``state`` holds ``(ID, at, dist)``: the node reached after ``dist`` links. Returns
    ``(ID, at, dist, open)``; ``open`` stays true only for walks that never end (they
    enter a cycle). Pointer doubling: each round an open walk jumps to where the walk of
    the node it stands on stands, adding that walk's length.

    Stopping rule: in an acyclic chain the open walk nearest to the end always has a
    finished successor. When no open node has a finished direct successor, every open
    walk is inside or leads into a cycle, and the loop stops.
    """
    linked = links.select(F.col("ID").alias("at"), F.lit(True).alias("open"))
    state = cut(state.join(linked, "at", "left")
                .select("ID", "at", "dist", F.coalesce("open", F.lit(False)).alias("open")))
    while True:
        opens = state.where(F.col("open"))
        if opens.isEmpty():
            break
        open_ids = opens.select("ID")
        progressing = (links.join(open_ids, "ID", "left_semi")
                       .join(open_ids.withColumnRenamed("ID", "post_parent"), "post_parent", "left_anti"))
        if progressing.isEmpty():
            break
        nxt = state.select(F.col("ID").alias("at"), F.col("at").alias("n_at"),
                           F.col("dist").alias("n_dist"), F.col("open").alias("n_open"))
        jumped = opens.join(nxt, "at", "inner").select(
            "ID", F.col("n_at").alias("at"), (F.col("dist") + F.col("n_dist")).alias("dist"),
            F.col("n_open").alias("open"))
        state = cut(state.where(~F.col("open")).unionByName(jumped))
    return state
