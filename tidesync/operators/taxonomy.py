"""Taxonomy operators: tags, teachers, facets, inheritance and hierarchy walks.

The relationship bridge (object -> term_taxonomy_id) grows with the catalogue; the
taxonomy dimensions are small. Joins carry no broadcast hint: adaptive execution turns
them into broadcast joins at run time when the measured side is small, and keeps a
shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import code_map
from .iterate import fixpoint, pointer_jump


def tags(rel: DataFrame, taxonomy: DataFrame, terms: DataFrame) -> DataFrame:
    """(object_id, tags): distinct tag names, exact as stored, code-point sorted, ';'-joined."""
    tag_terms = (taxonomy.where(F.col("taxonomy") == "product_tag").select("term_taxonomy_id", "term_id")
                 .join(terms.select("term_id", "name"), "term_id"))
    return (rel.select("object_id", "term_taxonomy_id").join(tag_terms, "term_taxonomy_id")
            .groupBy("object_id")
            .agg(F.array_join(F.array_sort(F.collect_set("name")), ";").alias("tags")))


def teachers_of(rel: DataFrame, taxonomy: DataFrame, teachers_term_id: int) -> DataFrame:
    """(object_id, teacher_id, n_teachers): least teacher term directly under the teachers term."""
    teacher_terms = taxonomy.where(F.col("parent") == teachers_term_id).select("term_taxonomy_id", "term_id")
    return (rel.select("object_id", "term_taxonomy_id").join(teacher_terms, "term_taxonomy_id")
            .groupBy("object_id")
            .agg(F.min("term_id").alias("teacher_id"), F.count_distinct("term_id").alias("n_teachers")))


def facets(objects: DataFrame, rel: DataFrame, facet_tables: Mapping[str, Mapping[int, str]],
           id_col: str = "ID") -> DataFrame:
    """One label per facet column from the object's own relationships; greatest id wins."""
    all_ids = sorted({i for table in facet_tables.values() for i in table})
    hits = rel.where(F.col("term_taxonomy_id").isin(all_ids))
    per_object = hits.groupBy("object_id").agg(*[
        F.max(F.when(F.col("term_taxonomy_id").isin(list(table)), F.col("term_taxonomy_id"))).alias(name)
        for name, table in facet_tables.items()])
    labelled = per_object.select(
        F.col("object_id").alias(id_col),
        *[F.try_element_at(code_map(table), F.col(name)).alias(name) for name, table in facet_tables.items()])
    return objects.select(id_col).join(labelled, id_col, "left")


def inherit_from_parent(products: DataFrame, teacher: DataFrame, tag_text: DataFrame) -> DataFrame:
    """(ID, source_id, teacher_id, Tags): teacher and tags of the parent for a variation.

    ``source_id`` is post_parent when it is not 0, else the post itself; the parent is
    looked up whether or not it changed. No tags gives "".
    """
    base = products.select("ID", F.when(F.col("post_parent") != 0, F.col("post_parent"))
                           .otherwise(F.col("ID")).alias("source_id"))
    t = teacher.select(F.col("object_id").alias("source_id"), "teacher_id")
    g = tag_text.select(F.col("object_id").alias("source_id"), F.col("tags").alias("Tags"))
    return (base.join(t, "source_id", "left").join(g, "source_id", "left")
            .select("ID", "source_id", "teacher_id", F.coalesce("Tags", F.lit("")).alias("Tags")))


def ancestors(taxonomy: DataFrame) -> DataFrame:
    """(term_id, ancestor_id, depth): every ancestor reachable by parent links, least depth.

    Semi-naive breadth-first closure: each round extends only the pairs found in the
    previous round by one edge and keeps the pairs not seen before, so it ends after
    (longest acyclic path) rounds even when the links form a cycle.
    """
    edges = (taxonomy.where(F.col("parent") != 0)
             .select(F.col("term_id").alias("child"), F.col("parent").alias("up")).distinct())
    first = edges.select(F.col("child").alias("term_id"), F.col("up").alias("ancestor_id"),
                         F.lit(1).alias("depth"))

    def step(frontier: DataFrame, known: DataFrame, depth: int) -> DataFrame:
        return (frontier.join(edges, frontier["ancestor_id"] == edges["child"])
                .select("term_id", F.col("up").alias("ancestor_id"), F.lit(depth).alias("depth"))
                .distinct()
                .join(known.select("term_id", "ancestor_id"), ["term_id", "ancestor_id"], "left_anti"))

    return fixpoint(first, step)


def descendants_of(taxonomy: DataFrame, terms: DataFrame, root_term_id: int) -> DataFrame:
    """(term_id, name, depth, direct): terms with ``root_term_id`` among their ancestors."""
    below = ancestors(taxonomy).where(F.col("ancestor_id") == root_term_id)
    named = terms.select("term_id", "name").groupBy("term_id").agg(F.min("name").alias("name"))
    return (below.join(named, "term_id", "left")
            .select("term_id", "name", F.col("depth").cast("int").alias("depth"),
                    (F.col("depth") == 1).alias("direct")))


def product_root(posts: DataFrame, post_types: tuple[str, ...]) -> DataFrame:
    """(ID, root_id, depth): follow post_parent links to the root post.

    A link is followed while post_parent is not 0 and names an existing post. Walks run
    by pointer doubling: every round each unfinished walk jumps by the length of the walk
    it lands on, so a chain of length n needs about log2(n) rounds. A walk that enters a
    cycle never ends: its root and depth are NULL.
    """
    ids = posts.select("ID")
    links = (posts.where(F.col("post_parent") != 0).select("ID", "post_parent")
             .join(ids.withColumnRenamed("ID", "post_parent"), "post_parent", "left_semi"))
    # Other posts matter only where some chain passes through them: a plan's memberships, an
    # order's refunds and the like, however many, stay out of the walk.
    inner = links.select(F.col("post_parent").alias("ID")).distinct()
    of_type = posts.where(F.col("post_type").isin(list(post_types))).select("ID")
    links = links.join(inner.unionByName(of_type).distinct(), "ID", "left_semi")
    # State per linked post: where its walk stands after `dist` links, and whether the
    # post it stands on has no further link.
    state = links.select("ID", F.col("post_parent").alias("at"), F.lit(1).alias("dist"))
    walked = pointer_jump(state, links)
    starts = posts.where(F.col("post_type").isin(list(post_types))).select("ID")
    return (starts.join(walked, "ID", "left")
            .select("ID",
                    F.when(F.col("open").isNull(), F.col("ID")).when(~F.col("open"), F.col("at")).alias("root_id"),
                    F.when(F.col("open").isNull(), F.lit(0)).when(~F.col("open"), F.col("dist"))
                    .cast("int").alias("depth")))
