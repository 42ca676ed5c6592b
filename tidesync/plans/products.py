"""Product and teacher records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PRODUCT_FACETS, PRODUCT_POST_TYPES, SyncSettings
from ..functions.columns import date_text, time_text
from ..operators.changes import changed_rows
from ..operators.iterate import cut
from ..operators.taxonomy import facets, inherit_from_parent, tags, teachers_of
from ..schemas import PRODUCT_SCHEMA, TEACHER_SCHEMA


def product_posts(posts: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Product and variation posts, all or the changed ones."""
    p = posts.where(F.col("post_type").isin(list(PRODUCT_POST_TYPES)))
    return p if ids is None else changed_rows(p, "ID", ids)


def teacher_and_tags(products: DataFrame, rel: DataFrame, taxonomy: DataFrame, terms: DataFrame,
                     settings: SyncSettings) -> DataFrame:
    """(ID, source_id, teacher_id, Tags) with relationships cut to the posts actually needed."""
    sources = products.select(F.when(F.col("post_parent") != 0, F.col("post_parent"))
                              .otherwise(F.col("ID")).alias("object_id")).distinct()
    rel_needed = rel.join(sources, "object_id", "left_semi")
    return inherit_from_parent(products, teachers_of(rel_needed, taxonomy, settings.teachers_term_id),
                               tags(rel_needed, taxonomy, terms))


def build_products(posts: DataFrame, lookup: DataFrame, rel: DataFrame, taxonomy: DataFrame,
                   terms: DataFrame, settings: SyncSettings, ids: DataFrame | None = None,
                   with_stock: bool = True) -> DataFrame:
    """One product record per product or variation post (selected ones with ``ids``).

    Teacher and tags come from the parent for a variation; facets from the post's own
    relationships. Without ``with_stock`` the Available_Stock column is not produced, so
    a partial upsert leaves the stock held by the target untouched.
    """
    products = product_posts(posts, ids).select("ID", "post_title", "guid", "post_parent", "post_type",
                                                "post_date")
    if ids is not None:
        products = cut(products)  # every join below starts from these few posts
    inherited = teacher_and_tags(products, rel, taxonomy, terms, settings).drop("source_id")
    own_rel = rel.join(products.select(F.col("ID").alias("object_id")), "object_id", "left_semi")
    labels = facets(products, own_rel, PRODUCT_FACETS)
    price = lookup.select(F.col("product_id").alias("ID"), "max_price", "stock_quantity")
    out = (products.join(inherited, "ID", "left").join(labels, "ID", "left").join(price, "ID", "left")
           .select(
               F.col("ID").alias("Product_Identifier"),
               F.col("post_title").alias("Name"),
               F.col("guid").alias("Product_Page_URL"),
               F.col("max_price").alias("Regular_Price"),
               F.col("post_parent").alias("Post_Parent"),
               F.col("post_type").alias("Product_Type"),
               F.col("teacher_id").alias("Id"), "Tags",
               F.lit(False).alias("Did_Not_Run"),
               date_text("post_date").alias("Post_Date"),
               time_text("post_date").alias("Time"),
               F.lit(settings.source_text).alias("Source"),
               *PRODUCT_FACETS,
               F.col("stock_quantity").alias("Available_Stock")))
    cols = PRODUCT_SCHEMA.fieldNames()
    if not with_stock:
        cols = [c for c in cols if c != "Available_Stock"]
    return out.select(*cols)


def build_teachers(taxonomy: DataFrame, terms: DataFrame, settings: SyncSettings,
                   ids: DataFrame | None = None) -> DataFrame:
    """(Id, Name, Also_a_Member) for terms directly under the teachers term."""
    teacher_ids = (taxonomy.where(F.col("parent") == settings.teachers_term_id)
                   .select("term_id").distinct())
    if ids is not None:
        teacher_ids = changed_rows(teacher_ids, "term_id", ids)
    names = terms.groupBy("term_id").agg(F.min("name").alias("Name"))
    return (teacher_ids.join(names, "term_id", "left")
            .select(F.col("term_id").alias("Id"), "Name", F.lit(False).alias("Also_a_Member"))
            .select(*TEACHER_SCHEMA.fieldNames()))
