"""The corpus operators applied to the tables of one folder, with production settings.

Each function takes a SparkSession and the folder that holds the tables and returns its whole
result; nothing is sampled or limited.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import language, quality
from . import near_duplicates as near
from . import personal_data as personal
from .decontamination import decontaminate
from .embedding_groups import group_embeddings
from .packing import pack
from .page_text import extract_text
from .ranked_search import build_index, search
from .tables import new_folder
from .token_files import read_tokens, write_tokens
from .url_rules import URL_RULE, judge_urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and the one that stays."""
    return near.near_duplicates(table(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_crc32(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and their CRC-32 as little-endian unsigned 32-bit integers."""
    names = [c for c in rows.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, firsts = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = np.array([zlib.crc32(values[a:b]) for a, b in zip(firsts[:-1], firsts[1:])], np.int64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(np.diff(firsts).astype(np.int64)),
                                              pa.array(sums)], [*names, "length", "ids_crc32"])
    return rows.select(*names, "ids").mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "length", "ids_crc32"]))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and describe each document's ids as they are read back."""
    path = new_folder(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_file(), end_id=0)
    return with_crc32(read_tokens(spark, path).drop("n_tokens")).withColumnRenamed("length", "n_tokens")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 ids."""
    return with_crc32(pack(table(spark, folder, "documents"), tokenizer_file(), end_id=1))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = decontaminate(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "excluded")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card, phone and bank account numbers."""
    def of(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return personal.personal_data(table(spark, folder, "documents")).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal.KINDS[:4]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*personal.KINDS[:4]))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn(docs.where(~held_out))
    return language.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "ambiguous")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's text, and whether it passes the quality thresholds."""
    return quality.judge(table(spark, folder, "documents"))


#: Which pages to take: the longest rule whose host and path begin fit decides.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    return judge_urls(table(spark, folder, "pages"), spark.createDataFrame(PAGE_RULES, URL_RULE), keep=("page_id",))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page, with lists and tables laid out."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search(build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"), k=10)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way, and the one that stays."""
    return group_embeddings(table(spark, folder, "embeddings"))
