"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns a DataFrame;
all but the last return the columns of ``docs``. ``run`` writes every step's result into the
shared folder and gives the next one what it reads back. Run it with, for example::

    sequences = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.llm import language
from tidesync.llm.decontamination import decontaminate
from tidesync.llm.near_duplicates import near_duplicates
from tidesync.llm.packing import pack
from tidesync.llm.personal_data import personal_data
from tidesync.llm.queries import table, tokenizer_file
from tidesync.llm.tables import stored


def _documents(found: DataFrame, docs: DataFrame, new_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that an operator returned whole, with the text in ``new_text`` where it is not NULL."""
    values = {"text": F.coalesce(new_text, "text")}
    if new_text != "text":
        values["n_chars"] = F.when(F.col(new_text).isNotNull(), F.length(new_text)).otherwise(F.col("source.n_chars"))
    return found.select(*(values[c].cast(docs.schema[c].dataType).alias(c) if c in values
                          else F.col("source")[c].alias(c) for c in docs.columns))


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, and ambiguous ones.

    Where no document has a label, no language can be learned; then only texts that are NULL or have
    no letter are dropped.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model, whole=True)
    return _documents(found.where(f"lang <> '{language.UNDETERMINED}' and not ambiguous"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows are told apart by a number of their own, because ids can be NULL or repeated.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    groups = stored(found.join(rows.select("_row", "doc_id"), "_row"), "duplicates")
    stay = groups.groupBy("component_id").agg(F.coalesce(F.min_by("_row", "doc_id"), F.min("_row")).alias("_row"))
    dropped = stored(groups.join(stay.select("_row"), "_row", "left_anti").select("_row"), "dropped")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that consist mostly of them."""
    found = decontaminate(docs, table(spark, folder, "benchmark"), whole=True)
    return _documents(found.where("not excluded"), docs, "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _documents(personal_data(docs, whole=True), docs, "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 token ids, one row per piece of a document."""
    return pack(docs, tokenizer_file(), end_id=1)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmarks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
