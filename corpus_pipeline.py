"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as a Parquet table and read again
as the next stage's documents. All but the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewatch.llm.mixing import mixed_documents
from farewatch.llm.near_duplicates import near_duplicates
from farewatch.llm.packing import pack_documents
from farewatch.llm.repeated_lines import remove_repeated_lines
from farewatch.llm.storage import store
from farewatch.llm.tokens import vocabulary_path
from farewatch.llm.toxicity import score_documents, train_model


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't find toxic."""
    model = train_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, model).filter("not is_toxic").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier one has; those left blank by that go."""
    left = remove_repeated_lines(docs).filter("removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Texts that share an id, or have none, are documents of their own."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    dropped = near_duplicates(keyed, id_column="_key").filter("not kept").select("_key").distinct()
    same_text = Window.partitionBy("_key").orderBy("lang", "source")
    return (keyed.join(dropped, "_key", "left_anti").withColumn("_row", F.row_number().over(same_text))
            .filter("_row = 1").select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mix of all sources, weighted 5, 2 and 1 in turn; small sources repeat up to three times."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
