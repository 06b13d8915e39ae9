"""Corpus jobs over stored tables: each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.llm.fingerprints import edit_fingerprints
from farewatch.llm.mixing import mix_sources
from farewatch.llm.near_duplicates import near_duplicates
from farewatch.llm.nearest_vectors import quantized, top_inner_products
from farewatch.llm.packing import pack_documents
from farewatch.llm.phrases import collocations
from farewatch.llm.repeated_lines import remove_repeated_lines
from farewatch.llm.repeated_passages import remove_repeated_passages
from farewatch.llm.resampling import importance_draw
from farewatch.llm.token_files import read_token_files, write_token_files
from farewatch.llm.tokens import vocabulary_path
from farewatch.llm.toxicity import score_documents, train_model
from farewatch.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens: one row per piece of a document."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files under the checkpoint folder and read back: one row per document."""
    path = run_folder(spark, "tokens")
    write_token_files(_table(spark, data_dir, "documents"), path, vocabulary_path(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of several lines that an earlier document has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "removed_lines", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 80% alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the runs of 20 words that occur earlier in the corpus."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them (``held_out``)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents")
    model = train_model(docs, _table(spark, data_dir, "labels").filter(~held_out))
    scored = score_documents(docs.select("doc_id", "text", "lang"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other vectors with the highest inner product for every fiftieth vector, in steps of 1/256."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("embedding"))
    found = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited version and with the next document."""
    return edit_fingerprints(_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of the 5% that are drawn by it."""
    drawn = importance_draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def phrase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most, of those that occur 30 times or more."""
    return collocations(_table(spark, data_dir, "documents"))
