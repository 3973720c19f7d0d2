"""Prepare the ``documents`` table for training, stage by stage.

Language identification, removal of repeated passages, one document per group of
near-duplicates, removal of documents that contain benchmark questions, and packing into
sequences.  Each stage is written as Parquet and read again by the next, so a run that lost
executors or stopped never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.llm.language import identify_languages
from tundra.llm.line_windows import remove_repeated_windows
from tundra.llm.packing import pack_documents, tokenizer_model
from tundra.llm.simhash import one_of_each_group
from tundra.llm.templates import find_templates
from tundra.session import fresh_output_dir
from tundra.sources.tables import load


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language was found that makes up at least half of the text."""
    found = identify_languages(docs, docs.select("doc_id", "text", "lang"))
    return found.where("lang_pred <> 'und' and score >= 0.5").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left without a word go."""
    cut = remove_repeated_windows(docs).where("size(removed_lines) = 0 or text rlike '[^\\\\s]'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group linked by fingerprints within four bits."""
    return one_of_each_group(docs, shingle_words=4, distance=4)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark question was found."""
    found = find_templates(docs, load(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("id")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048, one row per piece of a document with its token ids."""
    return pack_documents(docs, tokenizer_model())


STAGES = [
    ("language", identify),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark questions", drop_benchmark_questions),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    folder = fresh_output_dir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
