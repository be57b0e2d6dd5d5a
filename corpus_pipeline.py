"""Turn raw documents into a training mix, stage by stage.

Each stage takes all documents that the one before kept and returns those that
it keeps, with the same columns; the last one returns the mix, in which a
document may stand several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontaminate import clean_documents
from eventide.llm.language import documents_in_a_language
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import one_of_each_group
from eventide.llm.repeated_passages import without_repeats
from eventide.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are written in some language."""
    return documents_in_a_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep long passages only where they stand first."""
    return without_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark text."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_benchmark_text),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read by the next."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
