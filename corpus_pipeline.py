"""From raw documents to training sequences: the corpus pipeline.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps, with their columns; the
last one returns where each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontaminate, exact, jaccard, language, packing
from gridlens.llm.jobs import tokenizer_file
from gridlens.llm.tables import read, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for; empty texts and those far from every language go."""
    model = language.fit_languages(docs)
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by near copies: 80 % of their runs of five words in common."""
    return jaccard.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; mostly shared ones go."""
    cleaned = decontaminate.remove_passages(docs, read(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is written to the shared checkpoint folder and read by the next."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
