"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the
last one returns their token ids. ``run`` writes every stage's result as Parquet in
the shared folder before the next one reads it, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.decontamination import decontaminate
from trackflow.llm.jaccard_join import keep_one_each
from trackflow.llm.line_dedup import drop_boilerplate
from trackflow.llm.piece_sampling import default_model, encode_documents
from trackflow.llm.tables import read_table
from trackflow.llm.toxicity import drop_toxic, train_from_tables
from trackflow.session import written_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = train_from_tables(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return drop_toxic(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that repeat across the documents of a source."""
    return drop_boilerplate(docs, F.col("source"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the documents into token ids."""
    return encode_documents(docs, default_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
