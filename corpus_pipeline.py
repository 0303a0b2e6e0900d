"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before has kept. Run it with ``run(spark, folder)``, where ``folder`` holds the
tables ``documents``, ``labels`` (known toxic and ordinary documents) and ``benchmark`` (test items) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalframe.llm.contamination import remove_contaminated
from vitalframe.llm.packing import pack_documents
from vitalframe.llm.passages import remove_repeated_passages
from vitalframe.llm.simhash import keep_one_of_each_group
from vitalframe.llm.storage import saved
from vitalframe.llm.toxicity import keep_ordinary
from vitalframe.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    return keep_ordinary(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    return remove_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document, with their place in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
