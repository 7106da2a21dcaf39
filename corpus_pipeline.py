"""Prepares a corpus for training: from raw documents to packed sequences.

Toxic documents go, of equal and nearly equal ones one stays, sources are mixed
to their target shares, and what remains is packed into sequences. Each stage is
written as Parquet and read again as the next one's input, so a lost executor
costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import stages
from touchline.plans.publish import publish

#: (name, function of the session, the documents so far and the tables' folder), in order.
STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_duplicates", stages.drop_exact_duplicates),
    ("near_duplicates", stages.drop_near_duplicates),
    ("source_mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), name)
    return docs
