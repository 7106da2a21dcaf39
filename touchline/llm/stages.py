"""The stages of a corpus pipeline: (session, documents, folder of tables) to documents.

All but the last return the columns they were given, whatever these are called.
Rows are matched by doc_id; a stage says what it does with rows without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm import queries
from touchline.llm.exact_dedup import digest, find_repeats, text_digests, write_history
from touchline.llm.mixing import mix
from touchline.llm.packing import pack
from touchline.llm.simhash import near_duplicates
from touchline.llm.toxicity import toxicity
from touchline.plans.publish import publish
from touchline.session import new_run_dir

#: Tokens kept by the mix, as a part of those that reach it.
MIX_SHARE = 0.8


def _with(docs: DataFrame, **columns: Column) -> DataFrame:
    """Each row as column doc beside further ones, so that their names can't clash."""
    return docs.select(F.struct(*docs.columns).alias("doc"), *(c.alias(name) for name, c in columns.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likely toxic, by a model of the labelled ones."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    scored = _with(docs, score=toxicity(model)("text")["score"])
    return scored.where(F.col("score") < queries.TOXIC_SCORE).select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space only, also where a row or id is repeated."""
    digests = publish(text_digests(docs), "digests")
    write_history(digests, folder := new_run_dir(spark, "text-history"))
    kept = find_repeats(digests, folder).where(F.col("id").eqNullSafe(F.col("keep_id"))).select("digest", "id").distinct()
    rows = _with(docs, text_digest=digest("text"), doc_id=F.col("doc_id"))
    chosen = rows.join(kept, (rows.text_digest == kept.digest) & rows.doc_id.eqNullSafe(kept.id), "left_semi")
    number = F.row_number().over(Window.partitionBy("text_digest", "doc_id").orderBy(F.desc(F.length("doc.text"))))
    return chosen.withColumn("number", number).where("number = 1").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-identical group; rows without an id stay."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    dropped = groups.groupBy("id").agg(F.every(F.col("id") != F.col("component")).alias("dropped")).where("dropped").select("id")
    return docs.join(dropped, docs.doc_id == dropped.id, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources nearer to their target shares by leaving out part of those that have too much.

    No document is used twice here. Rows without an id are drawn as one.
    """
    chosen = mix(queries.with_domain(docs), queries.MIX_TREE, queries.MIX_WEIGHTS, share=MIX_SHARE, epochs=1).select("id")
    return docs.join(chosen, docs.doc_id.eqNullSafe(chosen.id), "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences; returns one row for each piece."""
    return pack(docs, queries.tokenizer(), queries.END_ID, length=4096).withColumnRenamed("id", "doc_id")
