"""The operators applied to a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.exact_dedup import find_repeats, text_digests, write_history
from touchline.llm.language_model import score_texts
from touchline.llm.license_notices import scan_licenses
from touchline.llm.mixing import mix, mix_report
from touchline.llm.neighbours import nearest
from touchline.llm.packing import pack
from touchline.llm.sharding import deal
from touchline.llm.simhash import near_duplicates
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.url_filter import filter_urls
from touchline.llm.whitening import whiten
from touchline.plans.publish import publish
from touchline.session import new_run_dir

#: The vocabulary of the training runs and the id that ends each document.
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def tokenizer(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back and describe each document."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(_read(spark, data_dir, "documents"), folder, tokenizer(tokenizer_dir), END_ID)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    found = near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group that differs in white space only."""
    digests = publish(text_digests(_read(spark, data_dir, "documents")), "digests")
    write_history(digests, folder := new_run_dir(spark, "text-history"))
    return find_repeats(digests, folder).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes; score: how closely it follows the best notice."""
    found = scan_licenses(_read(spark, data_dir, "documents"))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    likeness = F.transform("notices", lambda n: 1 - n["errors"] / F.greatest(n["errors"], n["end"] - n["start"], F.lit(1)))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(likeness), F.lit(0.0))).alias("score"),
        "notices",
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    docs = _read(spark, data_dir, "documents")
    return pack(docs, tokenizer(tokenizer_dir), END_ID, length=4096).withColumnRenamed("id", "doc_id")


#: Domain, language and source shares of the training mix; siblings not named have weight 1.
MIX_TREE = ["domain", "lang", "source"]
MIX_WEIGHTS = {("crawl",): 1.0, ("curated",): 3.0, ("crawl", "en"): 3.0, ("curated", "en"): 3.0}


def with_domain(docs: DataFrame) -> DataFrame:
    """The first source is the general web crawl; all others are curated collections."""
    return docs.withColumn("domain", F.when(F.col("source") == "src0", "crawl").otherwise("curated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training run as large as the corpus, mixed to the target shares."""
    docs = with_domain(_read(spark, data_dir, "documents"))
    return mix(docs, MIX_TREE, MIX_WEIGHTS, share=1.0, epochs=4).select(F.col("id").alias("doc_id"), "path", "tokens", "epoch")


def corpus_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens wanted, available and taken for each source and language; writes which documents are taken and how often."""
    report, _ = mix_report(*(_read(spark, data_dir, table) for table in ("documents", "corpus_sources", "mix_targets")))
    return report


#: Documents at least this likely to be toxic are rejected.
TOXIC_SCORE = 0.3


def held_out(parts: int) -> Column:
    """Rows kept from a model's training to test it: those whose id has remainder 2."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under models of the corpus that never saw the held-out rows."""
    docs = _read(spark, data_dir, "documents")
    found = score_texts(docs, docs.where(~held_out(7)))
    return found.withColumnRenamed("id", "doc_id").withColumn("held_out", held_out(7))


#: Sites and sections that are known to be wanted or not.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by rule or else by its likeness to accepted URLs."""
    return filter_urls(_read(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _read(spark, data_dir, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5, factor=1.0)
    return found.withColumnRenamed("id", "vec_id")


#: Shards of a training run.
SHARDS = 16


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a shuffled training order; shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    sizes = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return deal(sizes, SHARDS, "doc_id", "text_crc32", "size").select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every vector; deviation is null beyond 64 bits."""
    found = whiten(_read(spark, data_dir, "embeddings"), components=16)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation AS long)"))
