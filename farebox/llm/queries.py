"""The corpus operators over the tables of one folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import credentials, decontamination, hosts, outliers, packing, personal, separators, simhash, token_store, topk, toxicity
from farebox.llm.tables import new_folder, read_table


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, counted from flat token files."""
    return separators.count_tokens(read_table(spark, folder, "documents"), new_folder(spark, "tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products of every fiftieth vector with all others."""
    vectors = topk.whole_numbers(read_table(spark, folder, "embeddings"))
    return topk.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def token_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a compressed token store and describe what it gives back."""
    place = new_folder(spark, "token-store")
    token_store.write_token_store(read_table(spark, folder, "documents"), place)
    return token_store.summarize_store(spark, place)


def _held_out(doc_id: str) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(documents, read_table(spark, folder, "labels").where(~_held_out("doc_id")))
    scores = toxicity.score_documents(documents, model)
    return scores.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most 2 differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), 1024)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address."""
    return hosts.judge_urls(*(read_table(spark, folder, name) for name in ("pages", "documents", "labels")))


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.find_credentials(read_table(spark, folder, "documents"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal.find_personal_data(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the test item."""
    return decontamination.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by their statistics."""
    verdicts = outliers.judge_quality(read_table(spark, folder, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
