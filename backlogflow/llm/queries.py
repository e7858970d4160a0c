"""Corpus preparation jobs over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.llm.decontamination import benchmark_matches
from backlogflow.llm.embeddings import near_duplicate_vectors
from backlogflow.llm.license_notices import license_notices
from backlogflow.llm.mixing import mix_sources
from backlogflow.llm.near_duplicates import near_duplicate_components
from backlogflow.llm.personal_data import learn_segments, personal_data
from backlogflow.llm.quality import learn_quality, quality_score
from backlogflow.llm.repeated_passages import repeated_passages
from backlogflow.llm.token_counts import token_counts
from backlogflow.llm.sequence_packing import document_pieces, pack_sequences
from backlogflow.llm.toxicity import learn_toxicity, toxicity_score
from backlogflow.llm.whitening import whitened_vectors


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, Jaccard similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicate_components(docs, words=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all embedding vectors of one label: cosine similarity of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), least=0.93)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document under the 50k byte-level BPE vocabulary in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# The phrases whose exact occurrences are counted apart from the other findings.
NAMED_LICENSES = ["mit license", "apache license", "general public license"]


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in every document: exact namings of three common licenses, and all labels found with small errors.

    ``score`` is the share of letters that agree in the best match, 0 without one.
    """
    found = license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
    exact = F.filter("found", lambda x: x.notice.isin(NAMED_LICENSES) & (x.edits == 0))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x.label))), ",")
    agreement = F.transform("found", lambda x: 1 - x.edits / F.length(x.notice))
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        labels("exact").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(agreement), F.lit(0.0)).alias("score"),
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    score = toxicity_score(learn_toxicity(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return personal_data(docs, learn_segments(docs))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources to their target weights takes from every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(docs).select("doc_id", "mix.*", "source")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents: five-word shingles, weighted similarity of 0.8 or more."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those not held out, and whether it is worth keeping."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn("kept", F.col("score") >= 0.5)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that repeat within or across documents, and which of them a cleaned corpus would drop."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie when all documents are packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_sequences(document_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Four leading principal components of every embedding vector, scaled to variance 1."""
    return whitened_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), components=4)
