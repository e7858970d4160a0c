"""Cleans and mixes a document corpus in stages, each written as Parquet and read by the next.

``STAGES`` lists the stages in order.  Each takes the documents its predecessor
kept and the folder of the other tables; all but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlogflow.llm.decontamination import without_benchmark
from backlogflow.llm.mixing import mix_sources
from backlogflow.llm.near_duplicates import one_of_each_group
from backlogflow.llm.personal_data import learn_segments, masked
from backlogflow.llm.toxicity import learn_toxicity, toxicity_score
from backlogflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = learn_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(toxicity_score(model)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    text = masked(learn_segments(docs))("text")
    cleaned = docs.withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the mix of sources takes, with the words taken from each (``mix.taken``)."""
    return mix_sources(docs).where("mix.taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
