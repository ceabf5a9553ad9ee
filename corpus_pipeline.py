"""From raw documents to training sequences, one stage after another.

Each stage reads what the one before it kept, written as Parquet in between.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm import decontamination, jaccard_join, private_data, sentence_pieces, toxicity
from ontrack.llm.storage import free_names, written


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly not toxic."""
    index = toxicity.train_index(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    (score,) = free_names(docs, "toxicity")
    scored = docs.withColumn(score, toxicity.toxicity("text", index))
    return scored.where(F.col(f"{score}.score") < 0.5).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.one_of_each_group(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, apart from items too short to tell from a common phrase."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(~F.exists(decontamination.leaks("text", items), lambda leak: ~leak["short"]))


def with_surrogates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced and the text length brought up to date."""
    replaced = private_data.replace_private_data(docs, key=b"ontrack")
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.default_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("personal_data", with_surrogates),
    ("sentence_pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
