"""From raw documents to training tokens: filter, deduplicate, mask, mix and encode.

Every stage is a function of (spark, docs, sf_dir). Its result is written as Parquet in the
shared folder and read again as the next stage's documents, so a lost executor costs no more
than a part of one stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm import bpe, mixing, near_duplicates, pii, quality_rules
from opinari.llm.texts import documents
from opinari.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    field = quality_rules.learn_field(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return quality_rules.judge(docs, field, out="_rules").where("_rules.kept").drop("_rules")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the pieces of documents that bring every source to its target weight."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, packed as little-endian 32-bit integers."""
    tokens = bpe.encode(docs, bpe.read_vocabulary())
    return tokens.select("doc_id", "source", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, root = documents(spark, sf_dir), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
