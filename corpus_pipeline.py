"""Pipeline that transforms raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.llm import stages
from shiftbook.sources.scratch import materialize

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_dedup", stages.keep_one_of_each_group),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
