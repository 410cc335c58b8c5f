"""Corpus preprocessing pipeline: two quality filters, near-duplicate removal, decontamination and tokenization.

Each stage consumes the previous stage's output and processes texts without truncation. All but the last preserve
the input columns, including extra columns with any name, and empty input produces empty output. Rows with null or
duplicate ids are treated as regular documents, so duplicate rows are only deduplicated by near-duplicate removal.

Both filters are trained on the labelled documents in the data directory rather than on their own input, which
contains very few negative examples by the second stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import decontaminate, index_benchmark
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.quality_classifier import filter_by_quality_score
from tillhouse.llm.quality_rules import filter_by_rules
from tillhouse.llm.queries import (
    default_tokenizer,
    train_quality_rules,
    train_quality_classifier,
)
from tillhouse.storage.scratch import materialize, releasing_shuffles


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null and empty texts."""
    return filter_by_rules(docs, train_quality_rules(spark, sf_dir))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.7. Null text is scored as an empty string."""
    return filter_by_quality_score(docs, train_quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts without words are ungrouped and always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and update ``n_chars``; drop mostly contaminated documents."""
    return decontaminate(
        docs, index_benchmark(read_table(spark, sf_dir, "benchmark")), length="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and decoded ``text`` per row. Null text is treated as empty."""
    encoded = default_tokenizer(spark).encode(
        docs, outputs=("n_tokens", "token_ids", "decoded")
    )
    return encoded.withColumnRenamed("decoded", "text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(result)
    return docs
