"""Queries that run each text operator with its default parameters on a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import assign_fold, read_table
from tillhouse.llm.decontamination import find_overlaps, index_benchmark
from tillhouse.llm.jaccard_join import jaccard_groups
from tillhouse.llm.license_catalog import generate_catalog_examples
from tillhouse.llm.licenses import (
    sample_corpus_examples,
    scan_licenses,
    train_license_model,
)
from tillhouse.llm.perplexity import score_texts
from tillhouse.llm.pitman_yor import train_pitman_yor
from tillhouse.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    score_quality,
    train_quality_model,
)
from tillhouse.llm.quality_rules import DecisionList, evaluate_rules, learn_rules
from tillhouse.llm.sentence_pieces import SentencePieceTokenizer
from tillhouse.llm.style_tree import extract_main_text
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.storage.scratch import create_scratch_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn quality rules from the labelled documents in ``data_dir``."""
    return learn_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, holding out one of four folds."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold("doc_id", 4) != 2)
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SentencePieceTokenizer:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return SentencePieceTokenizer(
        spark,
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
        ),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and its first matching rule."""
    evaluated = evaluate_rules(
        read_table(spark, data_dir, "documents"), train_quality_rules(spark, data_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its highest-confidence finding."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(
        docs,
        train_license_model(
            generate_catalog_examples(spark).union(sample_corpus_examples(docs))
        ),
    )
    fields = ["confirmed", "probability", "family", "template_share", "paragraph"]
    top_finding = F.array_max(
        F.transform(
            "findings",
            lambda finding: F.struct(*(finding[name].alias(name) for name in fields)),
        )
    )
    return scanned.select(
        "doc_id",
        "n_paragraphs",
        F.size("findings").cast("long").alias("n_findings"),
        F.array_join("licenses", ",").alias("licenses"),
        *(top_finding[name].alias(name) for name in fields),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at a Jaccard similarity threshold of 0.75."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on nine of ten folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 10).eqNullSafe(0)
    model = train_pitman_yor(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out fold's labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_classifier(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        assign_fold("doc_id", 4).eqNullSafe(2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    index = index_benchmark(read_table(spark, data_dir, "benchmark"))
    return find_overlaps(read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC, using revisit records for duplicate payloads, and read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(pages, archive_dir)
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, archive_dir).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page").cast(id_type).alias("refers_to"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return (
        default_tokenizer(spark)
        .encode(docs, outputs=("n_tokens", "packed_ids", "decoded"))
        .select(
            "doc_id",
            "n_tokens",
            F.sha2("packed_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
