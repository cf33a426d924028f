"""Jobs that each run one operator on a directory's `documents` table and report the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm.corpus import read_corpus_table
from groundstop.llm.decontamination import find_contamination
from groundstop.llm.exact_dedup import find_exact_duplicates
from groundstop.llm.labelled import is_in_fold
from groundstop.llm.license_rules import BASE_RULES, RULES
from groundstop.llm.licenses import scan_licenses
from groundstop.llm.near_dedup import find_near_duplicates
from groundstop.llm.packing import pack_documents
from groundstop.llm.paragraph_dedup import remove_repeated_paragraphs
from groundstop.llm.quality import fit_rule_ensemble, score_quality
from groundstop.llm.suffix_dedup import remove_repeated_substrings
from groundstop.llm.token_counts import count_tokens
from groundstop.llm.toxicity import fit_toxicity, score_toxicity

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses and locate matches of the four base rules."""
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _concat_distinct(base_matches["label"]).alias("base_labels"),
        _concat_distinct(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = is_in_fold(0, 5)
    model = fit_rule_ensemble(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(docs, model).select(
        *_prediction_columns(held_out, QUALITY_THRESHOLD)
    )


def token_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and build a tree for incremental count updates after edits."""
    return count_tokens(_read_documents(spark, data_dir), COUNTING_TOKENIZER)


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 100-byte substrings."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_report(
    spark: SparkSession, data_dir: str, docs: DataFrame | None = None
) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation.

    If provided, `docs` is used instead of the `documents` table in `data_dir`.
    """
    docs = _read_documents(spark, data_dir) if docs is None else docs
    held_out = is_in_fold(1, 3)
    model = fit_toxicity(docs, _read_labels(spark, data_dir, "toxic").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD),
        _count("hits").alias("n_hits"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier paragraphs removed."""
    return remove_repeated_paragraphs(_read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", _count("spans").alias("n_spans"), "text"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, and list each chunk with its checksum."""
    return pack_documents(_read_documents(spark, data_dir), PACKING_TOKENIZER).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _concat_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")
