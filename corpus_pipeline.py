"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables.
Every stage except the last filters `docs` without modifying the rows. Null text is treated as an
empty string, and empty input produces empty output. From the second stage on, `doc_id` is non-null
and unique.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from groundstop.llm.corpus import deduplicate_by_id, read_corpus_table, without
from groundstop.llm.decontamination import find_contamination
from groundstop.llm.exact_dedup import find_exact_duplicates
from groundstop.llm.jobs import PACKING_TOKENIZER, toxicity_report
from groundstop.llm.near_dedup import find_near_duplicates
from groundstop.llm.packing import assemble_sequences, pack_documents
from groundstop.llm.stage_store import StageStore
from groundstop.session import output_folder

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents and drop documents predicted as toxic."""
    return without(docs, toxicity_report(spark, sf_dir, docs).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace and keeping the longest text in each group."""
    return without(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster."""
    return without(
        deduplicate_by_id(docs), find_near_duplicates(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return without(
        deduplicate_by_id(docs), contamination.filter(F.size("hit_words") > 0)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with token `ids` and a checksum."""
    return pack_documents(docs, PACKING_TOKENIZER).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each stage reads the previous stage's Parquet output.

    Rerunning with the same `out_dir` resumes after the last completed stage, or restarts from the
    beginning if an input table has changed.
    """
    inputs = [read_corpus_table(spark, sf_dir, name) for name in INPUT_TABLES]
    store = StageStore(spark, output_folder(spark, out_dir), inputs)
    docs = inputs[0]
    for name, stage_fn in STAGES:
        docs = store.result(name, partial(stage_fn, spark, docs, sf_dir))
    return docs


def prepare_corpus(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents in `data_dir`, returning assembled sequences."""
    return assemble_sequences(run(spark, data_dir, out_dir))
