"""Corpus loading, plus the staging and grouping helpers shared by corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.errors import MissingInputError
from groundstop.session import broadcast_if_small, stage

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INPUT_BYTES_PER_FILE = 4 << 20
_CELLS_PER_PARTITION = 4

_validated_dfs: WeakSet[DataFrame] = WeakSet()


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from an input directory."""
    try:
        return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(
            f"The input {table_name!r} is missing from {data_dir}."
        ) from error


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, with `text` as valid UTF-8 (empty if null).

    Also limits Arrow batches to 4 MB, unless the session already sets a limit.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the greatest text for each id.

    Finding duplicates reads only the id column. Only the texts of duplicate ids are shuffled,
    unless there are too many duplicate ids to broadcast.
    """
    valid = docs.filter(F.col("doc_id").isNotNull())
    dup_ids = valid.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if dup_ids.isEmpty():
        return valid
    dup_ids = broadcast_if_small(materialize(dup_ids))
    row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduped = (
        valid.join(dup_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(row)
        .select("row.*")
    )
    return valid.join(
        dup_ids, valid["doc_id"] == dup_ids["doc_id"], "left_anti"
    ).unionByName(deduped)


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by id.

    The result can be passed between operators without being validated again.
    """
    if docs not in _validated_dfs:
        docs = deduplicate_by_id(select_texts(docs))
        _validated_dfs.add(docs)
    return docs


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this context as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in shared storage so that it survives executor loss.

    Many steps process only a small subset of the corpus, so output is capped at one file per core
    or per 4 MB of input, whichever gives more, regardless of the shuffle partition count.
    """
    spark = df.sparkSession
    n_files = max(
        spark.sparkContext.defaultParallelism, _input_bytes(df) // _INPUT_BYTES_PER_FILE
    )
    with releasing_shuffles(spark):
        return stage(df.coalesce(min(n_files, 2**31 - 1)))


def estimate_cell_count(df: DataFrame) -> int:
    """Estimate how many hash buckets data derived from `df` needs to keep each bucket small."""
    spark = df.sparkSession
    estimate = _input_bytes(df) // _INPUT_BYTES_PER_FILE
    if estimate >= 2**31:
        estimate = (
            df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
        )
        estimate //= _INPUT_BYTES_PER_FILE
    return max(
        estimate,
        _CELLS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's inputs. Spark reports unknown sizes as very large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def filter_duplicate_keys(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return rows whose key occurs more than once, with `group_size` and the group's aggregates.

    Unlike a window function, this never collects a whole group in one task. Aggregation happens
    map-side and is materialized before the join so that adaptive execution can split a hot key.
    """
    agg_cols = [expr.alias(name) for name, expr in aggregates.items()]
    groups = df.groupBy(key).agg(F.count("*").alias("group_size"), *agg_cols)
    return df.join(materialize(groups.filter("group_size > 1")), key)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id`, preserving column order."""
    ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")
