"""Parquet and CSV table I/O. Columns are resolved by name and cast to their declared types."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop.errors import MissingInputError
from groundstop.operators.ordering import number_presorted_rows
from groundstop.sources import storage
from groundstop.sources.schemas import TableSpec

log = logging.getLogger(__name__)

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def parquet_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def csv_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def has_table(spark: SparkSession, folder: str, table: TableSpec) -> bool:
    return any(
        storage.exists(spark, path_fn(folder, table.name))
        for path_fn in (parquet_path, csv_path)
    )


def read_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read a table from Parquet, falling back to CSV, and conform it to its declared schema."""
    parquet_source = parquet_path(folder, table.name)
    csv_source = csv_path(folder, table.name)
    if storage.exists(spark, parquet_source):
        return conform_to_schema(spark.read.parquet(parquet_source), table)
    if storage.exists(spark, csv_source):
        raw_df = spark.read.options(**_CSV_DIALECT).csv(
            csv_source, multiLine=table.has_free_text
        )
        return conform_to_schema(raw_df, table)
    raise MissingInputError(
        f"The input '{table.name}' is missing: no {parquet_source} or {csv_source}."
    )


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select, rename and cast the columns of a file scan; values that fail to cast become null."""
    columns: dict[str, Column] = {}
    for source_name, source_type in df.dtypes:
        name = source_name.lower().replace(" ", "_")
        name = table.aliases.get(name, name)
        if name in table.types and name not in columns:
            column = F.col(f"`{source_name}`")
            target_type = table.types[name]
            columns[name] = (
                column if source_type == target_type else column.try_cast(target_type)
            )

    if "line_no" in table.types and "line_no" not in columns:
        df, columns["line_no"] = with_file_order(df, "line_no"), F.col("line_no")

    for name in [name for name in table.types if name not in columns]:
        if name not in table.defaults:
            raise MissingInputError(f"The input '{table.name}' has no column '{name}'.")
        log.warning(
            "%s has no column %s; using %r.", table.name, name, table.defaults[name]
        )
        columns[name] = F.lit(table.defaults[name]).cast(table.types[name])

    return df.select(*(columns[name] for name in table.types)).toDF(*table.types)


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and position in the file."""
    block_columns = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start")]
    return number_presorted_rows(df, block_columns, name)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, has_free_text: bool = False
) -> DataFrame:
    """Read a CSV export written by `write_csv`. The header must match the schema."""
    reader = spark.read.options(**_CSV_DIALECT)
    return reader.csv(path, schema, enforceSchema=False, multiLine=has_free_text)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export, writing a header in every file and nulls as empty fields."""
    df.write.options(**_CSV_DIALECT).csv(path, mode="overwrite")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    path = parquet_path(folder, name)
    df.write.parquet(path, mode="overwrite")
    log.info("Wrote %s.", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
