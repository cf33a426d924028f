"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from groundstop.config import DEFAULTS, Settings


class StreamJob(ABC):
    """A streaming query that can be stopped at any time and resumed from the same folder.

    Spark retries an interrupted batch with the same batch ID, and every sink here is idempotent
    per batch ID. The checkpoint and the tables must therefore be kept together.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or trigger at an interval such as '5 minutes'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def require_open(self) -> None:
        """Raise an error if the job no longer accepts input. No-op by default."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _append(self, name: str, batch_id: str | int, df: DataFrame) -> None:
        """Append to a table idempotently: a retried batch overwrites its own partition."""
        df.write.parquet(f"{self.folder}/{name}/batch={batch_id}", mode="overwrite")

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").drop("batch")
