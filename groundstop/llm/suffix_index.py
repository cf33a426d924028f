"""An incremental corpus index built from log-structured levels of sparse suffix arrays.

Each batch gets a suffix array, which is merge-scanned against the existing levels and added as a
new level. In the same pass, levels with equal batch counts are merged, like carries in a binary
counter. This bounds both the number of levels and the writes per suffix by log2(batches) + 1.

All levels use the same prefix-based sharding and are stored as pages of sorted entries. Prefixes
are unique across levels. Suffixes with duplicate prefixes are split off as matches as early as
possible, starting in the task that reads them, so frequent passages do not cause shard skew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.corpus import prepare_documents, releasing_shuffles
from groundstop.llm.suffix_arrays import SamplingConfig, merge_scan, sort_suffixes
from groundstop.sources import storage

# Target text size per shard, which keeps its arrays at about 25 MB of task memory.
SHARD_TEXT_BYTES = 16 << 20

_PAGES_SCHEMA = "shard int, source int, entries binary"
_MATCHES_SCHEMA = (
    "prefix_hash long, doc_id long, anchor int, min_lead short, max_lead short"
)
_PAGE_ENTRIES = 64
_RUN_ENTRIES = 1 << 19
# Values of a page's `source` column. During a batch scan, existing levels are numbered from 1.
_TIED, _SORTED = -1, 0


class SuffixIndex:
    """A suffix index stored in `folder`. An existing index uses its saved `shards` and `sampling`.

    A batch is committed once the manifest references its output, so an interrupted run is safe to
    retry. Merged levels remain in the folder but are no longer referenced or read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        sampling: SamplingConfig = SamplingConfig(),
    ) -> None:
        self._spark, self._folder = spark, folder
        self._state = {
            "shards": shards,
            "sampling": asdict(sampling),
            "batches": {},
            "levels": [],
        }
        while manifest := storage.read_json(
            spark, self._manifest(len(self._state["batches"]) + 1)
        ):
            self._state = manifest
        self.sampling = SamplingConfig(**self._state["sampling"])
        self._tasks = _PageTasks(self.sampling, self._state["shards"])

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, batch_name: str, docs: DataFrame) -> None:
        """Index a batch of documents with new IDs. Does nothing if `batch_name` is already indexed."""
        if batch_name in self._state["batches"]:
            return
        levels = list(self._state["levels"])
        # Sort so that a retried task splits off the same suffixes as matches.
        sorted_docs = prepare_documents(docs).sortWithinPartitions("doc_id")
        runs = sorted_docs.mapInArrow(self._tasks.sorted_runs, _PAGES_SCHEMA)
        level_dfs = [
            self._read([part_id], _SORTED).withColumn("source", F.lit(level_id))
            for level_id, (_, part_id) in enumerate(levels, 1)
        ]
        level_size = 1
        while levels and levels[-1][0] == level_size:
            level_size += levels.pop()[0]
        new_part_id = self._scan(
            reduce(DataFrame.unionByName, level_dfs, runs), len(levels)
        )
        levels.append((level_size, new_part_id))

        batches = {**self._state["batches"], batch_name: new_part_id}
        state = {**self._state, "batches": batches, "levels": levels}
        storage.write_json(self._spark, self._manifest(len(batches)), state)
        self._state = state

    def matches(self, batch_name: str | None = None) -> DataFrame:
        """Return suffixes that share a prefix with another suffix. May contain duplicates.

        If `batch_name` is given, only include prefixes that occur in that batch.
        """
        batches = self._state["batches"]

        def read_matches(part_ids: Iterable[str]) -> DataFrame:
            return self._read(part_ids, _TIED).mapInArrow(
                self._tasks.unpack, _MATCHES_SCHEMA
            )

        if batch_name is None:
            return read_matches(batches.values())
        batch_prefixes = read_matches([batches[batch_name]]).select("prefix_hash")
        return read_matches(batches.values()).join(
            batch_prefixes, "prefix_hash", "left_semi"
        )

    def _manifest(self, n_batches: int) -> str:
        return f"{self._folder}/manifest-{n_batches}.json"

    def _scan(self, pages: DataFrame, n_retained_levels: int) -> str:
        part_id, tasks = uuid.uuid4().hex, self._tasks
        scanned = pages.groupBy("shard").applyInArrow(
            lambda table: tasks.scan(table, n_retained_levels), _PAGES_SCHEMA
        )
        with releasing_shuffles(self._spark):
            writer = scanned.write.partitionBy("source")
            writer.parquet(f"{self._folder}/{part_id}", compression="zstd")
        for source in (_TIED, _SORTED):
            storage.make_folder(
                self._spark, f"{self._folder}/{part_id}/source={source}"
            )
        return part_id

    def _read(self, part_ids: Iterable[str], source: int) -> DataFrame:
        paths = [f"{self._folder}/{part_id}/source={source}" for part_id in part_ids]
        pages = self._spark.read.schema("shard int, entries binary").parquet(*paths)
        return pages.withColumn("source", F.lit(source))


@dataclass(frozen=True)
class _PageTasks:
    """Executor-side operations on pages of suffix entries."""

    sampling: SamplingConfig
    shards: int

    def sorted_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort a partition's suffixes in runs of bounded size and assign them to shards."""
        for run in self._runs(batches):
            entries, ties = sort_suffixes(run)
            shard_ids = self._shard_of(entries)
            order = np.argsort(shard_ids, kind="stable")
            yield _build_pages(entries.take(order), shard_ids[order], _SORTED)
            # Ties pass through the scan unchanged, so distribute them evenly regardless of prefix.
            page_ids = np.arange(len(ties)) // _PAGE_ENTRIES
            yield _build_pages(
                ties, (ties["doc_id"][:1] % self.shards + page_ids) % self.shards, _TIED
            )

    def scan(self, pages: pa.Table, n_retained_levels: int) -> pa.Table:
        """Merge one shard's runs into a suffix array and scan it against each level.

        Levels after the first `n_retained_levels` are merged into the new array.
        """
        by_source = {
            source: self._entries(
                pages.filter(pc.equal(pages["source"], source))["entries"]
            )
            for source in {_TIED, _SORTED, *pc.unique(pages["source"]).to_pylist()}
        }
        new_level, batch_ties = sort_suffixes(by_source.pop(_SORTED))
        ties = [batch_ties, by_source.pop(_TIED)]
        levels = {
            level_id: sort_suffixes(level)[0] for level_id, level in by_source.items()
        }
        for level in levels.values():
            new_level, level_ties = merge_scan(new_level, level)
            ties += level_ties
        if levels_to_merge := [
            level for level_id, level in levels.items() if level_id > n_retained_levels
        ]:
            new_level = sort_suffixes(np.concatenate((*levels_to_merge, new_level)))[0]
        shard_id = pages["shard"][0].as_py()
        outputs = [(new_level, _SORTED), *((entries, _TIED) for entries in ties)]
        return pa.Table.from_batches(
            _build_pages(entries, np.full(len(entries), shard_id), source)
            for entries, source in outputs
        )

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = self._entries(batch["entries"])
            location_columns = {
                name: entries[name].copy() for name in entries.dtype.names[1:]
            }
            hashes = self.sampling.prefix_hashes(entries).view(np.int64)
            yield pa.record_batch({"prefix_hash": hashes, **location_columns})

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = bytearray()
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for entries in self.sampling.suffixes(
                doc_ids, *arrays.flatten_bytes(batch["text"])
            ):
                buffer += entries.tobytes()
                if len(buffer) >= _RUN_ENTRIES * entries.itemsize:
                    yield np.frombuffer(buffer, self.sampling.entry)
                    buffer = bytearray()
        yield np.frombuffer(buffer, self.sampling.entry)

    def _shard_of(self, entries: np.ndarray) -> np.ndarray:
        return self.sampling.prefix_hashes(entries) % self.shards

    def _entries(self, pages: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return arrays.flatten_bytes(pages)[0].view(self.sampling.entry)


def _build_pages(
    entries: np.ndarray, shard_ids: np.ndarray, source: int
) -> pa.RecordBatch:
    is_page_start = arrays.run_starts(shard_ids)
    is_page_start[::_PAGE_ENTRIES] = True
    starts = np.flatnonzero(is_page_start)
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "source": np.full(len(starts), source, np.int32),
            "entries": arrays.binary_array(entries, np.append(starts, len(entries))),
        }
    )
