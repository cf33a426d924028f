"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated in `doc_id` order, and the resulting token stream is cut into sequences.
The cost of a cut is the padding of the sequence it ends, plus a penalty unless it falls on a
document boundary. The stream is split into shards that are packed in parallel. Shard boundaries
depend only on the documents, so the same corpus produces the same sequences on any cluster.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.corpus import prepare_documents, materialize
from groundstop.llm.encoding import Encoder, broadcast_tokenizer
from groundstop.session import collect_bounded

MAX_SHARDS = 100_000

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token ID and cut penalties, measured in padding tokens.

    A sentence longer than `longest_sentence` tokens may be cut at multiples of that length. Cuts
    are optimal within runs of about `run_tokens` tokens, which bounds memory use per task.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    between_sentences_penalty: int = 16
    within_sentence_penalty: int = 64
    longest_sentence: int = 64
    run_tokens: int = 1 << 21
    shard_bytes: int = 1 << 22


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document chunk.

    Every token belongs to exactly one chunk. A chunk holds `length` of its document's `doc_tokens`
    tokens, beginning at `start`, and is placed at `offset` in its sequence. Token `ids` are stored
    as little-endian uint32. `sequence_id` increases in stream order but is not consecutive.

    Null or empty text produces only the end-of-document token. Rows with a null ID are dropped, and
    rows that share an ID are treated as one document.
    """
    spark = docs.sparkSession
    documents = prepare_documents(docs)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    sentence_end_mask = Encoder(tokenizer_broadcast.value).sentence_enders()
    sentence_end_mask = np.pad(
        sentence_end_mask, (0, max(0, packing.end_id + 1 - len(sentence_end_mask)))
    )
    token_dtype = np.min_scalar_type(len(sentence_end_mask) - 1)
    shard_start_ids = np.array(
        _compute_shard_boundaries(documents, packing.shard_bytes), np.int64
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.slice_text_batches(batches, 4 * arrays.SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            encoded = encoder.encode(batch["text"])
            bounds = encoded.id_bounds[encoded.first_segments]
            token_ids = np.insert(
                encoded.ids.astype(token_dtype), bounds[1:], packing.end_id
            )
            yield pa.record_batch(
                {
                    "shard": np.searchsorted(
                        shard_start_ids, batch["doc_id"].to_numpy(), "right"
                    )
                    - 1,
                    "doc_id": batch["doc_id"],
                    "ids": arrays.binary_array(
                        token_ids, bounds + np.arange(len(bounds))
                    ),
                }
            )

    return (
        documents.mapInArrow(tokenize, "shard long, doc_id long, ids binary")
        .repartition("shard")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(
                _pack_batches,
                enders=sentence_end_mask,
                narrow=token_dtype,
                packing=packing,
            ),
            _PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    chunks: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each sequence's `ids`, `n_tokens` and `n_padding` (0 for power-of-two lengths)."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.sum("length")
    padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(
        packing.sequence_tokens - n_tokens
    )
    return chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids)
        ).alias("ids"),
        n_tokens.alias("n_tokens"),
        padding.alias("n_padding"),
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the cuts, from 0 to the last position, that minimize padding plus penalties.

    cost[j] = penalty[j] + min(cost[i] + capacity - (position[j] - position[i])) over all `i` within
    `capacity` tokens before `j`. Only cost[i] + position[i] depends on `i`, so a monotonic queue on
    that sum keeps the best `i` at the front. `positions` must be ascending, with no gap larger than
    `capacity`.
    """
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - capacity:
            queue.popleft()
        predecessor = queue[0]
        total_cost = predecessor[0] + capacity + penalty
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, predecessor))
    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def _compute_shard_boundaries(documents: DataFrame, shard_bytes: int) -> list[int]:
    """Return the starting `doc_id`s of up to `MAX_SHARDS` contiguous shards of similar byte size."""
    sizes = documents.select("doc_id", (F.octet_length("text") + 1).alias("size"))
    sizes = materialize(
        sizes.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id())
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(shard_bytes, total_bytes // MAX_SHARDS + 1)

    partition_end_offset = (
        F.sum(F.sum("size")).over(Window.orderBy("part")).alias("through_part")
    )
    remaining_bytes = F.sum("size").over(
        Window.partitionBy("part").orderBy(F.desc("doc_id"))
    )
    shard_starts = (
        sizes.join(sizes.groupBy("part").agg(partition_end_offset), "part")
        .withColumn(
            "shard", F.floor((F.col("through_part") - remaining_bytes) / shard_bytes)
        )
        .groupBy("shard")
        .agg(F.min("doc_id").alias("first_id"))
    )
    return sorted(
        row.first_id for row in collect_bounded(shard_starts, MAX_SHARDS, "shards")
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    enders: np.ndarray,
    narrow: np.dtype,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, documents in groupby(rows, itemgetter(0)):
        next_sequence_id = shard << 32
        for doc_ids, token_buffers in _runs(
            documents, packing.run_tokens * narrow.itemsize
        ):
            token_ids = np.frombuffer(b"".join(token_buffers), narrow)
            bounds = (
                arrays.counts_to_bounds([len(buf) for buf in token_buffers])
                // narrow.itemsize
            )
            positions, penalties = _find_candidate_cuts(
                enders[token_ids], bounds, packing
            )
            cuts = np.array(choose_cuts(positions, penalties, packing.sequence_tokens))

            chunk_bounds = np.union1d(cuts, bounds)
            doc_indices = np.searchsorted(bounds, chunk_bounds[:-1], "right") - 1
            sequence_indices = np.searchsorted(cuts, chunk_bounds[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": np.array(doc_ids, np.int64)[doc_indices],
                    "start": chunk_bounds[:-1] - bounds[doc_indices],
                    "length": np.diff(chunk_bounds),
                    "doc_tokens": np.diff(bounds)[doc_indices],
                    "sequence_id": next_sequence_id + sequence_indices,
                    "offset": chunk_bounds[:-1] - cuts[sequence_indices],
                    "ids": arrays.binary_array(token_ids.astype("<u4"), chunk_bounds),
                }
            )
            next_sequence_id += len(cuts) - 1


def _runs(
    documents: Iterator[tuple], max_bytes: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    doc_ids, token_buffers, n_bytes = [], [], 0
    for _, doc_id, buf in documents:
        if n_bytes >= max_bytes:
            yield doc_ids, token_buffers
            doc_ids, token_buffers, n_bytes = [], [], 0
        doc_ids.append(doc_id)
        token_buffers.append(buf)
        n_bytes += len(buf)
    yield doc_ids, token_buffers


def _find_candidate_cuts(
    is_sentence_end: np.ndarray, bounds: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = packing.between_sentences_penalty
    penalties[bounds] = 0
    boundary_cuts = np.flatnonzero(penalties >= 0)
    stride = min(packing.longest_sentence, packing.sequence_tokens)
    counts = (np.diff(boundary_cuts) - 1) // stride
    fallback_cuts = np.repeat(
        boundary_cuts[:-1], counts
    ) + stride * arrays.concat_ranges(1, counts)
    penalties[fallback_cuts] = packing.within_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions.tolist(), penalties[positions].tolist()
