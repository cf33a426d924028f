"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

Each text is cut into chunks where its content says so. The chunks cross the network once, to find
out whether any two different ones have the same hash. A chunk's identifier is then its hash, or
its own bytes if that hash proved ambiguous, so equal recipes (lists of identifiers) mean equal
texts. Grouping, choosing the survivors and joining back move recipes only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.llm.corpus import prepare_documents, materialize
from groundstop.session import broadcast_if_small

WHITESPACE = " \t\n\x0b\x0c\r"

_WINDOW_BYTES = 8


def remove_whitespace(text: Column) -> Column:
    """A text without its ASCII whitespace."""
    for blank in WHITESPACE:
        text = F.replace(text, F.lit(blank))
    return text


def content_defined_chunks(text: Column, min_bytes: int, max_bytes: int) -> Column:
    """A text's UTF-8 bytes, one Latin-1 character each, as an array of chunks.

    After `min_bytes`, a chunk ends with the first eight bytes whose rolling hash is zero, or else
    after `max_bytes`. The hash has one pseudo-random bit per byte and place, which makes "is zero"
    a sequence of eight character classes.
    """
    zero_hash = "".join(
        f"[{_bytes_with_zero_bit(place)}]" for place in range(_WINDOW_BYTES)
    )
    lengths = f"{min_bytes},{max_bytes - _WINDOW_BYTES}"
    pattern = f"(?s).{{{lengths}}}?{zero_hash}|.{{1,{max_bytes}}}"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
    )


def _bytes_with_zero_bit(place: int) -> str:
    shuffled = sorted(
        range(256), key=lambda byte: hashlib.sha256(bytes([place, byte])).digest()
    )
    return "".join(f"\\x{byte:02x}" for byte in sorted(shuffled[:128]))


def find_exact_duplicates(
    docs: DataFrame,
    min_chunk_bytes: int = 1024,
    max_chunk_bytes: int = 8192,
    hash_bits: int = 64,
) -> DataFrame:
    """Group the documents whose texts are identical apart from ASCII whitespace.

    Of a group, the text with the most code points stays, and of those the smallest id. Gives per
    document `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalized text. Null,
    empty and blank texts form one group. The parameters affect the cost only, never the result.
    Rows without an id are left out, and rows that share one are one document.
    """
    texts = prepare_documents(docs).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        remove_whitespace(F.col("text")).alias("text"),
    )
    pieces = content_defined_chunks(F.col("text"), min_chunk_bytes, max_chunk_bytes)
    chunks = (
        texts.withColumn("text_sha256", F.sha2("text", 256))
        .select("doc_id", "n_chars", "text_sha256", F.posexplode_outer(pieces))
        .withColumnRenamed("col", "chunk")
        .withColumn("hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits))
    )
    recipes = materialize(_build_chunk_sequences(chunks))

    survivor = F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id"))
    groups = recipes.groupBy("recipe").agg(
        survivor.alias("keep_id"), F.count("*").alias("size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return recipes.join(
        materialize(groups.filter("size > 1")), "recipe", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _build_chunk_sequences(chunks: DataFrame) -> DataFrame:
    """Each document's ordered list of verified chunk identifiers."""
    variants = chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    ambiguous = broadcast_if_small(materialize(variants.filter("count > 1")))
    literal = F.when(F.col("count").isNotNull(), F.col("chunk"))
    identifier = F.struct("pos", "hash", literal.alias("literal"))
    return (
        chunks.join(ambiguous, "hash", "left")
        .select("doc_id", "n_chars", "text_sha256", identifier.alias("identifier"))
        .groupBy("doc_id", "n_chars", "text_sha256")
        .agg(F.sort_array(F.collect_list("identifier")).alias("recipe"))
    )
