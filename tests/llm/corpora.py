"""Small synthetic corpora and helpers for the tests."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.session import create_small_dataframe

CLASHING_COLUMNS = (
    "id",
    "count",
    "score",
    "kept",
    "label",
    "start",
    "hits",
    "spans",
    "row",
    "tree",
)


def random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(rng: Random, text: str, n_changes: int, vocabulary: int = 10**6) -> str:
    words = text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocabulary)}"
    return " ".join(words)


_PASSAGE = random_text(Random(0), 60)
EDGE_CASE_ROWS = [
    (-(2**63), _PASSAGE),
    (-1, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c"),
    (1003, "Ünïcödé  ÀB 日本語 🙂 \x00 nul   İ é"),
    (1004, random_text(Random(1), 130_000)),
    (1005, "z" * 30_000),
    (1006, "twice the same row"),
    (1006, "twice the same row"),
    (1007, "one id"),
    (1007, "one id, two texts"),
    (None, "no id"),
    (2**63 - 1, _PASSAGE),
]


def make_corpus_df(spark, rows) -> DataFrame:
    """Build a three-partition corpus with extra columns whose names collide with output columns."""
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(3)
    return docs_df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit(None).cast("string"))
    )


def texts_by_id(rows) -> dict[int, str]:
    """Map non-null IDs to texts in ID order, keeping the text that sorts last for duplicate IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_stored_rows(
    data_dir: str, table: str = "documents", *columns: str
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*arrow_table.to_pydict().values()))


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def shingles(text: str) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def components_by_brute_force(sets: dict) -> dict:
    """Map each key to the smallest key in its connected component (Jaccard similarity >= 3/4)."""
    components = {}
    for root in sorted(sets):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            current = sets[stack.pop()]
            for key, candidate in sets.items():
                overlap = 0 if key in components else len(current & candidate)
                if overlap and 4 * overlap >= 3 * (
                    len(current) + len(candidate) - overlap
                ):
                    components[key] = root
                    stack.append(key)
    return components


def held_out_accuracy_by_label(
    report_df: DataFrame, labels: list[tuple]
) -> tuple[float, float]:
    """Return the accuracy on held-out documents for labels 0 and 1, respectively."""
    predictions = dict(
        report_df.filter("held_out").select("doc_id", "predicted").collect()
    )
    pairs = [
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in predictions
    ]
    correct_by_label = [
        [pred == label for label, pred in pairs if label == target] for target in (0, 1)
    ]
    return tuple(sum(outcomes) / len(outcomes) for outcomes in correct_by_label)
