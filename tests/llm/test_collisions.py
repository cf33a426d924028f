from collections import Counter
from random import Random

import numpy as np

from groundstop.llm.collisions import find_key_collisions
from groundstop.llm.paragraph_dedup import find_excerpt_clusters
from groundstop.session import create_small_dataframe
from tests.llm.corpora import make_corpus_df, random_text
from tests.support import assert_rows, sorted_rows


def test_finds_composite_key_collisions_within_and_across_partitions(spark):
    rng = Random(21)
    records = [(rng.randrange(-300, 300), rng.randrange(2), i) for i in range(900)]
    records += [(-(2**63), 0, i) for i in range(900, 1500)]
    df = create_small_dataframe(
        spark, [record[::-1] for record in records], "id long, rest long, key long"
    )

    def extract_records(batches):
        return (np.column_stack(batch.columns[::-1]) for batch in batches)

    collisions = find_key_collisions(
        df.repartition(3), extract_records, ["key", "rest"], ["id"]
    ).toArrow()
    key_counts = Counter(record[:2] for record in records)
    assert_rows(
        collisions.drop("leader_id"),
        [record for record in records if key_counts[record[:2]] > 1],
    )

    min_id_by_key = {(key, rest): i for key, rest, i in reversed(records)}
    leader_by_id = dict(sorted_rows(collisions, "id", "leader_id"))
    assert all(
        leader_by_id[leader_by_id[i]] == min_id_by_key[records[i][:2]]
        for i in leader_by_id
    )
    # The hot key is resolved locally in each of the three tasks, not shuffled to a single task.
    assert len({leader_by_id[i] for i in range(900, 1500)}) == 3


def test_excerpt_clusters_use_global_first_doc_id_across_partitions(spark):
    passage = random_text(Random(22), 50)
    docs_df = make_corpus_df(spark, [(i, passage) for i in range(30)]).repartition(4)
    clusters_df = find_excerpt_clusters(docs_df).select(
        "doc_id", "first_doc_id", "kept"
    )
    assert_rows(clusters_df, [(i, 0, i == 0) for i in range(30)])
