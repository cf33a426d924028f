from groundstop.llm.corpus import deduplicate_by_id
from groundstop.session import create_small_dataframe, stage
from tests.support import assert_rows


def test_deduplicate_by_id_groups_only_duplicate_ids(spark):
    rows = [
        (0, "a", 1),
        (1, "b", 1),
        (2, None, 2),
        (3, "no id", None),
        (4, "c", 3),
        (4, "c", 3),
        (5, None, 4),
        (6, "d", 4),
    ]
    docs_df = stage(
        create_small_dataframe(spark, rows, "count long, text string, doc_id long")
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df, [(1, "b", 1), (2, None, 2), (4, "c", 3), (6, "d", 4)])
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan and "SortMergeJoin" not in plan
