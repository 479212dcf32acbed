import pytest

from tallyhouse.llm import corpus
from tests.compare import collect_rows
from tests.llm.corpora import table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_despite_bitmap_collisions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(corpus, "BITMAP_WORDS", 2)
    ids = [None, -(2**63), -129, -1, 0, 1, 63, 64, 129, 129, 2**63 - 1]
    left_df = table(
        spark, "doc_id bigint, text string", [(doc_id, str(doc_id)) for doc_id in ids]
    )
    right_df = table(
        spark, "doc_id bigint, fact bigint", [(-1, 1), (1, 2), (-(2**63), 3), (7, 4)]
    )
    expected = collect_rows(left_df.join(right_df, "doc_id", how))
    assert collect_rows(corpus.join_sparse(left_df, right_df, how)) == expected


def test_deduplicate_keeps_max_row_per_id_and_drops_null_ids(spark):
    rows = [(1, "a"), (1, None), (1, "b"), (1, "b"), (2, None), (None, "c")]
    deduped_df = corpus.deduplicate_by_id(
        table(spark, "doc_id bigint, text string", rows)
    )
    assert collect_rows(deduped_df) == [(1, "b"), (2, None)]


def test_deduplicate_preaggregates_hot_key_and_keeps_colliding_ids(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(corpus, "BITMAP_WORDS", 1)
    rows = [*((5, f"{i:03}") for i in range(300)), (6, "apart"), (69, "same bit")]
    deduped_df = corpus.deduplicate_by_id(
        table(spark, "doc_id bigint, text string", rows)
    )
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "partial_max" in plan and "SortMergeJoin" not in plan
    assert collect_rows(deduped_df) == [(5, "299"), (6, "apart"), (69, "same bit")]


def test_literal_table_does_not_use_python_workers(spark, capsys):
    rows = [('it\'s "é"\\', 1), (None, 2)]
    literal_df = corpus.create_literal_table(spark, rows, "name string, number int")
    literal_df.explain()
    assert "RDD" not in capsys.readouterr().out
    assert literal_df.collect() == rows
