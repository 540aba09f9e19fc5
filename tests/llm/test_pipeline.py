"""The whole preparation of a corpus over a small table folder."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from sigsift.llm.frames import read_table


def test_stages_keep_columns_and_lose_only_rejected_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert 0 < left.count() <= docs.count()
        docs = left
    assert run(spark, folder).count() == docs.count()


def test_odd_tables(spark, odd):
    assert run(spark, odd).where("doc_id IS NULL OR ids IS NULL").count() == 0
