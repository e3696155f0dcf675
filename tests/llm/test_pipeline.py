"""The corpus pipeline as a chain of stored stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repopulse.sources.tables import read_table


def test_a_stopped_run_goes_on_after_its_last_complete_stage(spark, scratch, monkeypatch):
    spark.range(10).write.parquet(f"{scratch}/resumed/documents.parquet")
    ran = []

    def keep_above(least, fails=False):
        def stage(spark, docs, sf_dir):
            ran.append(least)
            broken = F.raise_error(F.lit("made to fail")).cast("long")
            return docs.filter(F.col("id") >= least).select((broken if fails else F.col("id")).alias("id"))

        return stage

    run = lambda: corpus_pipeline.run(spark, f"{scratch}/resumed", f"{scratch}/resumed/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", keep_above(3)), ("b", keep_above(5, fails=True))])
    with pytest.raises(Exception, match="made to fail"):
        run()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("a", keep_above(3)), ("b", keep_above(5))])
    assert sorted(r.id for r in run().collect()) == [5, 6, 7, 8, 9]
    assert ran == [3, 5, 5]
    assert run().count() == 5 and ran == [3, 5, 5]


def test_stages_before_the_last_return_the_columns_of_documents(spark, odd, scratch, monkeypatch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
    corpus_pipeline.run(spark, odd, f"{scratch}/stages")
    stored = [read_table(spark, f"{scratch}/stages/{n}") for n in range(1, 5)]
    assert all(t.columns == docs.columns for t in stored)
    sizes = [docs.count(), *(t.count() for t in stored[:3])]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
