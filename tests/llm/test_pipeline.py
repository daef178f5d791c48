from __future__ import annotations

import corpus_pipeline
from streamkit.session import written


def test_each_stage_keeps_columns_and_drops_what_it_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        assert name == "tokens" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > 0.7 * counts[0]
    assert docs.where("NOT round_trip").count() == 0
