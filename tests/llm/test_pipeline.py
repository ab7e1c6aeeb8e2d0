"""The queries and the pipeline on the small tables with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_everything(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.schema.simpleString()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, root).cache()
        assert docs.schema.simpleString() == columns and 0.8 * before < docs.count() <= 2 * before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.where("start = 0").count() == docs.count()
