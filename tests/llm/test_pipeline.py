"""The pipeline on a few documents made up for the test."""

import os
import random

import corpus_pipeline
from teleflow.session import checkpoint_root


def test_pipeline_leaves_only_its_result(spark, workdir):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    rows = [(i, " ".join(draw.choices(words, k=120)), "en", "s") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    packed = corpus_pipeline.run(spark, workdir)
    (left,) = set(os.listdir(folder)) - before
    assert left.startswith("teleflow-packing-")
    assert {row["doc_id"] for row in packed.collect()} == set(range(30))
