"""From raw documents to packed training sequences in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
leaves, with the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teleflow.llm.common import documents
from teleflow.llm.mixing import mix_documents
from teleflow.llm.packing import pack_documents
from teleflow.llm.quality import keep_good_documents
from teleflow.llm.repeated_passages import cut_repeats
from teleflow.llm.similar_documents import drop_similar
from teleflow.sources.scratch import write_result

STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeats),
    ("source mix", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage reads what the last one wrote.

    Once the result of a stage is written, its input and what it stored for itself are removed.
    """
    return _result(STAGES, spark, tables_dir)


def _result(stages: list, spark: SparkSession, tables_dir: str) -> DataFrame:
    if not stages:
        return documents(spark, tables_dir)
    *earlier, (name, stage) = stages
    # The earlier stages run within this one's step, so their result goes with its other tables.
    return write_result(lambda: stage(spark, _result(earlier, spark, tables_dir), tables_dir), name.replace(" ", "-"))
