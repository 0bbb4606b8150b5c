"""From raw documents to a training mix: four filters, each written before the next one reads it.

1. ``toxicity`` drops documents that score as toxic.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``decontamination`` drops documents that hold a benchmark item.
4. ``source_mix`` takes documents until each source has its target share; ``copies`` says how often
   each one is taken.

Every stage takes ``(spark, docs, tables_folder)``.  All but the last return the columns of ``docs``; the
last replaces a column named ``copies``.  Documents with a null or empty text pass the first three stages
and are left out of the mix, which counts words.  Repeated rows count as near copies of each other, and
an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm import decontaminate, mixing, near_duplicates, toxicity
from hostsift.llm.text import ensure_checkpoint_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def take_source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    kept = [name for name in docs.columns if name != "copies"]
    rows = docs.select("doc_id", "text", "source", F.struct(*kept).alias("row"))
    return mixing.mix_sources(rows).filter("copies > 0").select("row.*", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", take_source_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; intermediate results go to the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
