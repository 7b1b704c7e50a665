"""From raw documents to training records, stage by stage.

Low-quality documents go, one of each group of near copies stays, documents that hold
benchmark passages go, sources are mixed to their target weights in training order, and
the result is written as token records. Each stage's output is a table of its own, so that
a run that stopped can go on from the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.curriculum import mix_sources
from shoptrail.llm.decontamination import remove_leaks
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.quality_rules import apply_quality_rules
from shoptrail.llm.queries import END_ID
from shoptrail.llm.storage import new_folder, stored
from shoptrail.llm.token_records import read_token_records, write_token_records


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    return apply_quality_rules(rows).where("kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks for."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token records in the order of ``docs``, a Parquet table; returns a summary of each."""
    folder = new_folder(spark, "training-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_records(docs, folder, tokenizer, END_ID, by_word=True, order=["_metadata.file_name", "_metadata.row_index"])
    return read_token_records(spark, folder)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder; returns what the last one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
