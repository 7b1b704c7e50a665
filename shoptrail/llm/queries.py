"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet`` and its
sister tables, and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import checked_broadcast
from .decontamination import find_leaks
from .importance_resampling import resample
from .main_text import extract_main_text
from .near_duplicates import find_near_duplicates
from .personal_data import KINDS, as_text, find_personal_data
from .phrase_fingerprints import compare_with_edited
from .quality_rules import apply_quality_rules
from .secret_scan import find_secrets
from .source_audit import audit_sources
from .storage import new_folder
from .target_sampling import sample_like_target
from .token_records import read_token_records, write_token_records

#: Ends each document in the token records.
END_ID = 2
#: Labelled documents whose ids (8 bytes each) are sent to every task.
MAX_BROADCAST_LABELS = 2_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and sum up each one as read back from the files."""
    out = new_folder(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_records(_table(spark, folder, "documents"), out, tokenizer, END_ID, by_word=True)
    return read_token_records(spark, out)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text"), measures=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, for near copies by five-word shingles."""
    return find_near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage's place and similarity."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_hash")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers by kind, a digest of the strict matches, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw as many documents as the labels find good, by their likeness to good ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    # a shuffle join would move all texts; it is left for more labels than every task can hold
    good = docs.join(checked_broadcast(labels.where("quality = 1").select("doc_id"), MAX_BROADCAST_LABELS), "doc_id", "left_semi")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(docs, good, share if share is not None else 1.0)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(_table(spark, folder, "documents"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and show how it changes when half of the text is replaced."""
    return compare_with_edited(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those whose word runs are likeliest in the benchmark."""
    return sample_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return audit_sources(_table(spark, folder, "documents"))
