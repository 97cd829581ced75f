"""Turns a table of raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept. Between stages the
documents are stored, so that a stage reads its input once and survives the loss
of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.decontamination import find_benchmark_passages
from clickscope.llm.near_duplicates import find_near_duplicates
from clickscope.llm.packing import pack, tokenize
from clickscope.llm.quality import build_ledger, passes
from clickscope.llm.repeated_passages import remove_repeats
from clickscope.llm.tokenization import default_vocabulary
from clickscope.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy.

    Whether a document passes depends on the row's number as far as Spark can see. Otherwise
    it would move the filter in front of the measurements, with a copy of them for every rule.
    """
    ledger = build_ledger(docs.select(F.struct("*").alias("document"), "text"))
    failures = F.when(F.monotonically_increasing_id() >= 0, F.col("failures"))
    return ledger.withColumn("failures", failures).where(passes()).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = find_near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document may end up empty, and stays."""
    rest = remove_repeats(docs).select("doc_id", "text").withColumn("n_chars", F.length("text").cast("long"))
    return docs.drop("text", "n_chars").join(rest, "doc_id").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokens of all documents on end and cut them into sequences."""
    return pack(materialize(tokenize(docs, default_vocabulary()), "packing-tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
