"""From raw documents to training sequences.

Each stage takes the documents that the one before kept, in the columns of the
``documents`` table, and the last returns packed sequences. Between two stages the
documents lie as Parquet in the shared folder, so a lost executor repeats only
work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import decontaminate, jaccard, packing, quality, secrets
from devpulse.llm.tokens import tokenizer_path
from devpulse.session import run_id, shared_dir
from devpulse.sources.raw import scan_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labels, rejects."""
    model = quality.fit_quality(docs, scan_table(spark, data_dir, "labels"))
    return docs.filter(quality.quality_score(model, F.col("text")) >= quality.GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the least id of each group that shares four fifths of its five-word shingles.

    Of rows that repeat both id and text one stays. Rows without an id all stay.
    """
    groups = jaccard.similar_groups(docs.filter("doc_id is not null"), width=5, percent=80)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).unionByName(docs.filter("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item; those without an id go by a hash of their text."""
    key = F.coalesce("doc_id", F.xxhash64("text"))
    hits = decontaminate.benchmark_hits(docs.select(key.alias("doc_id"), "text"), scan_table(spark, data_dir, "benchmark"))
    return docs.join(hits.filter(F.size("items") > 0).select(F.col("doc_id").alias("_leak")), key == F.col("_leak"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redact(docs, secrets.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into sequences of power-of-two length of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = scan_table(spark, data_dir, "documents")
    root = f"{shared_dir(spark)}/pipeline-{run_id()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
