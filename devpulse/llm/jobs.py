"""Jobs over the text tables of a data folder; each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (
    decontaminate,
    embeddings,
    filter_audit,
    jaccard,
    language_model,
    packing,
    pieces,
    quality,
    secrets,
    token_counts,
    token_files,
    url_rules,
)
from devpulse.llm.tokens import tokenizer_path
from devpulse.session import run_id, shared_dir
from devpulse.sources.raw import scan_table

#: Hosts and paths that a crawl allows or blocks.
CRAWL_RULES = [
    url_rules.HostRule("com", "/", "allow"),
    url_rules.HostRule("example.com", "/en/", "block"),
    url_rules.HostRule("www.example.com", "/en/", "allow"),
    url_rules.HostRule("net", "/es/", "block"),
    url_rules.HostRule("net", "/fr/", "block"),
]


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of power-of-two length for training, each a piece of one document, with a checksum of its ids."""
    docs = scan_table(spark, data_dir, "documents")
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document and whether it exceeds a context of 2048 tokens."""
    tables = token_counts.prefix_counts(scan_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    n = token_counts.total_tokens(F.col("prefix_tokens"))
    return tables.select("doc_id", "n_bytes", n.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item, with the share of words and the items hit."""
    found = decontaminate.benchmark_hits(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words(F.col("runs")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files to the shared folder and return what reading them back gives."""
    path = f"{shared_dir(spark)}/token-files-{run_id()}"
    token_files.write_token_files(scan_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or over others."""
    return jaccard.similar_groups(scan_table(spark, data_dir, "documents"), width=3, percent=90)


def _fold(folds: int) -> Column:
    """Which of so many parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model that leaves out a fifth of the documents."""
    scores = language_model.score_texts(scan_table(spark, data_dir, "documents"), _fold(5) != 1)
    return scores.select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by a classifier that leaves out a quarter of the documents."""
    docs, labels = (scan_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs.filter(_fold(4) != 2), labels.filter(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, by the host rules of the crawl and what they imply for other hosts."""
    return url_rules.judge_urls(scan_table(spark, data_dir, "pages"), CRAWL_RULES)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, each by a checksum and not in clear."""
    return secrets.find_secrets(scan_table(spark, data_dir, "documents")).select(
        "doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.93 or more, one of each group kept."""
    found = embeddings.similar_vectors(scan_table(spark, data_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def encode_with_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document in a sentencepiece vocabulary, with checksums of its ids and of what they decode to."""
    found = pieces.encode_pieces(scan_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and in every order."""
    return filter_audit.audit_filters(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels"))
