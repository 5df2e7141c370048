"""Queries that apply the corpus operators to a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark`` items, web ``pages`` and
``conversations``, each stored as ``NAME.parquet``. Vocabularies are loaded from the directory set
in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, url_filter
from starmart.llm.chat import rotate_perspectives
from starmart.llm.corpus import assign_fold, null_to_empty
from starmart.llm.decontamination import find_contamination
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.jaccard_join import cluster_near_duplicates
from starmart.llm.language import LanguageModel, identify_languages
from starmart.llm.quality import MIN_SCORE, QualityModel, score_quality
from starmart.llm.sharding import assign_shards
from starmart.llm.token_counts import TokenCounter, count_tokens
from starmart.llm.url_filter import UrlFilterPolicy, UrlRule
from starmart.operators.sizing import repartition_if_small
from starmart.sources.scratch import materialise

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKEN_LIMIT = 1024


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's contaminated word count and matching benchmark items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(F.array_sort(_as_string_array("item_ids")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify URLs as allowed or blocked. Pages are unlabelled, so labels come from their text."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.is_likely_spam("html"), UrlFilterPolicy(URL_RULES)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its duplicate group's representative, ignoring whitespace differences."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out one third of them from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = assign_fold(3).eqNullSafe(1)
    return identify_languages(
        docs, LanguageModel.train(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("mixture").alias("n_languages"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by three metadata columns."""
    text_bytes = null_to_empty("text").cast("binary")
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    tiebreakers = ("text_crc32", "doc_id")
    sharded = assign_shards(
        materialise(doc_metadata), SHARD_DIMENSIONS, SHARDS, tiebreakers
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    texts = repartition_if_small(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return byte_bpe.encode(texts, bpe_vocabulary(spark), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_list(_as_string_array("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counter = TokenCounter.load(spark, _resolve_tokenizer_path("byte_bpe_50k.json"))
    counts = count_tokens(
        repartition_if_small(_read_documents(spark, data_dir).select("doc_id", "text")),
        counter,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per speaker for each conversation."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on ``docs``, holding out one fifth of the labels for testing."""
    return QualityModel.train(
        docs, read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    )


def bpe_vocabulary(spark: SparkSession) -> byte_bpe.ByteBpe:
    """Load the byte-level BPE vocabulary with 50,000 merges."""
    return byte_bpe.ByteBpe.load(
        spark, _resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_quality_holdout() -> Column:
    return assign_fold(5).eqNullSafe(0)


def _resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer URI. Paths with no scheme are local, whatever the default file system."""
    base_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{base_dir}/{name}"
        if urlsplit(base_dir).scheme
        else f"file:{Path(base_dir, name).resolve()}"
    )


def _as_string_array(column_name: str) -> Column:
    return F.col(column_name).cast("array<string>")


def _sha256_of_list(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)
