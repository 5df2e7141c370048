"""Find benchmark passages in a corpus with a prefix-filtered set join, in pure Spark SQL.

Each benchmark item is split into sliding windows of words; a non-empty item shorter than the window
size forms one window. A document that contains a window must contain all of its shingles. With
shingles ordered by ascending corpus frequency, only the first needs to be joined (Xiao, Wang, Lin
and Yu, 2008). Each match determines the window's start position. Length and position filters prune
matches where the window cannot fit, and the rest are verified word by word.

The corpus is scanned but never shuffled. The benchmark side is broadcast in blocks of about
``block_bytes``, so a very large benchmark needs more scans rather than more memory.

Null and empty texts have no words. Rows with a null or duplicate ``doc_id`` are each evaluated on
their own text. Items with a null ``item_id`` are still matched but are not listed in ``item_ids``.

Texts are never truncated. An empty corpus produces no rows, and an empty benchmark no hits.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import WORD_PATTERN, null_to_empty, extract_words
from starmart.operators import bloom
from starmart.operators.joins import join_on, lookup_join, union_all
from starmart.operators.sizing import repartition_if_small
from starmart.sources.scratch import materialise

WINDOW_WORDS = 10
BLOCK_BYTES = 64 << 20
_SHINGLE_WORDS = 3
_BYTES_PER_BROADCAST_ROW = 64
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report contamination per row of ``docs`` against a ``benchmark`` of ``item_id`` and ``text``.

    The output columns are ``doc_id``, ``n_words``, the word ``spans`` covered by matching windows
    (zero-based, end-exclusive), their total length ``n_hit``, and the sorted matching ``item_ids``.
    Other input columns are ignored.
    """
    windows = materialise(_build_benchmark_windows(benchmark, window_words))
    hits = _find_occurrences(docs, windows, block_bytes)
    item_hits = lookup_join(
        hits.select(*_DOCUMENT_KEY_COLUMNS, "passage"), windows, ["passage"]
    )
    items = item_hits.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    doc_hits = join_on(
        _merge_spans(hits), items, _DOCUMENT_KEY_COLUMNS, nulls_match=True
    )

    n_words = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(*_document_key(), n_words.alias("n_words"))
    return join_on(
        word_counts, doc_hits, _DOCUMENT_KEY_COLUMNS, "left", nulls_match=True
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window, preserving all columns."""
    hits = _find_occurrences(
        docs,
        materialise(_build_benchmark_windows(benchmark, window_words)),
        block_bytes,
    )
    flagged = materialise(hits.select(*_DOCUMENT_KEY_COLUMNS).distinct())
    clean, candidates = bloom.split_by_membership(
        docs, F.col("doc_id"), flagged.select("doc_id")
    )
    keyed = candidates.select(*_document_key(), F.struct("*").alias("row"))
    false_positives = join_on(
        keyed, flagged, _DOCUMENT_KEY_COLUMNS, "left_anti", nulls_match=True
    )
    return clean.union(false_positives.select("row.*"))


def _document_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as a ``passage`` string and its ``length`` in words."""
    items = benchmark.select("item_id", extract_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(window_words))
    exploded = items.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    )
    passage = F.array_join(F.slice("words", F.col("at"), length), " ")
    return exploded.select(
        "item_id", passage.alias("passage"), length.alias("length")
    ).distinct()


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets of every ``passage`` occurrence in ``docs``."""
    passages = windows.select("passage", "length").distinct()
    widths = (
        passages.select(F.least("length", F.lit(_SHINGLE_WORDS))).distinct().collect()
    )
    corpus = _build_corpus_shingles(
        docs, [width for (width,) in widths] or [_SHINGLE_WORDS]
    )

    def find_matches(prefixes: DataFrame) -> DataFrame:
        start = F.col("at") - F.col("offset")
        end = start + F.col("length")
        in_bounds = (start >= 0) & (end <= F.size("words"))
        candidate = F.when(
            in_bounds, F.array_join(F.slice("words", start + 1, F.col("length")), " ")
        )
        matches = corpus.join(prefixes, "shingle").filter(candidate == F.col("passage"))
        return matches.select(
            *_DOCUMENT_KEY_COLUMNS, "passage", start.alias("start"), end.alias("end")
        )

    return _scan_in_blocks(
        _select_rarest_shingles(passages, corpus, block_bytes),
        "passage",
        block_bytes,
        find_matches,
    )


def _build_corpus_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the shingles at each word offset ``at``. Codegen shares ``words`` across the rows."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    tokenised = texts.select(*_document_key(), extract_words("text").alias("words"))
    # An inner explode would add a filter on the array size, tokenising each text twice.
    exploded = tokenised.select("*", F.posexplode_outer("words").alias("at", "word"))
    shingles = [_hash_shingle_at("at", width) for width in widths]
    shingle = F.explode(F.array(*shingles)) if len(shingles) > 1 else shingles[0]
    return exploded.withColumn("shingle", shingle)


def _select_rarest_shingles(
    passages: DataFrame, corpus: DataFrame, block_bytes: int
) -> DataFrame:
    """Return each passage's rarest ``shingle`` and its ``offset`` within the passage."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - _SHINGLE_WORDS, F.lit(0))
    )
    shingles = materialise(
        passages.withColumn("words", F.split("passage", " "))
        .withColumn("offset", F.explode(offsets))
        .select(
            "passage", "length", "offset", _hash_shingle_at("offset").alias("shingle")
        )
    )

    def count_occurrences(shingle_block: DataFrame) -> DataFrame:
        return (
            corpus.join(shingle_block, "shingle", "left_semi")
            .groupBy("shingle")
            .count()
        )

    counts = _scan_in_blocks(
        shingles.select("shingle").distinct(), "shingle", block_bytes, count_occurrences
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    rarest = (
        lookup_join(shingles, counts, ["shingle"], "left")
        .groupBy("passage", "length")
        .agg(F.min(sort_key).alias("rarest"))
    )
    # A passage cannot match if any of its shingles is missing from the corpus.
    return materialise(
        rarest.select("passage", "length", "rarest.*").filter("count > 0")
    )


def _hash_shingle_at(offset_col: str, width: int = _SHINGLE_WORDS) -> Column:
    """Hash ``width`` words starting at ``offset_col``, or fewer at the end of the text."""
    return F.xxhash64(*(F.get("words", F.col(offset_col) + i) for i in range(width)))


def _scan_in_blocks(
    df: DataFrame, key: str, block_bytes: int, scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split ``df`` by its unique ``key`` into broadcast-sized blocks and run ``scan`` on each."""
    row_bytes = F.octet_length(F.col(key).cast("string")) + _BYTES_PER_BROADCAST_ROW
    num_blocks = math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks))
    return union_all(
        materialise(scan(F.broadcast(df.filter(block_id == n))))
        for n in range(num_blocks)
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into spans.

    Each Spark window partition holds only a few rows per word of a single document.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.select(*_DOCUMENT_KEY_COLUMNS, "start", "end")
        .distinct()
        .withColumn("is_after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )
