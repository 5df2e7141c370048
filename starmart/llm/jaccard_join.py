"""Find near-duplicates with a Jaccard similarity self-join on word n-grams (shingles).

Identical texts are collapsed into one weighted node. The chosen-path join groups candidate nodes,
and only the texts in those groups are fetched and compared exactly. As a result, there are no false
positives, a link is missed only if every search run misses it, and no step materialises all pairs.

Two rows are linked if their texts are identical or their Jaccard similarity meets the threshold.
Each connected component is a cluster ("class" in column names). A text shorter than the shingle
width forms a single shingle. A text with no words only matches identical texts, and null is treated
as empty. Duplicate rows are linked like any other identical texts, and ids do not affect matching.

Texts are never truncated, and empty input produces empty output. If different texts in a cluster
share the smallest id, the one with the smaller SHA-256 is kept.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chosen_path import SKETCH_SCHEMA, ChosenPath, sketch
from starmart.llm.components import label_components
from starmart.llm.corpus import (
    sha256_digest,
    deduplicate_by_key,
    doc_id_sort_key,
    sanitise_text,
)
from starmart.llm.exact_links import BLOCK_TEXTS, ExactJaccardMatcher
from starmart.llm.shingles import hash_shingles
from starmart.llm.workers import Batches, map_batches, iter_text_slices
from starmart.operators import bloom
from starmart.operators.joins import lookup_join
from starmart.operators.sizing import repartition_if_small
from starmart.sources.scratch import materialise

SHINGLE_WORDS = 5


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_width: int = SHINGLE_WORDS,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate cluster, ignoring extra input columns.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` (the cluster's
    row count) and ``n_links`` (the number of other rows directly linked to this one).
    """
    clustered = _cluster_linked_texts(
        docs, search, ExactJaccardMatcher(shingle_width, search.threshold, block_texts)
    )
    hashed = materialise(docs.select("doc_id", sha256_digest("text").alias("digest")))
    return lookup_join(hashed, clustered, ["digest"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_width: int = SHINGLE_WORDS,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns."""
    clustered = _cluster_linked_texts(
        docs, search, ExactJaccardMatcher(shingle_width, search.threshold, block_texts)
    )
    unique_docs, candidates = bloom.split_by_membership(
        docs, sha256_digest("text"), clustered.select("digest")
    )
    deduplicated = deduplicate_by_key(candidates, sha256_digest("text"))
    keyed = deduplicated.select(
        sha256_digest("text").alias("digest"), F.struct("*").alias("row")
    )
    retained = keyed.join(clustered.filter(~F.col("stays")), "digest", "left_anti")
    return unique_docs.union(retained.select("row.*"))


def _cluster_linked_texts(
    docs: DataFrame, search: ChosenPath, matcher: ExactJaccardMatcher
) -> DataFrame:
    """Materialise one row per linked ``digest``; ``stays`` flags each cluster's representative."""
    nodes = materialise(_build_text_nodes(docs, matcher.width, search.runs))
    groups = label_components(materialise(search.candidate_forest(nodes))).toDF(
        "node", "group"
    )
    candidates = materialise(_join_candidate_texts(docs, nodes, groups, matcher))
    matches = materialise(matcher.find(candidates, nodes.select("node", "roots")))
    spanning_edges = (
        matches.filter("node != peer").select("node", "peer").toDF("a", "b")
    )
    components = label_components(spanning_edges)

    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked_nodes = materialise(
        nodes.select("node", "digest", "doc_id", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .withColumns({"component": F.coalesce("component", "node"), "n_links": n_links})
        .filter("n_links > 0")
    )
    clusters = linked_nodes.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", F.struct(doc_id_sort_key(), "digest")).alias("first_node"),
    )
    is_representative = (F.col("node") == F.col("first_node")).alias("stays")
    clustered = lookup_join(linked_nodes, clusters, ["component"])
    return materialise(
        clustered.select(
            "digest", "class_id", "class_size", "n_links", is_representative
        )
    )


def _build_text_nodes(docs: DataFrame, shingle_width: int, n_runs: int) -> DataFrame:
    """Build one ``node`` per distinct text, with its smallest ``doc_id``, row count and sketch."""
    columns = (
        F.col("doc_id").cast("long"),
        sha256_digest("text"),
        sanitise_text("text"),
    )
    hashed = (
        repartition_if_small(docs.select("doc_id", "text"))
        .select(*columns)
        .toDF("doc_id", "digest", "text")
    )
    schema = f"doc_id long, digest binary, shingles long, {SKETCH_SCHEMA}"
    sketched = map_batches(
        hashed, partial(_sketch_texts, shingle_width, n_runs), schema
    )
    nodes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("shingles", "roots", "sketch")),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _sketch_texts(shingle_width: int, n_runs: int, batches: Batches) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            shingles = hash_shingles(texts, shingle_width)
            key_columns = {name: batch[name][rows] for name in ("doc_id", "digest")}
            yield pa.record_batch(
                {
                    **key_columns,
                    "shingles": shingles.lengths,
                    **sketch(shingles, n_runs),
                }
            )


def _join_candidate_texts(
    docs: DataFrame, nodes: DataFrame, groups: DataFrame, matcher: ExactJaccardMatcher
) -> DataFrame:
    """Join candidate nodes to their texts. Other documents are scanned but filtered out."""
    candidates = materialise(
        nodes.select("node", "digest", "copies", "shingles").join(groups, "node")
    )
    n_blocks = matcher.blocks_needed(F.count("*"), F.sum("shingles"))
    with_blocks = lookup_join(
        candidates, candidates.groupBy("group").agg(n_blocks.alias("blocks")), ["group"]
    )
    prefiltered = bloom.split_by_membership(
        docs.select("text"), sha256_digest("text"), candidates.select("digest")
    ).possible
    distinct_texts = prefiltered.groupBy(sha256_digest("text").alias("digest")).agg(
        F.first("text").alias("text")
    )
    return with_blocks.join(distinct_texts, "digest").select(
        "group", "blocks", "node", "copies", sanitise_text("text").alias("text")
    )
