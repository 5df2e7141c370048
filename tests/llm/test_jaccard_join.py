import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from starmart.llm import exact_links
from starmart.llm.chosen_path import ChosenPath, sketch
from starmart.llm.components import label_components
from starmart.llm.exact_links import ExactJaccardMatcher
from starmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from starmart.llm.queries import near_duplicate_classes, read_table
from starmart.llm.shingles import hash_shingles, build_shingle_sets
from starmart.llm.tiles import CORE, FRINGE, RIM, deal_to_tiles
from tests.frames import make_df
from tests.llm.texts import (
    corpus,
    replace_words,
    random_text,
    tricky_texts,
    with_clashing_columns,
    words,
)


def shingles(text):
    tokens = words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force(rows):
    """Compute ``(doc_id, class_id, class_size, n_links)`` for each row by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
                continue
            is_similar = left and 9 * len(left & right) >= 4 * (len(left) + len(right))
            if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
                link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
                if clusters[a] is not clusters[b]:
                    merged = clusters[a] | clusters[b]
                    for member in merged:
                        clusters[member] = merged
    return sorted(
        (doc_id, min(rows[n][0] for n in members), len(members), count)
        for (doc_id, _), members, count in zip(rows, clusters, link_counts)
    )


def crowded_corpus():
    base_text = random_text(1, 300)
    boilerplate = random_text(2, 60)
    chain = [random_text(3, 200)]
    for step in range(30):
        chain.append(replace_words(chain[-1], step, 3))
    texts = [
        *(replace_words(base_text, n, 1 + n % 9) for n in range(200)),
        *[base_text] * 100,
        *(f"{boilerplate} {random_text(100 + n, 3 + n % 30)}" for n in range(120)),
        *chain,
        *(random_text(300 + n, 50) for n in range(50)),
        *[None, "", "?", "?", "!", "Two words", "two, WORDS.", "two words more"],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        *tricky_texts(150),
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "abcdefgh12345678",
        "12345678abcdefgh",
    ]
    hashed = list(map(set, build_shingle_sets(pa.array(texts), 5)))
    unhashed = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_sample_documents_match_brute_force(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        near_duplicate_classes(spark, sample_tables).collect()
    ) == brute_force(rows)


@pytest.mark.parametrize(
    ("search", "block_texts"),
    [(ChosenPath(), 512), (ChosenPath(depth=3, brute_force_sets=4, task_sets=60), 40)],
    ids=["in_tasks", "split_and_tiled"],
)
def test_cliques_chains_and_boilerplate_match_brute_force(
    spark, configure, search, block_texts
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = crowded_corpus()
    docs = with_clashing_columns(corpus(spark, rows))
    result = cluster_near_duplicates(docs, search, block_texts=block_texts)
    assert sorted(result.collect()) == brute_force(rows)


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rows = []
    for n in range(1_000):
        tokens = random_text(n, 104).split()
        rows += [(2 * n, " ".join(tokens)), (2 * n + 1, " ".join(tokens[: 84 - n % 2]))]
    result = cluster_near_duplicates(corpus(spark, rows)).collect()
    matched_pairs = {row.doc_id // 2 for row in result if row.n_links}
    assert len(matched_pairs) >= 499
    assert all(n % 2 == 0 for n in matched_pairs)


def test_keeps_first_document_per_cluster_despite_shuffle_loss(
    spark, unreliable_executor
):
    rows = crowded_corpus()
    first_ids = {class_id for _, class_id, _, _ in brute_force(rows)}
    deduplicated = drop_near_duplicates(corpus(spark, rows + rows[:50]))
    assert sorted(deduplicated.collect()) == [
        row for row in rows if row[0] in first_ids
    ]


def links_in_one_large_group(spark, texts, block_texts=40):
    rows = [(0, 2, node, 1, text) for node, text in enumerate(texts)]
    members = make_df(
        spark, rows, "group long, blocks long, node long, copies long, text string"
    )
    buckets = sketch(hash_shingles(pa.array(texts), 5), ChosenPath().runs)[
        "roots"
    ].to_pylist()
    roots = make_df(spark, enumerate(buckets), "node long, roots array<long>")
    link_counts = [0] * len(texts)
    for row in (
        ExactJaccardMatcher(5, 0.8, block_texts)
        .find(members.coalesce(3), roots)
        .collect()
    ):
        link_counts[row.node] += row.links
    return link_counts


def revisions(seed, count):
    """Generate ``count`` texts using a 40-word sliding window with a stride of three words."""
    tokens = random_text(seed, 3 * count + 40).split()
    return [" ".join(tokens[3 * n : 3 * n + 40]) for n in range(count)]


@pytest.fixture
def dealt(monkeypatch):
    """Capture the tile assignment DataFrames produced during exact matching."""
    captured = []

    def capture_assignments(members, group):
        captured.append(deal_to_tiles(members, group))
        return captured[-1]

    monkeypatch.setattr(exact_links, "deal_to_tiles", capture_assignments)
    return captured


def test_skips_comparing_pages_that_share_only_a_template(spark, dealt):
    pages = [f"{random_text(0, 200)} {random_text(n, 40)}" for n in range(1, 601)]
    link_counts = links_in_one_large_group(
        spark, [replace_words(pages[0], 0, 1), *pages]
    )
    assert link_counts == [1, 1] + [0] * 599
    assert dealt[0].count() < 2 * len(pages)


def test_tile_replication_is_bounded_for_long_revision_chains(spark, dealt):
    chain = revisions(0, 3_000)
    assert links_in_one_large_group(spark, chain) == [1, *[2] * 2_998, 1]
    assert dealt[0].count() <= ChosenPath().runs * len(chain)


def test_chain_with_attached_and_separate_clusters_matches_brute_force(spark, dealt):
    chain = revisions(0, 900)
    base_text = random_text(1, 120)
    attached_cluster = [f"{chain[450]} {random_text(n, 1 + n % 9)}" for n in range(30)]
    separate_cluster = [replace_words(base_text, n, 1 + n % 3) for n in range(60)]
    rows = list(enumerate([*chain, *chain[::7], *attached_cluster, *separate_cluster]))
    result = cluster_near_duplicates(corpus(spark, rows), block_texts=16)
    assert sorted(result.collect()) == brute_force(rows)
    assert not dealt[0].filter("size(earlier) > 0").isEmpty()


def test_finds_all_links_at_rim_zone_boundaries(spark):
    # With 80 shared shingles, a pair whose suffixes total 20 words is exactly at the threshold.
    template = random_text(0, 84)
    texts = [f"{template} {random_text(n + 1, n % 30)}" for n in range(90)]
    texts += [" ".join(template.split()[:68]), " ".join(template.split()[17:])]
    expected = [n_links for *_, n_links in brute_force(list(enumerate(texts)))]
    assert links_in_one_large_group(spark, texts) == expected


def test_tiles_cover_each_pair_once_except_within_core_or_rim(spark):
    zones = [CORE, FRINGE, RIM] * 12
    rows = [(0, node, zone, 2, 3, 4) for node, zone in enumerate(zones)]
    block_fields = "core_blocks long, fringe_blocks long, rim_blocks long"
    members = make_df(
        spark, rows, f"group long, node long, zone string, {block_fields}"
    )
    assignments = deal_to_tiles(members, "group").orderBy("node").collect()
    pairs = [
        (a, b)
        for a, b in combinations(assignments, 2)
        if a.tile == b.tile and a.other == b.block
    ]
    assert Counter((a.node, b.node) for a, b in pairs) == {
        (a, b): 1
        for a, b in combinations(range(len(zones)), 2)
        if zones[a] != zones[b] or zones[a] == FRINGE
    }


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPath(recall=0.9).runs < ChosenPath().runs < ChosenPath(recall=0.9999).runs
    )
    with pytest.raises(ValueError, match="out of reach"):
        assert ChosenPath(threshold=0.2).runs


def test_contracts_components_exceeding_task_edge_limit(spark):
    edges = make_df(spark, [(n, n + 3) for n in range(300)], "a long, b long")
    labels = dict(label_components(edges, task_edges=100).collect())
    assert len(labels) == 303
    assert all(node % 3 == label % 3 for node, label in labels.items())
    assert len(set(labels.values())) == 3
