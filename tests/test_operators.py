"""Test the generic operators against brute-force implementations on skewed inputs."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.cooccurrence import frequent_pairs
from starmart.operators.dedup import keep_first, keep_last
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.joins import join_on, lookup_join
from starmart.operators.keys import prune_to_batch_keys, filter_new_rows
from starmart.operators.near_duplicates import one_edit_pairs
from starmart.operators.ordered import number_rows, scan_in_order, with_rank
from starmart.operators.pagerank import pagerank
from starmart.operators.percentiles import exact_percentiles
from starmart.operators.sampling import stratified_sample
from starmart.operators.series import fill_gaps
from starmart.operators.sketches import heavy_hitters
from tests.comparison import assert_same_rows
from tests.frames import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame skewed towards one team and one amount."""
    rng = random.Random(3)
    rows = [
        (
            key,
            rng.choice(["hot"] * 8 + ["a", "z", None]),
            rng.choice([5, 5, 5, -2, key % 9, None]),
        )
        for key in rng.sample(range(10_000), 400)
    ]
    return make_df(spark, rows, "id long, team string, amount long").repartition(
        4, "id"
    )


def test_keep_first_and_last_preserve_whole_rows(spark):
    rows = [(1, 3, "c"), (1, 1, None), (1, None, "x"), (None, 2, "n"), (None, 2, "n")]
    rows = make_df(spark, rows, "key long, sequence long, text string")
    assert_same_rows(
        keep_first(rows, "key", "sequence").collect(), [(1, 1, None), (None, 2, "n")]
    )
    assert_same_rows(
        keep_last(rows, "key", "sequence").collect(), [(1, 3, "c"), (None, 2, "n")]
    )


class TestLookup:
    @pytest.fixture
    def teams(self, spark):
        return make_df(
            spark,
            [("hot", 1), ("a", 2), (None, 3), ("idle", 4)],
            "team string, code int",
        )

    @pytest.mark.parametrize("nulls_match", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, skewed, teams, how, nulls_match):
        salted_df = lookup_join(
            skewed, teams, ["team"], how, nulls_match=nulls_match, min_hot_rows=20
        )
        unsalted_df = join_on(skewed, teams, ["team"], how, nulls_match=nulls_match)
        assert_same_rows(salted_df.collect(), unsalted_df.collect())

    def test_hot_key_is_spread_across_partitions(self, skewed, teams):
        joined_df = lookup_join(skewed, teams, ["team"], min_hot_rows=100)
        team_partitions = joined_df.select("team", F.spark_partition_id()).collect()
        partition_counts = Counter(team for team, _ in set(team_partitions))
        assert partition_counts["hot"] > 1 and partition_counts["a"] == 1


@pytest.mark.parametrize("broadcast_threshold", ["-1", "1000"])
def test_prunes_stored_keys_and_finds_new_batch_rows(
    spark, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    keys = [-(2**63), 0, 9_998, 9_999, 10_000, None]
    batch_df = make_df(spark, [(key,) for key in keys], "id long")
    stored_df = spark.range(10_000)
    assert prune_to_batch_keys(stored_df, batch_df, "id").count() == 3
    new_df = filter_new_rows(batch_df, stored_df, "id")
    assert {row.id for row in new_df.collect()} == {-(2**63), 10_000, None}
    assert filter_new_rows(batch_df.filter("id = 5"), stored_df, "id").isEmpty()


class TestOrdered:
    def test_row_numbers(self, skewed):
        order = [F.desc("amount"), "id"]
        expected_df = skewed.withColumn(
            "n", F.row_number().over(Window.orderBy(*order)) + 9
        )
        assert_same_rows(
            number_rows(skewed, order, "n", start=10).collect(), expected_df.collect()
        )

    @pytest.mark.parametrize("group", [[], ["team"]])
    def test_running_totals_and_lags_carry_across_partitions(
        self, skewed, configure, group
    ):
        configure({"spark.sql.shuffle.partitions": "13"})
        amount = F.coalesce("amount", F.lit(0))
        window = Window.partitionBy(*group).orderBy(F.desc("id"))
        expected_df = skewed.select(
            "*", F.sum(amount).over(window), F.lag("amount").over(window)
        )
        actual_df = scan_in_order(
            skewed,
            [F.desc("id")],
            group=group,
            totals={"sum": amount},
            previous={"lag": "amount"},
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())

    @pytest.mark.parametrize(("group", "descending"), [([], True), (["team"], False)])
    def test_ranks(self, skewed, group, descending):
        order = (
            F.desc_nulls_last("amount") if descending else F.asc_nulls_last("amount")
        )
        expected_df = skewed.withColumn(
            "r", F.rank().over(Window.partitionBy(*group).orderBy(order))
        )
        ranked_df = with_rank(skewed, "amount", "r", group=group, descending=descending)
        assert_same_rows(ranked_df.collect(), expected_df.collect())


def test_fill_gaps(spark):
    series_df = make_df(
        spark, [("a", 1, 7), ("a", 3, None), (None, 4, 2)], "g string, step int, n long"
    )
    filled_df = fill_gaps(series_df, "step", group=["g"], through=F.lit(4))
    expected = [("a", 1, 7), ("a", 2, 0), ("a", 3, None), ("a", 4, 0), (None, 4, 2)]
    assert_same_rows(filled_df.collect(), expected)


def test_percentiles_match_numpy(skewed):
    quantiles = {"low": 0.0, "p30": 0.3, "p95": 0.95, "high": 1.0}
    values = defaultdict(list)
    for row in skewed.dropna(subset="amount").collect():
        values[row.team].append(row.amount)
    expected = [
        (t, len(v), *np.quantile(v, list(quantiles.values())))
        for t, v in values.items()
    ]
    assert_same_rows(
        exact_percentiles(skewed, ["team"], "amount", quantiles).collect(), expected
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(skewed):
    window = Window.partitionBy("team")
    hash_rank = F.row_number().over(window.orderBy(F.xxhash64(F.lit(5), "id")))
    stratum_size = F.count("*").over(window)
    ranked_df = skewed.select(
        "*",
        stratum_size,
        F.ceil(stratum_size / 7).alias("quota"),
        hash_rank.alias("draw"),
    )
    sample_df = stratified_sample(skewed, ["team"], "id", one_in=7, seed=5)
    assert_same_rows(
        sample_df.collect(), ranked_df.filter("draw <= quota").drop("draw").collect()
    )


class TestHeavyHitters:
    def test_finds_frequent_values_within_error_bound(self, spark):
        name = F.when(F.col("id") % 2 == 0, "half").when(
            F.col("id") % 4 == 1, "quarter"
        )
        df = spark.range(40_000).select(F.coalesce(name, F.hex("id")).alias("name"))
        top_rows = heavy_hitters(df, "name", limit=2, tracked_values=200).collect()
        assert [(row.position, row.name) for row in top_rows] == [
            (1, "half"),
            (2, "quarter"),
        ]
        assert [row.approx_rows for row in top_rows] == pytest.approx(
            [20_000, 10_000], abs=700
        )

    def test_fills_top_k_from_uniform_tail_in_single_pass(self, spark, capsys):
        name = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.hex("id"))
        top_df = heavy_hitters(
            spark.range(300_000).select(name.alias("name")), "name", limit=20
        )
        top_df.explain()
        plan = capsys.readouterr().out
        assert plan.count("Range") == 1 and "approx_top_k_accumulate" in plan
        rows = top_df.collect()
        assert rows[0].name == "hot" and len({row.name for row in rows}) == 20
        assert [row.approx_rows for row in rows] == pytest.approx(
            [100_000] + [1] * 19, abs=300
        )


def is_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_one_edit_pairs_finds_edits_at_any_position(spark):
    rng = random.Random(4)
    texts = {
        "".join(t)
        for n in range(4)
        for t in itertools.product("ab\U0001f642", repeat=n)
    }
    for length in (63, 64, 65, 128, 200):
        text = "".join(rng.choices("abc", k=length))
        texts.add(text)
        for i in {0, 62, 63, 64, 127, 128, length - 1, length}:
            prefix, suffix = text[:i], text[i:]
            texts |= {
                prefix + "x" + suffix,
                prefix + "x" + suffix[1:],
                prefix + suffix[1:],
            }
    rows = [
        (key, *row) for key, row in enumerate(itertools.product(sorted(texts), "NS"))
    ]
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[2] == b[2] and is_one_edit(a[1], b[1])
    ]
    texts = make_df(spark, rows, "id long, name string, region string")
    assert_same_rows(
        one_edit_pairs(texts, "id", "name", ["region"]).collect(), expected
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    star_edges = [(500, leaf) for leaf in range(501, 600)]
    edges = [*itertools.pairwise(chain), *star_edges, (-1, -2), (-2, -1)]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a long, b long")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(500, 600)),
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 2), (2, 3, 5), (2, 0, 1), (4, 3, 1)]],
    ids=["no edges", "with dead ends"],
)
def test_pagerank_matches_linear_system_solution(spark, edges):
    num_nodes = 6
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    edges_df = make_df(spark, edges, "source long, target long, weight long")
    scores_df = pagerank(spark.range(num_nodes).toDF("node"), edges_df)
    assert_same_rows(scores_df.collect(), enumerate(expected))


class TestBaskets:
    @staticmethod
    def contents(spark, baskets):
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ]
        return make_df(spark, rows, "basket long, item long")

    @pytest.mark.parametrize("min_baskets", [1, 3, 70])
    def test_frequent_pairs_across_basket_sizes(self, spark, min_baskets):
        rng = random.Random(6)
        items = range(-300, 900, 20)
        sizes = [len(items), *(rng.choice([1, 2, 3, 9, 40]) for _ in range(600))]
        baskets = [sorted(rng.sample(items, size)) for size in sizes]
        counts = Counter(
            pair for basket in baskets for pair in itertools.combinations(basket, 2)
        )
        expected = [
            (*pair, count) for pair, count in counts.items() if count >= min_baskets
        ]
        basket_items_df = self.contents(spark, baskets)
        pairs_df = frequent_pairs(
            basket_items_df, ["basket"], min_baskets, small_basket=3
        )
        assert expected
        assert_same_rows(pairs_df.collect(), expected)

    def test_frequent_pairs_across_multiple_tiles(self, spark):
        baskets = [range(900), range(0, 800, 2), range(0, 800, 3), range(0, 800, 7)]
        counts = Counter(
            pair for basket in baskets for pair in itertools.combinations(basket, 2)
        )
        expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
        pairs_df = frequent_pairs(
            self.contents(spark, baskets), ["basket"], min_baskets=3
        )
        assert_same_rows(pairs_df.collect(), expected)

    def test_frequent_itemsets_of_all_sizes(self, spark):
        rng = random.Random(7)
        baskets = [sorted(rng.sample(range(9), rng.randint(1, 7))) for _ in range(60)]
        counts = Counter(
            subset
            for basket in baskets
            for size in range(1, len(basket) + 1)
            for subset in itertools.combinations(basket, size)
        )
        expected = [
            (list(items), count) for items, count in counts.items() if count >= 5
        ]
        assert max(len(items) for items, _ in expected) >= 5
        itemsets_df = frequent_itemsets(
            self.contents(spark, baskets), "basket", min_baskets=5
        )
        assert_same_rows(itemsets_df.collect(), expected)
