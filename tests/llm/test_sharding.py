import random
from collections import Counter
from itertools import pairwise, product

import pytest

from starmart.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.frames import make_df
from tests.llm.texts import with_clashing_columns


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    schema = ", ".join(["cell array<int>", *(f"{axis} long" for axis in axes)])
    grid_df = make_df(spark, [(cell, *cell) for cell in cells], schema)
    path = sorted(grid_df.select(hilbert_index(axes, bits), "cell").collect())
    assert [n for n, _ in path] == list(range(len(cells)))
    for (_, current_cell), (_, next_cell) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(current_cell, next_cell)) == 1


@pytest.mark.parametrize("count", [3, 1_001])
def test_shards_are_balanced_and_slots_contiguous_with_null_skew_and_duplicates(
    spark, as_if_large, count
):
    rows = [
        (n, f"s{n % 7}", n * n, 9) if n % 3 else (None, None, None, 9)
        for n in range(count)
    ]
    schema = "doc_id long, source string, n long, shard int"
    docs_df = with_clashing_columns(make_df(spark, rows, schema))
    sharded = (
        assign_shards(docs_df, ["source", "n"], 8).orderBy("shard", "slot").collect()
    )

    sizes = Counter(row.shard for row in sharded)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(8)) <= 1
    assert [row.slot for row in sharded] == [
        n for shard in range(8) for n in range(sizes[shard])
    ]
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sharded))
    assert Counter(row[:3] for row in sharded) == Counter(row[:3] for row in rows)
    assert {row["a.b"] for row in sharded} == {"a.b"}


def test_filter_on_either_skewed_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, rng.random() ** 6, f"{rng.randrange(1000):03}") for n in range(4_096)]
    docs_df = make_df(spark, rows, "doc_id long, x double, y string")
    write_shards(assign_shards(docs_df, ["x", "y"], 64), f"{tmp_path}/shards")

    bounds = compute_shard_bounds(
        spark.read.parquet(f"{tmp_path}/shards"), ["x", "y"]
    ).collect()
    assert [shard.rows for shard in bounds] == [64] * 64
    assert sum(shard.x["min"] <= 0.001 <= shard.x["max"] for shard in bounds) <= 16
    assert sum(shard.y["min"] <= "700" <= shard.y["max"] for shard in bounds) <= 16
