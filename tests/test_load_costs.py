"""Test that loading a large feed shuffles keys and measures but almost no string data."""

import pytest
from pyspark.sql import functions as F

from starmart.etl.star import CUSTOMER, Dimension
from starmart.operators.dedup import materialise_deduplicated
from starmart.plans.incremental import incremental_load
from starmart.schemas import CUSTOMERS
from starmart.sources.store import StarStore
from tests.comparison import assert_same_rows
from tests.costs import NAME_BYTES, NO_BROADCASTS, ORDERS, measured, long_name_feed
from tests.frames import make_df, make_star


def test_incremental_load_avoids_shuffling_names(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    raw_df = long_name_feed(spark)
    store = StarStore(spark, str(tmp_path))
    store.load(make_star(spark, orders=[(key, 1, 1, 1, 1, None) for key in range(50)]))
    with measured(spark) as metrics:
        revision = incremental_load(raw_df, store)
    assert revision.flag_new("orders").filter("is_new").count() == ORDERS - 50
    assert 0 < metrics.shuffled < NAME_BYTES / 2


@pytest.mark.parametrize("broadcast_threshold", ["-1", "1m"])
def test_dedup_keeps_first_row_per_key_with_duplicates_and_nulls(
    spark, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    expected = [(1, 1, None), (None, 2, "n"), (2, 9, "alone")]
    dropped = [(1, 3, "c"), (1, None, "x"), (None, 2, "n"), (3, None, "y")]
    df = make_df(spark, dropped + expected, "key long, sequence long, text string")
    assert_same_rows(
        materialise_deduplicated(df, "key", "sequence").collect(), expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("digests_collide", [False, True])
def test_dimension_lookup_assigns_correct_surrogate_keys(
    spark, monkeypatch, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(Dimension, "_digest", lambda _: F.length("customer_name"))
    rows = [(1, "Ana", None), (2, None, "Ana"), (3, "Ben", "North"), (4, None, None)]
    customers_df = make_df(spark, rows, CUSTOMERS)
    keyed_df = CUSTOMER.add_key(
        customers_df.union(customers_df).drop("customer_id"), customers_df
    )
    assert keyed_df.columns == ["customer_name", "region", "customer_id"]
    assert_same_rows(keyed_df.select(*CUSTOMERS.names).collect(), rows * 2)
