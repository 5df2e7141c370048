"""Test that a refresh from a large feed shuffles little string data."""

from starmart.plans.refresh import refresh_from_records
from starmart.sources.store import StarStore
from tests.costs import (
    MEMBERS,
    NAME_BYTES,
    NO_BROADCASTS,
    ORDERS,
    measured,
    long_name_feed,
)


def test_refresh_avoids_shuffling_name_columns(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    raw_df = long_name_feed(spark)
    store = StarStore(spark, str(tmp_path))
    with measured(spark) as metrics:
        refresh_from_records(raw_df, store)
    assert [table.count() for table in store.star()] == [MEMBERS, MEMBERS, ORDERS]
    assert 0 < metrics.shuffled < NAME_BYTES / 2
