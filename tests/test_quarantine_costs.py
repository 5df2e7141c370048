"""Test that quarantining rejected records does not shuffle the valid records."""

from starmart.quality.raw_feed import quarantine
from starmart.sources.table_set import TableSet
from tests.comparison import assert_same_rows
from tests.costs import (
    NAME_BYTES,
    NO_BROADCASTS,
    ORDERS,
    RECORDS,
    measured,
    long_name_feed,
)


def test_valid_records_are_not_shuffled(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    raw_df = long_name_feed(spark)
    with measured(spark) as metrics:
        snapshot = quarantine(raw_df, TableSet(spark, str(tmp_path)))
    rejected_rows = (
        snapshot.read("quarantine").select("source_seq", "reason", "kept_seq").collect()
    )
    assert_same_rows(
        rejected_rows, [(n, "duplicate", n - ORDERS) for n in range(ORDERS, RECORDS)]
    )
    assert snapshot.read("clean").count() == ORDERS
    assert 0 < metrics.shuffled < NAME_BYTES / 2
