"""Visit counts are exact for large batches, without shuffling every record."""

import pytest
from pyspark.sql import functions as F

from starmart.sources.table_set import TableSet
from starmart.streaming import visits
from starmart.streaming.runner import read_feed
from tests.comparison import assert_same_rows
from tests.costs import NAME_BYTES, NO_BROADCASTS, Costs, measured, long_name_feed


@pytest.fixture
def follow(spark, tmp_path, configure):
    """Stream two batches, verify the stored visits and return the measured costs.

    Each customer has one visit spanning three time buckets.
    """
    configure(NO_BROADCASTS)
    feed_dir = str(tmp_path / "feed")
    output = TableSet(spark, str(tmp_path / "output"))
    shifted_timestamp = F.expr(
        "received_at + make_dt_interval(0, 0, int(source_seq / 7000) * 30)"
    )
    raw = long_name_feed(spark).withColumn("received_at", shifted_timestamp)

    def run(late_predicate: str) -> Costs:
        with measured(spark) as costs:
            for batch in (
                raw.filter(f"NOT ({late_predicate})"),
                raw.filter(late_predicate),
            ):
                batch.write.parquet(feed_dir, mode="append")
                feed = read_feed(spark, feed_dir, raw.schema)
                visits.start_customer_visits(feed, output).awaitTermination()
        expected = raw.groupBy("customer_name", "region").agg(
            F.min("received_at"),
            F.max("received_at"),
            F.count("*"),
            F.count_distinct("order_id"),
        )
        actual = visits.current_visits(output.read("visit_log"))
        assert_same_rows(actual.collect(), expected.collect())
        return costs

    return run


def test_only_records_with_duplicate_order_ids_are_shuffled(follow):
    assert 0 < follow("source_seq >= 10000 OR source_seq < 50").shuffled < NAME_BYTES


def test_large_batch_merges_visits_that_share_orders(follow):
    follow("source_seq BETWEEN 7000 AND 13999 OR source_seq < 50 OR source_seq % 9 = 0")
