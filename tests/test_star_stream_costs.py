"""Test that loading a star schema from large batches and flattening it shuffles little string data."""

from pyspark.sql import functions as F

from starmart.etl.star import flatten
from starmart.operators.sizing import estimated_bytes
from starmart.sources.scratch import materialise
from starmart.sources.store import StarStore
from starmart.streaming.ingest import start_star_load
from starmart.streaming.runner import read_feed
from tests.costs import (
    MEMBERS,
    NAME_BYTES,
    NO_BROADCASTS,
    ORDERS,
    measured,
    long_name_feed,
)


def test_streaming_load_and_flatten_avoid_shuffling_name_columns(
    spark, tmp_path, configure
):
    configure(NO_BROADCASTS)
    feed_dir = str(tmp_path / "feed")
    store = StarStore(spark, str(tmp_path / "store"))
    raw_df = long_name_feed(spark)
    with measured(spark) as load_metrics:
        for batch_filter in ("source_seq < 10000", "source_seq >= 10000"):
            raw_df.filter(batch_filter).write.parquet(feed_dir, mode="append")
            start_star_load(
                read_feed(spark, feed_dir, raw_df.schema), store
            ).awaitTermination()
    star = store.star()
    assert [table.count() for table in star] == [MEMBERS, MEMBERS, ORDERS]
    assert 0 < load_metrics.shuffled < NAME_BYTES / 2

    inactive_customers_df = spark.range(1_000, 20_000).select(
        "id", F.md5(F.hex("id")), F.lit("North")
    )
    star = star._replace(
        customers=materialise(star.customers.union(inactive_customers_df))
    )
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": str(estimated_bytes(star.products))}
    )
    with measured(spark) as read_metrics:
        assert materialise(flatten(star)).dropna().count() == ORDERS
    assert 0 < read_metrics.shuffled < NAME_BYTES / 4
