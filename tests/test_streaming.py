"""Streaming jobs match their batch counterparts, including after restarts and failures."""

import os
import random
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.etl import duckdb_sql as etl_sql
from starmart.etl.cleaning import clean_sales
from starmart.reports import totals
from starmart.schemas import CUSTOMERS, ORDERS, PRODUCTS, RAW_SALES, STAGED_ORDERS
from starmart.sources.store import StarStore
from starmart.sources.table_set import Changes
from starmart.sources.tables import Tables
from starmart.streaming import ingest, live_reports, visits
from starmart.streaming.runner import read_feed, start
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import make_df, plain_rows

# One hour before daylight saving time starts in the time zone of ``unusual_session``.
BASE_TIMESTAMP = datetime(2023, 9, 24, 1)

pytestmark = pytest.mark.usefixtures("unusual_session")


class FaultInjectingStore(StarStore):
    """Store that raises just before or after the next batch commit when ``failure`` is set."""

    failure = None

    def commit(self, base, tables, marks=None):
        if not marks or not self.failure:
            return super().commit(base, tables, marks)
        failure, self.failure = self.failure, None
        if failure == "after":
            super().commit(base, tables, marks)
        raise OSError("failure made up for the test")


@pytest.fixture
def output(spark, tmp_path) -> FaultInjectingStore:
    return FaultInjectingStore(spark, str(tmp_path / "output"))


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Append rows to the feed and run a job to completion, optionally after an injected failure."""

    def run(df, start_job, failure=None):
        df.write.parquet(str(tmp_path / "feed"), mode="append")
        feed = read_feed(spark, str(tmp_path / "feed"), df.schema)
        if failure:
            output.failure = failure
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                start_job(feed, output).awaitTermination()
        start_job(feed, output).awaitTermination()

    return run


@pytest.fixture
def raw(spark, odd_tables):
    return Tables(spark, odd_tables).raw_sales


def make_record(offset_minutes, order_id, name="Ana", day="2023-09-24", quantity="1"):
    received_at = BASE_TIMESTAMP + timedelta(minutes=offset_minutes)
    return 0, received_at, order_id, day, name, None, "Pen", None, "10", quantity


def test_each_order_is_emitted_exactly_once(deliver, output, raw, odd_tables):
    deliver(raw.filter("source_seq < 1000"), ingest.start_clean_sales)
    deliver(
        raw.filter("source_seq BETWEEN 1000 AND 3000"),
        ingest.start_clean_sales,
        "after",
    )
    deliver(raw.filter("source_seq > 3000"), ingest.start_clean_sales, "before")
    assert_matches_sql(output.read("clean_sales"), odd_tables, etl_sql.CLEAN_SALES)


def test_out_of_order_feed_drops_no_orders(deliver, output, raw):
    deliver(raw.filter("source_seq >= 2000"), ingest.start_clean_sales)
    deliver(raw.filter("source_seq < 2000"), ingest.start_clean_sales)
    emitted = output.read("clean_sales")
    expected = clean_sales(raw)
    assert_same_rows(
        emitted.select("order_id").collect(), expected.select("order_id").collect()
    )


def test_star_load_surrogate_keys_match_full_refresh(deliver, output, raw, odd_tables):
    deliver(raw.filter("source_seq < 1000"), ingest.start_star_load, "after")
    deliver(raw.filter("source_seq >= 1000"), ingest.start_star_load)
    reference_queries = (
        etl_sql.CUSTOMER_DIMENSION,
        etl_sql.PRODUCT_DIMENSION,
        etl_sql.ORDER_FACT,
    )
    for table, sql in zip(output.star(), reference_queries):
        assert_matches_sql(table, odd_tables, sql)


def test_monthly_revenue(deliver, output, raw):
    deliver(raw.filter("source_seq < 1000"), live_reports.start_monthly_revenue)
    deliver(
        raw.filter("source_seq >= 1000"), live_reports.start_monthly_revenue, "after"
    )
    monthly_totals = totals.by_month(clean_sales(raw))
    expected = monthly_totals.selectExpr("*", "sum(revenue) OVER (ORDER BY month)")
    assert_same_rows(output.read("monthly_revenue").collect(), expected.collect())


def test_csv_ingest_lands_valid_records_and_rejects_invalid_ones(output, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    csv_files = {
        "b.csv": "order_id,order_date,unit_price\n1,2024-01-01,x\n\n1,2024-01-01,2\n",
        "a.csv": "unit_price,quantity,order_date,order_id\n3,2,2024-01-02,1\n3,2\n",
    }
    for name, text in csv_files.items():
        (inbox / name).write_text(text)
        ingest.start_csv_ingest(str(inbox), output).awaitTermination()
    landed = output.read("landed").select(
        "file_name", "record_no", "order_id", "revenue"
    )
    rejected = output.read("rejected").select("file_name", "record_no", "reason")
    assert_same_rows(landed.collect(), [("b.csv", 2, 1, 2), ("a.csv", 1, 1, 6)])
    assert_same_rows(
        rejected.collect(), [("b.csv", 1, "bad_price"), ("a.csv", 2, "missing_id")]
    )


def test_refund_removes_top_customer_from_leaderboard(spark, deliver, output):
    customer_rows = [
        (1, "Ana", None),
        (2, "Bo", None),
        (3, None, None),
        (4, "Bo", None),
    ]
    customers = make_df(spark, customer_rows, CUSTOMERS)

    def run_batch(*amounts):
        orders = make_df(
            spark,
            [(0, customer_id, 1, 1, amount, None) for customer_id, amount in amounts],
            ORDERS,
        )
        deliver(
            orders,
            lambda feed, out: live_reports.start_top_customers(feed, customers, out, 2),
        )
        return output.read("leaderboard").drop("region").collect()

    assert_same_rows(
        run_batch((1, 9), (2, 2), (4, 3), (3, 5), (7, 99)),
        [("Ana", 9, 1), (None, 5, 2)],
    )
    assert_same_rows(run_batch((1, -8), (2, None)), [(None, 5, 1), ("Bo", 5, 1)])


def test_corrections_move_orders_between_regions(spark, deliver, output):
    customers = make_df(spark, [(1, "Ana", "North"), (2, "Bo", None)], CUSTOMERS)
    existing_orders = make_df(
        spark, [(1, 1, 1, 1, 10, None), (2, 2, 1, 1, 7, None)], ORDERS
    )

    def start_job(feed, out):
        return live_reports.start_corrected_region_revenue(
            feed, existing_orders, customers, out
        )

    def apply_corrections(*changes, failure=None):
        rows = [
            (seq, order_id, customer_id, 1, 1, amount, None)
            for seq, order_id, customer_id, amount in changes
        ]
        deliver(make_df(spark, rows, STAGED_ORDERS), start_job, failure)
        return (
            output.read("region_revenue")
            .select("region", "orders", "revenue")
            .collect()
        )

    assert_same_rows(
        apply_corrections((-5, 1, 2, 30), (6, None, 1, 1), failure="after"),
        [(None, 2, 37)],
    )
    assert_same_rows(
        apply_corrections((-5, 1, 2, 30), (-9, 1, 1, 99), (7, 2, 8, 7)), [(None, 1, 30)]
    )
    assert_same_rows(
        apply_corrections((8, 1, 2, None), (9, 3, 1, 4)),
        [(None, 1, None), ("North", 1, 4)],
    )


def test_late_orders_update_every_matching_sliding_window(spark, deliver, output):
    products = make_df(spark, [(1, "Pen", None, 1)], PRODUCTS)

    def start_job(feed, out):
        return live_reports.start_sliding_category_revenue(feed, products, out, days=2)

    deliver(
        make_df(spark, [(1, 1, 1, 1, 5, "2024-01-01"), (2, 1, 1, 1, 9, None)], ORDERS),
        start_job,
    )
    deliver(
        make_df(spark, [(3, 1, 1, 1, None, "2023-12-31")], ORDERS), start_job, "after"
    )
    assert_same_rows(
        plain_rows(output.read("sliding_revenue")),
        [
            (None, "2023-12-30", "2023-12-31", 1, None),
            (None, "2023-12-31", "2024-01-01", 2, 5),
            (None, "2024-01-01", "2024-01-02", 1, 5),
        ],
    )


def test_feed_quality(spark, deliver, output):
    first_batch = [
        make_record(0, "x"),
        make_record(0, "1", day="2023-09-17", quantity="two"),
    ]
    second_batch = [make_record(0, "1", day="2023-09-16"), make_record(-61, "2")]
    deliver(
        make_df(spark, first_batch, RAW_SALES), live_reports.start_feed_quality, "after"
    )
    deliver(make_df(spark, second_batch, RAW_SALES), live_reports.start_feed_quality)
    expected = [("2023-09-24", 3, 1, 1, 1, 0), ("2023-09-23", 1, 0, 0, 0, 1)]
    assert_same_rows(plain_rows(output.read("feed_quality")), expected)


def test_late_record_merges_two_visits(spark, deliver, output):
    def run_batch(*records):
        deliver(make_df(spark, records, RAW_SALES), visits.start_customer_visits)
        minute = timedelta(minutes=1)
        return sorted(
            (
                (v.visit_start - BASE_TIMESTAMP) / minute,
                (v.visit_end - BASE_TIMESTAMP) / minute,
                v.records,
                v.orders,
            )
            for v in visits.current_visits(output.read("visit_log")).collect()
        )

    initial_visits = run_batch(
        make_record(0, "1"),
        make_record(30, "2"),
        make_record(90, "1"),
        make_record(60, "3", name=None),
    )
    assert initial_visits == [(0, 30, 2, 2), (90, 90, 1, 1)]
    merged_visits = run_batch(make_record(60, "2"), make_record(120.001, "4"))
    assert merged_visits == [(0, 90, 4, 2), (120.001, 120.001, 1, 1)]


def test_visits_match_brute_force_for_out_of_order_records(spark, deliver, output):
    rng = random.Random(0)
    events = [
        (rng.randrange(1_500), str(rng.randrange(6)), customer)
        for customer in "AB" * 75
    ]
    for batch_index in range(3):
        records = [make_record(*event) for event in events[batch_index::3]]
        deliver(make_df(spark, records, RAW_SALES), visits.start_customer_visits)

    expected_visits = []
    for minute, order_id, customer in sorted(
        events, key=lambda event: (event[2], event[0])
    ):
        if (
            not expected_visits
            or expected_visits[-1][0] != customer
            or minute - expected_visits[-1][1][-1] > 30
        ):
            expected_visits.append((customer, [], set()))
        expected_visits[-1][1].append(minute)
        expected_visits[-1][2].add(order_id)
    actual = (
        visits.current_visits(output.read("visit_log"))
        .drop("region", "visit_end")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (
                customer,
                BASE_TIMESTAMP + timedelta(minutes=offsets[0]),
                len(offsets),
                len(ids),
            )
            for customer, offsets, ids in expected_visits
        ],
    )


def test_later_batches_do_not_reaggregate_open_visit(
    spark, deliver, output, monkeypatch
):
    input_row_counts = []
    aggregate_visits = visits._visits

    def aggregate_visits_spy(partial_visits, new_records, seen_orders):
        input_row_counts.append(new_records.count() + seen_orders.count())
        return aggregate_visits(partial_visits, new_records, seen_orders)

    monkeypatch.setattr(visits, "_visits", aggregate_visits_spy)
    for start_id in (0, 100, 200):
        records = [
            make_record(order_id / 10, str(order_id))
            for order_id in range(start_id, start_id + 101)
        ]
        deliver(make_df(spark, records, RAW_SALES), visits.start_customer_visits)
    visit = visits.current_visits(output.read("visit_log")).first()
    assert (visit.records, visit.orders, input_row_counts) == (
        303,
        301,
        [101, 102, 102],
    )


def test_spend_log_appends_only_customers_in_batch(spark, deliver, output):
    customers = make_df(spark, [(n, f"c{n}", None) for n in range(50)], CUSTOMERS)
    for customer_ids in (range(50), [7, 7]):
        orders = make_df(
            spark,
            [
                (0, customer_id, 1, 1, 40 + customer_id, None)
                for customer_id in customer_ids
            ],
            ORDERS,
        )
        deliver(
            orders,
            lambda feed, out: live_reports.start_top_customers(feed, customers, out, 2),
        )
    assert output.read("spend_log").count() == 51
    leaderboard = output.read("leaderboard").collect()
    assert_same_rows(leaderboard, [(None, "c7", 141, 1), (None, "c49", 89, 2)])


def test_files_are_ingested_regardless_of_age_or_name(spark, output, tmp_path):
    feed_dir = tmp_path / "feed"
    inbox = tmp_path / "inbox"
    year_ago = time.time() - 365 * 86_400
    inbox.mkdir()
    landing_store = StarStore(spark, str(tmp_path / "landing"))
    for names, mtime in ((["a.csv"], time.time()), (["b.csv", "_c.csv"], year_ago)):
        make_df(spark, [make_record(0, "1")], RAW_SALES).write.parquet(
            str(feed_dir / names[0])
        )
        for name in names:
            (inbox / name).write_text(
                "order_id,order_date,unit_price\n1,2024-01-01,2\n"
            )
        for path in [
            *(feed_dir / names[0]).iterdir(),
            *(inbox / name for name in names),
        ]:
            os.utime(path, (mtime, mtime))
        feed = read_feed(spark, str(feed_dir), RAW_SALES)
        live_reports.start_feed_quality(feed, output).awaitTermination()
        ingest.start_csv_ingest(str(inbox), landing_store).awaitTermination()
    assert output.read("feed_quality").first().records == 2
    landed = landing_store.read("landed").select("file_name").collect()
    assert_same_rows(landed, [("a.csv",), ("b.csv",), ("_c.csv",)])


def test_data_directory_and_manifest_counts_stay_bounded(spark, output, tmp_path):
    numbers = spark.range(20, numPartitions=20)
    numbers.write.parquet(str(tmp_path / "feed"))
    feed = read_feed(spark, str(tmp_path / "feed"), numbers.schema, files_per_batch=1)
    schemas = {"numbers": numbers.schema}
    query = start(
        "copy", feed, output, schemas, lambda df, _: Changes(append={"numbers": df})
    )
    query.awaitTermination()
    assert_same_rows(output.read("numbers").collect(), numbers.collect())
    assert len(list((tmp_path / "output" / "numbers").iterdir())) <= 8
    assert len(list((tmp_path / "output" / "_manifests").glob("*.json"))) <= 3


def test_running_job_ingests_new_files_and_preserves_session_config(
    spark, output, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    feed = read_feed(spark, str(feed_dir), RAW_SALES, files_per_batch=1)
    query = live_reports.start_feed_quality(feed, output, interval="100 milliseconds")
    try:
        assert output.read("feed_quality").isEmpty()
        make_df(spark, [make_record(0, "1")], RAW_SALES).coalesce(1).write.parquet(
            str(feed_dir / "first")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert output.read("feed_quality").agg(F.sum("records")).first()[0] == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
