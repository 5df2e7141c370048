"""End-to-end tests from CSV to reports, using twelve records with hand-calculated results.

The data is synthetic. Order 1 has a duplicate with different values, the first record for order 4
is invalid, order 7 has null attributes, March has no orders and April revenue sums to zero.
"""

import pytest

from starmart.cli import main
from starmart.etl.cleaning import CleaningRules
from starmart.plans import publish, refresh
from starmart.quality.exports import ExportsRefusedError
from starmart.reports import headline, totals
from starmart.sources import published
from starmart.sources.store import StarStore
from tests.comparison import assert_same_rows
from tests.frames import plain_rows

HEADER = "order_id,order_date,customer_name,region,product_name,category,unit_price,quantity\n"
RECORDS = """\
1,2024-01-05,Zoe,north,Pen,Office,10,2
2,2024-01-20,Ben,"  SOUTH ",Desk,Furniture,100,
2,2024-01-20,Ben,"  SOUTH ",Desk,Furniture,100,
3,2024-02-03,Zoe,North,Pen,Office,12,2.7
1,2024-02-04,Eve,West,Lamp,Furniture,50,9
4,2024-02-30,Eve,West,Lamp,Furniture,50,1
4,2024-02-10,Zoe,north-east,Desk,Furniture,100,abc
5,2024-02-11,Eve,West,Lamp,Furniture,oops,1
,2024-02-12,Eve,West,Lamp,Furniture,50,1
6,2024-04-01,Ben,South,Pen,Office,10,0
7,2024-05-09,,West,Mug,,8,5
8,2024-05-10,Cal,NA,Pen,Office,10,-1
"""

EXPECTED_TABLES = {
    "customers": [
        (1, "Zoe", "North"),
        (2, "Ben", "South"),
        (3, "Zoe", "North-East"),
        (4, None, "West"),
        (5, "Cal", None),
    ],
    "products": [
        (1, "Pen", "Office", 10),
        (2, "Desk", "Furniture", 100),
        (3, "Pen", "Office", 12),
        (4, "Mug", None, 8),
    ],
    "orders": [
        (1, 1, 1, 2, 20, "2024-01-05"),
        (2, 2, 2, 1, 100, "2024-01-20"),
        (3, 1, 3, 2, 24, "2024-02-03"),
        (4, 3, 2, 1, 100, "2024-02-10"),
        (6, 2, 1, 0, 0, "2024-04-01"),
        (7, 4, 4, 5, 40, "2024-05-09"),
        (8, 5, 1, -1, -10, "2024-05-10"),
    ],
}

EXPECTED_REPORTS = {
    "overview_metrics": [(274, 7, 5, 274 / 7)],
    "monthly_revenue": [
        ("2024-01", 120, 120),
        ("2024-02", 124, 244),
        ("2024-04", 0, 244),
        ("2024-05", 30, 274),
    ],
    "revenue_growth": [
        ("2024-01", 120, None, None),
        ("2024-02", 124, 120, 3.3),
        ("2024-04", 0, 124, -100.0),
        ("2024-05", 30, 0, None),
    ],
    "top_products": [
        ("Desk", "Furniture", 2, 200),
        ("Mug", None, 5, 40),
        ("Pen", "Office", 3, 34),
    ],
    "revenue_by_region": [
        ("North-East", 1, 100),
        ("South", 2, 100),
        ("North", 2, 44),
        ("West", 1, 40),
        (None, 1, -10),
    ],
    "revenue_by_category": [("Furniture", 200), (None, 40), ("Office", 34)],
    "top_customers": [
        ("Ben", "South", 100, 1),
        ("Zoe", "North-East", 100, 1),
        ("Zoe", "North", 44, 3),
        (None, "West", 40, 4),
        ("Cal", None, -10, 5),
    ],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "sales.csv").write_text(HEADER + RECORDS)
    return str(export_dir)


@pytest.fixture(scope="module")
def store(spark, exports, tmp_path_factory) -> StarStore:
    store_dir = str(tmp_path_factory.mktemp("store"))
    for _ in range(2):
        summary = refresh.full_refresh(spark, exports, store_dir)
        assert_same_rows(
            summary.collect(), [(5, 4, *EXPECTED_REPORTS["overview_metrics"][0])]
        )
    return StarStore(spark, store_dir)


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_tables_match_expected_rows(store, name):
    assert_same_rows(plain_rows(store.read(name)), EXPECTED_TABLES[name])


def test_published_reports_overwrite_previous_run(spark, store, tmp_path):
    publish.publish_reports(spark, store.folder, str(tmp_path), limit=1)
    publish.publish_reports(spark, store.folder, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(EXPECTED_REPORTS)
    for name, expected in EXPECTED_REPORTS.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}").collect(), expected, ordered=True
        )


@pytest.mark.usefixtures("as_if_large")
def test_large_report_is_numbered_without_row_number_window(
    spark, store, tmp_path, capsys
):
    report = publish.publish_reports(spark, store.folder, str(tmp_path), limit=-1)[
        "top_customers"
    ]
    stacked = publish.stack_reports({"all": report}).filter("measure = 'total_spend'")
    expected = [
        (position, *row[:2])
        for position, row in enumerate(EXPECTED_REPORTS["top_customers"], 1)
    ]
    assert_same_rows(
        stacked.select("position", "label", "sublabel").collect(), expected
    )
    stacked.explain()
    assert len(report.inputFiles()) > 1 and "row_number" not in capsys.readouterr().out


def test_export_supersedes_previous_exports_and_rejects_unmanaged_folders(
    spark, store, tmp_path, monkeypatch
):
    publish.export_flat_orders(store.star(), str(tmp_path))
    monkeypatch.setattr(published, "_THIS_RUN", "_published_by_a_later_application")
    for _ in range(2):
        publish.export_flat_orders(store.star(), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/flat_orders").count() == len(
        EXPECTED_TABLES["orders"]
    )
    assert len(published.superseded_folders(spark, str(tmp_path))) == 1

    (tmp_path / "other" / "flat_orders").mkdir(parents=True)
    with pytest.raises(published.ForeignFolderError):
        publish.export_flat_orders(store.star(), str(tmp_path / "other"))


def test_strict_load_requires_multi_line_flag_for_quoted_newlines(spark, tmp_path):
    names = ["Zoe", '"Ben\nBold"', "Cal"]
    csv_path = tmp_path / "a.csv"
    store_dir = str(tmp_path / "store")
    records = (
        f"{n},2024-01-05,{name},north,Pen,Office,10,2\n" for n, name in enumerate(names)
    )
    csv_path.write_text(HEADER + "".join(records))
    assert main(["refresh", str(csv_path), store_dir, "--strict"]) == 1
    assert main(["refresh", str(csv_path), store_dir, "--strict", "--multi-line"]) == 0
    assert StarStore(spark, store_dir).order_rows() == 3


@pytest.mark.parametrize(("limit", "rows"), [(1, 1), (0, 0), (-1, None)])
def test_top_n_reports_respect_limit(store, limit, rows):
    customers, products, orders = store.star()
    top_customers = headline.top_customers(totals.by_customer(orders), customers, limit)
    top_products = headline.top_products(totals.by_product(orders), products, limit)
    assert_same_rows(
        top_customers.collect(), EXPECTED_REPORTS["top_customers"][:rows], ordered=True
    )
    assert_same_rows(
        top_products.collect(), EXPECTED_REPORTS["top_products"][:rows], ordered=True
    )


@pytest.mark.parametrize(
    ("rules", "region"),
    [
        (CleaningRules(missing_region="Unknown"), "Unknown"),
        (CleaningRules(missing_tokens=()), "Na"),
    ],
)
def test_custom_cleaning_rules_for_missing_region(spark, exports, rules, region):
    customers = refresh.run_etl(spark, exports, rules).customers
    assert_same_rows(
        customers.collect(), [*EXPECTED_TABLES["customers"][:-1], (5, "Cal", region)]
    )


def test_missing_or_invalid_input_leaves_store_unchanged(spark, store, tmp_path):
    initial_snapshot = store.snapshot()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.full_refresh(spark, str(tmp_path / "absent"), store.folder)
    (tmp_path / "bad.csv").write_text(
        HEADER + "A7,2024-01-05,Zoe,north,Pen,Office,10,2\n"
    )
    with pytest.raises(ExportsRefusedError, match="bad.csv"):
        refresh.full_refresh(spark, str(tmp_path), store.folder, strict=True)
    assert store.snapshot() == initial_snapshot


def test_input_is_not_read_when_store_is_ready(spark, store):
    metrics = refresh.refresh_if_not_ready(
        spark, lambda: pytest.fail("input read"), store.folder
    )
    assert_same_rows(
        metrics.collect(), [(True, *EXPECTED_REPORTS["overview_metrics"][0])]
    )


def test_header_only_csv_produces_empty_store(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(HEADER)
    summary = refresh.full_refresh(
        spark, str(tmp_path / "sales.csv"), str(tmp_path / "store")
    )
    assert_same_rows(summary.collect(), [(0, 0, None, 0, 0, None)])
    assert not StarStore(spark, str(tmp_path / "store")).is_ready()


def test_cli_commands_on_csv_input(spark, exports, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    incremental_csv = tmp_path / "later.csv"
    incremental_csv.write_text(HEADER + "9,01/06/2024,Dee,east,Pen,Office,10,3\n")
    assert main(["status", store_dir]) == 1
    assert main(["load", exports, store_dir]) == 1
    assert main(["validate", exports]) == 0
    assert main(["refresh", exports, store_dir, "--strict"]) == 0
    assert (
        main(["load", str(incremental_csv), store_dir, "--date-format", "dd/MM/yyyy"])
        == 0
    )
    assert main(["status", store_dir]) == 0
    assert "304.0" in capsys.readouterr().out

    assert main(["export", store_dir, str(tmp_path / "flat")]) == 0
    june_orders = spark.read.parquet(f"{capsys.readouterr().out.strip()}/month=2024-06")
    assert plain_rows(june_orders) == [
        (9, "2024-06-01", "Dee", "East", "Pen", "Office", 10, 3, 30)
    ]


def test_cli_commands_on_parquet_input(spark, odd_tables, tmp_path, capsys):
    store_dir, feed_dir, result_dir = (
        str(tmp_path / name) for name in ("store", "feed", "result")
    )
    spark.read.parquet(f"{odd_tables}/raw_sales.parquet").write.parquet(feed_dir)
    assert main(["follow", feed_dir, store_dir]) == 0
    assert main(["upsert", f"{odd_tables}/staged_orders.parquet", store_dir]) == 0
    order_count = StarStore(spark, store_dir).order_rows()
    assert (
        main(["compact", store_dir]) == 0
        and StarStore(spark, store_dir).order_rows() == order_count
    )
    capsys.readouterr()
    orphaned_dir = tmp_path / "store" / "orders" / ("0" * 32)
    orphaned_dir.mkdir()
    assert main(["unused", store_dir]) == 0
    assert capsys.readouterr().out.split() == [f"file:{orphaned_dir}"]

    args = ["query", "overview_metrics", odd_tables, "--output", result_dir]
    assert (
        main(args) == 0 and spark.read.parquet(result_dir).first().total_orders == 700
    )
    assert main(args) == 1 and "PATH_ALREADY_EXISTS" in capsys.readouterr().err
