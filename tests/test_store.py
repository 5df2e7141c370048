"""Tests for commits, loads and incremental updates, including crash recovery and idempotency."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.plans import incremental, refresh
from starmart.schemas import ORDERS, STAGED_ORDERS, STAR_SCHEMAS
from starmart.sources.scratch import materialise, scratch_scope, shared_folder
from starmart.sources.store import LoadRefusedError, StarStore
from starmart.sources.table_set import Changes, ConcurrentWriteError
from starmart.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.frames import make_df, plain_rows, make_star

JANUARY_ORDER = (1, 1, 1, 1, 10, "2024-01-05")
FEBRUARY_ORDER = (2, 9, None, 2, 20, "2024-02-05")


class JobKilledError(BaseException):
    """Simulate a killed job. Extends BaseException so that error handlers cannot clean up."""


def stop(*_):
    raise JobKilledError


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def store(spark, tmp_path) -> StarStore:
    """Return a store with two orders in separate files, at a path that needs URI escaping."""
    store = StarStore(spark, str(tmp_path / "the store"))
    store.load(
        make_star(spark, [(1, "Ana", "North")], [(1, "Pen", None, 10)], [JANUARY_ORDER])
    )
    store.save(Changes(append={"orders": make_df(spark, [FEBRUARY_ORDER], ORDERS)}))
    return store


class TestLoading:
    def test_create_schema_resets_store_to_empty_typed_tables(self, store):
        assert store.is_ready() and store.order_rows() == 2
        store.create_schema()
        assert not store.is_ready() and store.order_rows() == 0
        assert {
            name: df.schema for name, df in store.star().by_name().items()
        } == STAR_SCHEMAS

    def test_readiness_check_does_not_raise_or_create_files(
        self, spark, store, tmp_path
    ):
        missing_store = StarStore(spark, str(tmp_path / "missing"))
        assert not missing_store.is_ready() and missing_store.order_rows() is None
        assert not (tmp_path / "missing").exists()
        # Simulate corrupt data files and manifests.
        for pattern in ("orders/*/*.parquet", "_manifests/*.json"):
            for path in to_local_path(store.folder).glob(pattern):
                path.write_bytes(b"\xff not readable")
            assert not store.is_ready() and store.order_rows() is None

    def test_primary_key_violation_rejects_entire_load(self, spark, store):
        before = store.snapshot()
        orders = [(key, *JANUARY_ORDER[1:]) for key in (1, 3, 3, None, 4)]
        with pytest.raises(LoadRefusedError) as exc_info:
            store.load(make_star(spark, [(2, "Bo", None)], [], orders))
        assert exc_info.value.audits == {
            "customers": (1, 0),
            "products": (0, 0),
            "orders": (5, 4),
        }
        assert store.snapshot() == before and store.unused_folders() == []

    def test_columns_are_matched_by_name(self, spark, store):
        order = (3, 4, 5, 6, 7, None)
        batch = make_star(spark, orders=[order])
        store.load(batch._replace(orders=batch.orders.select(*reversed(ORDERS.names))))
        assert_same_rows(
            plain_rows(store.read("orders")), [JANUARY_ORDER, FEBRUARY_ORDER, order]
        )

    def test_rejected_replace_rolls_back(self, spark, store):
        before = store.snapshot()
        with pytest.raises(LoadRefusedError):
            store.replace(make_star(spark, orders=[JANUARY_ORDER, JANUARY_ORDER]))
        assert store.snapshot().tables == before.tables

    def test_interrupted_refresh_is_detected_and_rerun(
        self, spark, store, odd_tables, monkeypatch
    ):
        raw_df = Tables(spark, odd_tables).raw_sales
        original_write = store.write
        monkeypatch.setattr(
            store,
            "write",
            lambda name, df: stop() if name == "orders" else original_write(name, df),
        )
        with pytest.raises(JobKilledError):
            refresh.refresh_from_records(raw_df, store)
        assert all(table.isEmpty() for table in store.star())
        summary = refresh.refresh_if_not_ready(
            spark, lambda: raw_df, store.folder
        ).first()
        assert not summary.was_ready and store.is_ready()
        assert summary.customers == store.read("customers").count()
        assert store.unused_folders() == []

    @pytest.mark.parametrize("damage", [b"", b"[]"])
    def test_replace_rebuilds_store_with_corrupt_manifest(self, spark, store, damage):
        # Simulate a corrupt manifest.
        (to_local_path(store.folder) / "_manifests" / "000000000003.json").write_bytes(
            damage
        )
        assert not store.is_ready()
        store.replace(make_star(spark, orders=[JANUARY_ORDER]))
        assert plain_rows(store.read("orders")) == [JANUARY_ORDER]

    def test_replace_deletes_old_managed_data_but_keeps_external_data(
        self, spark, store, tmp_path
    ):
        managed_paths = [
            to_local_path(path) for path in store.snapshot().tables["orders"].paths
        ]
        external_path = to_local_path(store.folder) / "orders" / ("a" * 32)
        make_df(spark, [JANUARY_ORDER], ORDERS).write.parquet(str(external_path))
        store.adopt({"orders": str(external_path)})
        store.replace(make_star(spark, orders=[FEBRUARY_ORDER]))
        assert not any(path.exists() for path in managed_paths)
        assert plain_rows(spark.read.parquet(str(external_path))) == [JANUARY_ORDER]


class TestCommits:
    def test_reader_snapshot_is_isolated_from_later_commits(self, store):
        star = store.star()
        store.create_schema()
        assert star.orders.count() == 2

    def test_commit_on_stale_snapshot_is_rejected(self, store):
        stale_snapshot = store.snapshot()
        current_snapshot = store.create_schema()
        with pytest.raises(ConcurrentWriteError):
            store.commit(stale_snapshot, {})
        assert store.snapshot() == current_snapshot

    def test_copied_directory_is_independent_store(self, spark, store, tmp_path):
        shutil.copytree(to_local_path(store.folder), tmp_path / "copy")
        orders_df = StarStore(spark, str(tmp_path / "copy")).read("orders")
        assert orders_df.count() == 2 and all(
            "/copy/" in uri for uri in orders_df.inputFiles()
        )

    def test_compaction_merges_rows_into_one_directory(self, store):
        assert len(store.compact("orders", "order_id").tables["orders"].paths) == 1
        assert_same_rows(
            plain_rows(store.read("orders")), [JANUARY_ORDER, FEBRUARY_ORDER]
        )

    def test_superseded_directories_are_listed_but_not_removed(self, store):
        assert store.unused_folders() == []
        paths = [
            path for table in store.snapshot().tables.values() for path in table.paths
        ]
        store.create_schema()
        assert sorted(store.unused_folders()) == sorted(paths)

    def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(self, spark):
        unscoped_df = materialise(spark.range(3))
        with scratch_scope(spark):
            scoped_path = to_local_path(materialise(spark.range(3)).inputFiles()[0])
            assert scoped_path.exists()
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert not scoped_path.exists() and unscoped_df.count() == 3

    def test_cluster_does_not_fall_back_to_local_directory(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestIncrementalChanges:
    MOVED = (1, None, 1, 5, 50, "2024-03-01")
    NEW = (3, 1, 1, 1, None, None)

    @pytest.fixture
    def staged(self, spark):
        versions = [
            (7, *self.MOVED),
            (2, *JANUARY_ORDER),
            (7, *self.MOVED),
            (3, *self.NEW),
        ]
        return make_df(
            spark,
            [*versions, (4, *FEBRUARY_ORDER), (5, None, *JANUARY_ORDER[1:])],
            STAGED_ORDERS,
        )

    def test_append_skips_existing_orders(self, store, staged):
        for _ in range(2):
            incremental.append_new_orders(staged, store)
            assert_same_rows(
                plain_rows(store.read("orders")),
                [JANUARY_ORDER, FEBRUARY_ORDER, self.NEW],
            )

    def test_upsert_rewrites_only_affected_files(self, store, staged):
        def get_february_file():
            return (
                store.read("orders")
                .filter("order_id = 2")
                .select("_metadata.file_path")
                .first()
            )

        original_file = get_february_file()
        for actions in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
            incremental.upsert_orders(staged, store)
            assert_same_rows(
                plain_rows(store.read("orders")), [self.MOVED, FEBRUARY_ORDER, self.NEW]
            )
            assert_same_rows(
                store.read(incremental.UPSERT_LOG).collect(), enumerate(actions, 1)
            )
            quarantined_df = store.read(incremental.UPSERT_QUARANTINE)
            assert plain_rows(quarantined_df) == [(5, None, *JANUARY_ORDER[1:])]
        assert get_february_file() == original_file
        assert not any(
            original_file[0].split("/")[-2] in path for path in store.unused_folders()
        )

    def test_upsert_of_contiguous_ids_rewrites_one_file(
        self, spark, store, as_if_large
    ):
        unsorted_orders = [(i * 37 % 400, *JANUARY_ORDER[1:]) for i in range(400)]
        store.replace(make_star(spark, orders=unsorted_orders))
        original_files = set(store.read("orders").inputFiles())
        batch_df = make_df(
            spark, [(1, key, *FEBRUARY_ORDER[1:]) for key in range(20)], STAGED_ORDERS
        )
        upserted_df = incremental.upsert_orders(batch_df, store).read("orders")
        assert (
            len(original_files) > 2
            and len(original_files - set(upserted_df.inputFiles())) == 1
        )
        on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
            f"{store.folder}/orders"
        )
        assert on_disk_df.count() == upserted_df.count() == 400

    def test_upsert_populates_empty_store(self, store, staged):
        store.create_schema()
        incremental.upsert_orders(staged, store)
        assert_same_rows(
            plain_rows(store.read("orders")), [self.MOVED, FEBRUARY_ORDER, self.NEW]
        )

    def test_external_partitioned_table_requires_compaction_before_upsert(
        self, spark, store, staged, tmp_path
    ):
        partitioned_dir = str(tmp_path / "by day")
        make_df(spark, [JANUARY_ORDER, FEBRUARY_ORDER], ORDERS).write.parquet(
            partitioned_dir, partitionBy="order_date"
        )
        store.adopt({"orders": partitioned_dir})
        with pytest.raises(ValueError, match="partition folder"):
            incremental.upsert_orders(staged, store)
        store.compact("orders", "order_id")
        incremental.upsert_orders(staged, store)
        assert_same_rows(
            plain_rows(store.read("orders")), [self.MOVED, FEBRUARY_ORDER, self.NEW]
        )

    def test_interrupted_upsert_leaves_orders_unchanged(
        self, store, staged, monkeypatch
    ):
        monkeypatch.setattr(store, "commit", stop)
        with pytest.raises(JobKilledError):
            incremental.upsert_orders(staged, store)
        assert_same_rows(
            plain_rows(store.read("orders")), [JANUARY_ORDER, FEBRUARY_ORDER]
        )

    def test_monthly_restatement_is_idempotent(self, spark, store, staged):
        assert_same_rows(
            incremental.restate_months(staged, store).collect(),
            [
                (None, 0, 0, 1, 0, True),
                ("2024-01", 1, 10, 0, 0, True),
                ("2024-02", 1, 20, 1, 20, False),
                ("2024-03", 0, 0, 1, 50, True),
            ],
        )
        assert incremental.restate_months(staged, store).filter("changed").isEmpty()

        store.load(make_star(spark, orders=[(8, 1, 1, 1, 5, "2024-02-06")]))
        february_df = incremental.restate_months(staged, store).filter(
            "month = '2024-02'"
        )
        assert_same_rows(february_df.collect(), [("2024-02", 2, 25, 2, 25, False)])

    def test_incremental_load_is_idempotent(self, spark, odd_tables):
        tables = Tables(spark, odd_tables)
        store = tables.scratch_store()
        first_load, second_load = (
            incremental.incremental_load(tables.raw_sales, store) for _ in range(2)
        )
        for name in STAR_SCHEMAS:
            assert not first_load.flag_new(name).filter("is_new").isEmpty()
            assert second_load.flag_new(name).filter("is_new").isEmpty()
