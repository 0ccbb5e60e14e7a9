import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import functions as F

from tastemap.entities import PRODUCTS, PURCHASE_COLUMNS, TRANSACTIONS
from tastemap.model import Model, SkipGram, TrainingMetadata, UserTable
from tastemap.operators.histories import entries, merge_history_chunks
from tastemap.operators.messages import decode, decode_purchases
from tastemap.operators.pooling import compute_user_vectors
from tastemap.plans import catalog_sql, maintenance_sql, users_sql
from tastemap.plans.catalog import Catalog
from tastemap.plans.maintenance import compact_purchases, split_deliveries
from tastemap.plans.recommendations import recommend_stored
from tastemap.plans.users import LiveUsers
from tastemap.sources.buckets import BucketedLookupTable
from tastemap.sources.files import CommitLog
from tastemap.sources.landed import load_history
from tastemap.sources.models import (
    ModelNotFound,
    ModelStore,
    load_model,
    load_users,
    save_model,
    save_users,
)
from tastemap.sources.purchase_log import PurchaseLog
from tastemap.sources.scratch import materialize, scratch_folder, scratch_scope
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import Delivery, VersionedTable
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows, sql_rows


def with_injected_failure(df):
    """Return ``df`` with a filter that raises a simulated storage error when evaluated."""
    return df.where(
        F.when(
            F.xxhash64(df.columns[0]) != 0, F.raise_error("storage is gone")
        ).isNull()
    )


@pytest.fixture
def shop(spark, odd_dir):
    return Shop(spark, odd_dir)


@pytest.fixture
def pairs(spark):
    return lambda rows: spark.createDataFrame(rows, "key bigint, value bigint")


def test_commit_log_finds_latest_version_and_rejects_conflicting_commit(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(1, 20):
        log.append(version, {"n": version})
        assert (
            log.latest()
            == CommitLog(spark, str(tmp_path)).latest()
            == (version, {"n": version})
        )
    with pytest.raises(FileExistsError):
        log.append(19, {})


def test_key_lookup_scan_size_stays_bounded_as_table_grows(
    spark, tmp_path, pairs, tight_limits
):
    def count_scanned_rows(size):
        table = VersionedTable(
            spark, f"{tmp_path}/{size}", "key bigint, value bigint", key=["key"]
        )
        table.upsert(pairs([(key, 0) for key in range(size)]))
        table.upsert(
            pairs([(key, 1) for key in range(2, size, 3)]), cleared=pairs([(1, 0)])
        )
        actual = table.read_keys(
            spark.createDataFrame([(0,), (1,), (2,), (-5,)], "key int")
        )
        assert_same_rows(actual, [(0, 0), (2, 1)])
        return sum(
            pq.read_metadata(unquote(file)).num_rows for file in actual.inputFiles()
        )

    assert count_scanned_rows(1_000) < 2 * count_scanned_rows(100)


def test_bucketed_lookup_handles_empty_partial_and_full_key_sets(pairs, tight_limits):
    rows = [(key, -key) for key in range(100)]
    lookup = BucketedLookupTable(pairs(rows), "key")
    for expected in ([], rows[:2], rows):
        assert_same_rows(lookup.read_keys(pairs(expected * 2)), expected)


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, pairs):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value bigint", key=["key"]
    )
    rng, expected = random.Random(0), {}
    for batch_id in range(10):
        rows = [(rng.randrange(30), batch_id * 10 + i) for i in range(6)]
        deleted_keys = rng.sample(range(30), 3)
        table.upsert(pairs(rows), cleared=pairs([(key, 0) for key in deleted_keys]))
        expected |= {
            key: [row for row in rows if row[0] == key]
            for key in deleted_keys + [key for key, _ in rows]
        }
    assert_same_rows(table.read(), sum(expected.values(), []))
    assert len(table.live_folders()) == 3


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), "key bigint, value bigint")
    table.append(pairs([(1, 1)]), Delivery("a", 0))
    snapshot = table.read()
    table.append(pairs([(1, 1)]), Delivery("a", 0))
    with pytest.raises(Exception, match="storage is gone"):
        table.append(with_injected_failure(pairs([(2, 2)])), Delivery("b", 0))
    assert collect_rows(table.read()) == [(1, 1)]
    table.append(pairs([(2, 2)]), Delivery("b", 0))
    assert_same_rows(table.read(), [(1, 1), (2, 2)])
    assert collect_rows(snapshot) == [(1, 1)]


def test_merging_replayed_batches_does_not_duplicate_purchases(spark, shop, tmp_path):
    log = PurchaseLog(spark, str(tmp_path))
    log.merge(shop.landed(TRANSACTIONS))
    first, second = split_deliveries(shop.messages(TRANSACTIONS))
    for batch in (first, first, second, first):
        log.merge(decode(batch, TRANSACTIONS, keep=["arrived_at"]))
    assert_matches_sql(log.read(), shop.folder, maintenance_sql.MERGE_NEW_PURCHASES)


def test_stale_batch_does_not_overwrite_catalog(spark, shop, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    catalog.create(shop.landed(PRODUCTS))
    first, second = split_deliveries(shop.messages(PRODUCTS))
    for batch in (second, first, second):
        catalog.merge(batch)
    assert_matches_sql(catalog.read(), shop.folder, catalog_sql.UPSERT_CATALOG)


def test_purchases_are_applied_to_user_table_exactly_once(spark, shop, tmp_path):
    users = LiveUsers(spark, str(tmp_path))
    users.create(shop.users)
    first, second = split_deliveries(shop.messages(TRANSACTIONS))
    for batch in (first, first.union(second), second):
        users.add(decode_purchases(batch), shop.model)
    expected = sql_rows(shop.folder, users_sql.UPSERT_USER_VECTORS)
    assert_same_rows(
        users.read().vectors.drop("action"),
        [(user, count, list(v)) for user, _, count, *v in expected],
    )


def test_recompaction_overwrites_only_affected_day_partitions(spark, shop, tmp_path):
    load_history(shop.landed(TRANSACTIONS).repartition(5), f"{tmp_path}/all")
    load_history(
        shop.landed(TRANSACTIONS).where("timestamp LIKE '2024-04-15 %'"),
        f"{tmp_path}/one_day",
    )
    compact_purchases(spark, f"{tmp_path}/all", f"{tmp_path}/table")
    assert len(list(tmp_path.glob("table/data/*/day=2024-04-15/*.parquet"))) == 1
    assert_same_rows(
        compact_purchases(spark, f"{tmp_path}/one_day", f"{tmp_path}/table").select(
            *PURCHASE_COLUMNS
        ),
        shop.purchases,
    )


def test_model_round_trip_preserves_vectors_and_parameters(spark, shop, tmp_path):
    config = SkipGram(
        window=2, negatives=7, shard_purchases=9, max_batch_step=0.1, seed=-3
    )
    model = Model(
        shop.model.vectors,
        config,
        TrainingMetadata("by hand", purchases=40, steps=2, shards=3),
    )
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.settings, loaded.training) == (model.settings, model.training)
    assert_same_rows(loaded.vectors, model.vectors, tolerance=0)


def test_missing_model_raises_descriptive_error(spark, shop, tmp_path):
    with pytest.raises(ModelNotFound, match="Cannot load a model from .*nowhere"):
        recommend_stored(spark, f"{tmp_path}/nowhere", shop.path("stored_user_vectors"))
    with pytest.raises(ModelNotFound, match="Nothing has been published"):
        ModelStore(spark, str(tmp_path)).release()


def test_user_table_round_trips_with_bounded_json_line_length(spark, shop, tmp_path):
    save_users(shop.users, f"{tmp_path}/users")
    loaded = load_users(spark, f"{tmp_path}/users")
    assert_same_rows(loaded.vectors, shop.users.vectors, tolerance=0)
    expected_sql = (
        "SELECT user_id, buyed_products, len(buyed_products) FROM stored_user_vectors"
    )
    assert_same_rows(
        merge_history_chunks(loaded.histories), sql_rows(shop.folder, expected_sql)
    )
    records = [
        json.loads(line)
        for file in tmp_path.glob("users/*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert max(len(record.get("products", [])) for record in records) == 1_000


def test_mllib_loads_saved_model_and_produces_same_user_vectors(spark, shop, tmp_path):
    save_model(shop.model, str(tmp_path))
    pooled = Word2VecModel.load(str(tmp_path)).transform(
        merge_history_chunks(shop.users.histories)
    )
    expected = [
        (row.user_id, row.vector.toArray().tolist()) for row in pooled.collect()
    ]
    assert_same_rows(
        compute_user_vectors(entries(shop.users.histories), shop.model).select(
            "user_id", "vector"
        ),
        expected,
        1e-6,
    )


def test_retention_keeps_current_pinned_and_other_publishers_runs(
    spark, shop, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    for publisher in (ModelStore(spark, str(tmp_path)), store, store, store):
        publisher.publish(shop.model, shop.users)
    with store.hold(2) as pinned:
        store.retire(keep=1)
        assert (
            store.runs() == [1, 2, 4]
            and pinned.users.vectors.count() == shop.users.vectors.count()
        )
    store.retire(keep=1)
    assert store.runs() == [1, 4] and len(list((tmp_path / "runs").iterdir())) == 2
    with pytest.raises(ModelNotFound, match="was retired"):
        store.release(3)
    with pytest.raises(ValueError, match="must be kept"):
        store.retire(keep=0)


def test_failed_publish_is_not_visible_to_readers(spark, shop, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    small_model = Model(shop.model.vectors.where("product_id = 2"), SkipGram())
    store.publish(shop.model, shop.users)
    with pytest.raises(Exception, match="storage is gone"):
        store.publish(
            small_model,
            UserTable(with_injected_failure(shop.users.vectors), shop.users.histories),
        )
    assert (store.release().run, store.release().model.vectors.count()) == (
        1,
        shop.model.vectors.count(),
    )
    assert store.publish(small_model, shop.users).run == 2
    assert store.release().model.vectors.count() == 1
    assert store.release(1).model.vectors.count() == shop.model.vectors.count()


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_dir = Path(scratch_folder(spark, "test").removeprefix("file:"))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize(("stored", "changed"), [(50, 3), (3, 50)])
def test_reads_merge_bucketed_and_unbucketed_commits(
    spark, tmp_path, tight_limits, stored, changed
):
    table = VersionedTable(spark, str(tmp_path), "id bigint, state string", key=["id"])
    table.replace(spark.range(stored).withColumn("state", F.lit("old")))
    table.upsert(spark.range(changed).withColumn("state", F.lit("new")))
    expected = [(key, "new" if key < changed else "old") for key in range(50)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read_keys(spark.range(2, 4)), expected[2:4])
