"""Streaming job results are invariant to batch size, input order, restarts and batch replays."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tastemap.entities import ENTITIES, PURCHASE_COLUMNS, TRANSACTIONS, USERS
from tastemap.functions.vectors import vector_to_columns
from tastemap.operators.messages import decode_purchases
from tastemap.operators.visits import with_purchase_time
from tastemap.plans.common_sql import DECODED
from tastemap.sources.shop import Shop
from tastemap.sources.versioned import VersionedTable
from tastemap.streaming import (
    monitoring,
    monitoring_sql,
    users,
    users_sql,
    validation,
    validation_sql,
    visits,
    visits_sql,
)
from tastemap.streaming.runner import STATE_PARTITIONS, for_each_batch
from tests import odd_shop
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings_changed,
    sql_rows,
)
from tests.test_physical_plans import get_physical_plan

STREAMS = [
    "user_messages",
    "product_messages",
    "transaction_messages",
    "recommend_requests",
]


class StreamReplayer:
    """Simulate a shop's input streams by writing source files one batch at a time."""

    def __init__(self, spark, root):
        self.root = root
        self.folder = str(root / "job")
        self.live = Shop(spark, str(root))
        for stream_name in STREAMS:
            (root / f"{stream_name}.parquet").mkdir()

    def deliver(self, stream_name, rows):
        stream_dir = self.root / f"{stream_name}.parquet"
        odd_shop.write_table(
            stream_name, rows, stream_dir / f"{len(list(stream_dir.iterdir()))}.parquet"
        )

    def buy(self, *purchases):
        """Write synthetic (user, product, timestamp) purchases to the transaction stream."""
        records = (
            dict(zip(PURCHASE_COLUMNS, (0, product, user, ts)))
            for user, product, ts in purchases
        )
        self.deliver(
            "transaction_messages",
            [(0, 0, datetime(2024, 5, 1), json.dumps(r).encode()) for r in records],
        )

    def shuffled(self, start_job, num_batches=3):
        """Feed the job shuffled `odd_shop` data, restarting it for each batch, and return the final result.

        The second batch's checkpoint commit is deleted to force a replay of that batch.
        """
        tables = odd_shop.generate_tables()
        for batch_id in range(num_batches):
            for name in STREAMS:
                self.deliver(
                    name,
                    random.Random(0).sample(tables[name], len(tables[name]))[
                        batch_id::num_batches
                    ],
                )
            result_df = start_job().finish()
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (
                        self.root / "job" / "checkpoint" / "commits" / commit_file
                    ).unlink()
        return result_df


def counts_per_window(messages_df):
    window_start = F.window("bought_at", "2 hours", "30 minutes")["start"].alias(
        "window_start"
    )
    return (
        with_purchase_time(decode_purchases(messages_df))
        .select(window_start, "product_id")
        .groupBy("window_start", "product_id")
        .count()
    )


@pytest.fixture(
    params=["usual_limits", pytest.param("tight_limits", marks=pytest.mark.thorough)]
)
def play(request, spark, tmp_path):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
    return StreamReplayer(spark, tmp_path)


@pytest.fixture
def shop(spark, odd_dir):
    return Shop(spark, odd_dir)


def test_every_message_is_accepted_or_quarantined_once(spark, play, shop):
    quarantine_df = play.shuffled(
        lambda: validation.start_quarantine(spark, play.live.topics(), play.folder)
    )
    actual_df = quarantine_df.select(
        "entity", "msg_shard", "msg_offset", "reason", "bad_fields"
    )
    assert_matches_sql(actual_df, shop.folder, validation_sql.QUARANTINE_MESSAGES)
    for entity in ENTITIES:
        messages_df = shop.messages(entity)
        rejected_df = quarantine_df.where(f"entity = '{entity.name}'").select(
            *messages_df.columns
        )
        assert (
            messages_df.exceptAll(rejected_df).count()
            == messages_df.count() - rejected_df.count()
        )
        accepted_df = validation.accepted_table(spark, play.folder, entity).read()
        assert accepted_df.count() + rejected_df.count() == messages_df.count()


def test_cleaning_deduplicates_on_time_purchases_and_dead_letters_the_rest(
    spark, play, shop
):
    clean_df = play.shuffled(
        lambda: validation.start_cleaning(
            play.live.message_stream(TRANSACTIONS), play.folder
        )
    )
    assert_matches_sql(
        clean_df.select(*PURCHASE_COLUMNS),
        shop.folder,
        validation_sql.STREAM_CLEAN_PURCHASES,
    )
    on_time_rows = sql_rows(
        shop.folder,
        validation_sql.STREAM_CLEAN_PURCHASES.replace("SELECT DISTINCT", "SELECT"),
    )
    reason_counts = Counter(
        row.reason
        for row in validation.dead_letter_table(spark, play.folder).read().collect()
    )
    assert set(reason_counts) == {"incomplete", "invalid_time", "late", "early"}
    assert (
        reason_counts.total() + len(on_time_rows) == shop.messages(TRANSACTIONS).count()
    )


def test_user_profiles_match_sql(play, shop):
    profiles_df = play.shuffled(
        lambda: users.start_profiles(play.live.message_stream(USERS), play.folder)
    )
    assert_matches_sql(profiles_df, shop.folder, users_sql.STREAM_USER_PROFILES)


def test_user_vectors_match_sql(play, shop):
    messages_df = play.live.message_stream(TRANSACTIONS)
    vectors_df = play.shuffled(
        lambda: users.start_vectors(messages_df, shop.model, play.folder)
    )
    flattened_df = vectors_df.select(
        "user_id", "purchases", "known_purchases", *vector_to_columns("vector")
    )
    assert_matches_sql(flattened_df, shop.folder, users_sql.STREAM_USER_VECTORS)


def test_recommendations_match_sql(play, shop):
    recs_df = play.shuffled(
        lambda: users.start_lists(
            play.live.message_stream(TRANSACTIONS), shop.model, play.folder
        )
    )
    assert_matches_sql(recs_df, shop.folder, users_sql.STREAM_RECOMMENDATIONS)


def test_deletes_recommendations_only_for_users_whose_vector_sums_to_zero(play, shop):
    def run_and_count_by_user():
        recs_df = users.start_lists(
            play.live.message_stream(TRANSACTIONS), shop.model, play.folder
        ).finish()
        return Counter(row[0] for row in collect_rows(recs_df))

    play.buy((1, 3, "t"), (2, 3, "t"))
    assert run_and_count_by_user() == {1: 10, 2: 10}
    play.buy((1, 4, "t"))
    assert run_and_count_by_user() == {2: 10}


def test_trending_products_match_sql(play, shop):
    trends_df = play.shuffled(
        lambda: monitoring.start_trends(
            play.live.message_stream(TRANSACTIONS), play.folder
        )
    )
    assert_matches_sql(trends_df, shop.folder, monitoring_sql.STREAM_TRENDING_PRODUCTS)


def test_updated_counts_are_limited_to_top_k_before_shuffle(play, monkeypatch):
    plans = []
    monkeypatch.setattr(
        VersionedTable,
        "upsert",
        lambda _, df, delivery: plans.append(get_physical_plan(df)),
    )
    play.buy((1, 1, "2024-04-01 10:00:00"))
    monitoring.start_trends(
        play.live.message_stream(TRANSACTIONS), play.folder
    ).finish()
    assert "WindowGroupLimit" in plans[0].rpartition("Exchange")[2]


def test_purchase_updates_four_windows_using_at_most_two_state_rows(spark, play):
    boundary_times = [
        "2024-04-01 10:00:00",
        "2024-04-01 11:29:59",
        "2024-04-01 11:30:00",
        "1969-12-31 22:59:59",
    ]
    near_dst_transitions = [
        "2024-04-07 04:10:00",
        "2024-09-29 03:10:00",
        "2024-09-29 04:10:00",
    ]
    event_times = boundary_times + near_dst_transitions
    play.buy(
        *((1, product, event_time) for product, event_time in enumerate(event_times))
    )
    with settings_changed(spark, {"spark.sql.codegen.fallback": False}):
        job = monitoring.start_trends(
            play.live.message_stream(TRANSACTIONS), play.folder
        )
        assert_same_rows(
            job.finish().drop("rank"),
            counts_per_window(play.live.messages(TRANSACTIONS)),
        )
    rows_updated = {
        op.operatorName: op.numRowsUpdated
        for op in job.query.recentProgress[0].stateOperators
    }
    assert 0 < rows_updated["stateStoreSave"] <= 2 * len(event_times)


def test_trends_resume_from_checkpoint_with_per_window_state(play):
    messages_df = play.live.message_stream(TRANSACTIONS)
    event_time = "2024-04-01 10:00:00"
    play.buy((1, 1, event_time), (2, 1, event_time))
    for_each_batch(
        counts_per_window(messages_df), lambda *_: None, play.folder, None
    ).awaitTermination()
    for user in (3, 4):
        play.buy((1, 1, event_time), (user, 1, event_time))
        assert_same_rows(
            monitoring.start_trends(messages_df, play.folder)
            .finish()
            .select("purchases"),
            [(user,)] * 4,
        )


def test_trend_ranking_counts_only_distinct_valid_purchases(play):
    def assert_top_products(*expected):
        trends_df = monitoring.start_trends(
            play.live.message_stream(TRANSACTIONS), play.folder, k=2
        ).finish()
        starts = [
            datetime(2024, 4, 1, *hour_minute)
            for hour_minute in ((8, 30), (9, 0), (9, 30), (10, 0))
        ]
        assert_same_rows(
            trends_df,
            [
                (start, rank, *row)
                for start in starts
                for rank, row in enumerate(expected, 1)
            ],
        )

    ts = "2024-04-01 10:00:00"
    play.buy(
        (None, 9, ts),
        (1, None, ts),
        (1, 9, None),
        (1, 9, ""),
        (1, 9, "2024-02-30 10:00:00"),
    )
    assert_top_products()
    play.buy((1, 5, ts), (2, 5, ts), (3, 5, ts), (1, 6, ts), (1, 7, ts), (1, 7, ts))
    assert_top_products((5, 3), (6, 1))
    # Product 6 gains a purchase, but 4 and 7 outrank it. Both tie with the unchanged product 5; only 4 wins the tie.
    play.buy(
        (2, 6, ts), *((user, product, ts) for user in (1, 2, 3) for product in (4, 7))
    )
    assert_top_products((4, 3), (5, 3))


def test_vocabulary_entries_match_sql(play, shop):
    messages_df = play.live.message_stream(TRANSACTIONS)
    entries_df = play.shuffled(
        lambda: monitoring.start_vocabulary_watch(messages_df, shop.model, play.folder)
    )
    assert_matches_sql(
        entries_df, shop.folder, monitoring_sql.STREAM_VOCABULARY_ENTRIES
    )


def test_ingest_health_matches_sql(spark, play, shop):
    health_df = play.shuffled(
        lambda: monitoring.start_health_monitor(spark, play.live.topics(), play.folder)
    )
    assert_matches_sql(health_df, shop.folder, monitoring_sql.STREAM_INGEST_HEALTH)


def test_buyer_summary_stays_within_size_and_error_bounds(play, shop):
    messages_df = play.live.message_stream(TRANSACTIONS)
    summary_df = play.shuffled(
        lambda: monitoring.start_buyer_summary(messages_df, play.folder, counters=9)
    )
    counts_sql = f"SELECT user_id, count(*) FROM {DECODED['transactions']} WHERE user_id IS NOT NULL GROUP BY ALL"
    exact_counts = Counter(dict(sql_rows(shop.folder, counts_sql)))
    estimates = dict(collect_rows(summary_df.dropna()))
    assert len(estimates) <= 9
    assert all(
        0 <= count - estimates.get(user, 0) <= exact_counts.total() / 10
        for user, count in exact_counts.items()
    )
    heavy_buyers = collect_rows(
        monitoring.find_heavy_buyers(summary_df, share=0.3, counters=9)
    )
    assert heavy_buyers == [
        (odd_shop.GUEST, estimates[odd_shop.GUEST], exact_counts.total())
    ]


def test_sessions_match_sql(play, shop):
    sessions_df = play.shuffled(
        lambda: visits.start_sessions(
            play.live.message_stream(TRANSACTIONS), play.folder
        )
    )
    assert_matches_sql(sessions_df, shop.folder, visits_sql.STREAM_SHOPPING_SESSIONS)


def test_late_purchase_merges_sessions_after_crash_between_writes(play, monkeypatch):
    def run_job():
        return visits.start_sessions(
            play.live.message_stream(TRANSACTIONS), play.folder
        ).finish()

    play.buy(
        (1, 5, "2024-04-01 23:10:00"),
        (1, 5, "2024-04-01 23:40:00"),
        (1, 6, "2024-04-02 00:40:00"),
    )
    assert run_job().count() == 2
    play.buy((1, 5, "2024-04-02 00:10:00"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="upsert"):
        patch.delattr(VersionedTable, "upsert")
        run_job()
    assert collect_rows(run_job()) == [
        (1, datetime(2024, 4, 1, 23, 10), datetime(2024, 4, 2, 0, 40), 4, 2)
    ]


def test_extending_session_does_not_rescan_earlier_day_partitions(play):
    def run_job():
        return visits.start_sessions(
            play.live.message_stream(TRANSACTIONS), play.folder
        ).finish()

    play.buy(
        (7, 5, "2024-04-01 23:10:00"),
        (7, 6, "2024-04-01 23:40:00"),
        (7, 8, "2024-04-01 09:00:00"),
    )
    run_job()
    [first_day_file] = play.root.glob("job/purchases/data/*/day=2024-04-01/*.parquet")
    first_day_file.write_text("spoiled on purpose")
    play.buy((7, 5, "2024-04-02 00:05:00"), (7, 8, "2024-04-02 00:35:00"))
    assert max(collect_rows(run_job())) == (
        7,
        datetime(2024, 4, 1, 23, 10),
        datetime(2024, 4, 2, 0, 35),
        4,
        3,
    )


def test_conversions_match_sql(play, shop):
    streams = play.live.request_stream(), play.live.message_stream(TRANSACTIONS)
    actual_df = play.shuffled(
        lambda: visits.start_conversions(
            *streams, shop.model, shop.users.vectors, play.folder
        )
    )
    assert not actual_df.isEmpty()
    assert_matches_sql(actual_df, shop.folder, visits_sql.STREAM_REQUEST_CONVERSIONS)


def test_state_partitions_setting_applies_without_changing_session_conf(
    spark, play, shop
):
    with settings_changed(spark, {STATE_PARTITIONS: 3}):
        conf_before = spark.conf.getAll
        users.start_profiles(shop.message_stream(USERS), play.folder).finish()
        assert spark.conf.getAll == conf_before
    assert sorted(
        path.name for path in play.root.glob("job/checkpoint/state/0/[0-9]*")
    ) == ["0", "1", "2"]


def test_recommendations_and_vocabulary_match_sql_beyond_single_task_limits(
    spark, tmp_path, shop, tight_limits
):
    replayer = StreamReplayer(spark, tmp_path)
    messages_df = replayer.live.message_stream(TRANSACTIONS)
    rows = odd_shop.generate_tables()["transaction_messages"]
    for batch in (rows[3:], rows[:6]):
        replayer.deliver("transaction_messages", batch)
        recs_df = users.start_lists(
            messages_df, shop.model, f"{replayer.folder}/lists"
        ).finish()
        entries_df = monitoring.start_vocabulary_watch(
            messages_df, shop.model, f"{replayer.folder}/entries"
        ).finish()
    assert_matches_sql(recs_df, shop.folder, users_sql.STREAM_RECOMMENDATIONS)
    assert_matches_sql(
        entries_df, shop.folder, monitoring_sql.STREAM_VOCABULARY_ENTRIES
    )
