"""End-to-end tests for the CLI and the running service."""

import json

import pytest

from tastemap.cli import main
from tastemap.entities import ENTITIES, TRANSACTIONS
from tastemap.sources.landed import LandingZone
from tastemap.sources.models import ModelStore
from tastemap.streaming import users_sql
from tests.helpers import assert_matches_sql, collect_rows


def send_purchases(topic_dir, users, products):
    """Write transactions in which each of ``users`` buys the ``products`` sequence five times."""
    records = (
        {
            "transaction_id": transaction_id,
            "product_id": product,
            "user_id": user,
            "timestamp": "2024-06-01 10:00:00",
        }
        for user in users
        for transaction_id, product in enumerate(list(products) * 5)
    )
    (topic_dir / f"{users[0]}.json").write_text("\n".join(map(json.dumps, records)))


@pytest.fixture
def places(tmp_path):
    """Create empty topics and return the CLI path arguments for the topics, landing zone and model store."""
    for entity in ENTITIES:
        (tmp_path / entity.name).mkdir()
    return [
        f"--{name}={tmp_path / name}"
        for name in ("users", "products", "transactions", "landing", "models")
    ]


def test_refresh_ingests_and_trains_on_new_purchases(spark, tmp_path, places):
    send_purchases(tmp_path / "transactions", range(20), range(100, 110))
    main(["refresh", *places, f"--output={tmp_path}/first"])
    send_purchases(tmp_path / "transactions", range(20, 40), range(200, 210))
    main(["refresh", *places, f"--output={tmp_path}/second"])

    assert (
        LandingZone(spark, f"{tmp_path}/landing").read(TRANSACTIONS).count() == 40 * 50
    )
    assert spark.read.parquet(f"{tmp_path}/first").count() == 200
    groups = [
        (user < 20, product[0])
        for user, _, product, _ in collect_rows(
            spark.read.parquet(f"{tmp_path}/second")
        )
    ]
    assert sorted(groups) == [(False, "2")] * 200 + [(True, "1")] * 200


def test_individual_commands_run_end_to_end(spark, odd_dir, tmp_path, capsys):
    topic_arg = f"--topic={tmp_path}/topic"
    landed_dir = f"{tmp_path}/landed"
    models_arg = f"--models={tmp_path}/models"
    main(
        [
            "publish",
            "transactions",
            topic_arg,
            f"--records={odd_dir}/landed_transactions.parquet",
        ]
    )
    main(
        [
            "ingest",
            "transactions",
            topic_arg,
            f"--folder={landed_dir}",
            f"--checkpoint={tmp_path}/checkpoint",
        ]
    )
    main(["train", f"--transactions={landed_dir}", models_arg, "--size=3"])
    main(
        [
            "recommend",
            models_arg,
            "--user=7",
            "--user=12345",
            "-k",
            "2",
            f"--output={tmp_path}/lists",
        ]
    )
    main(["run", "cleaning_report", f"--data={odd_dir}"])

    assert sorted(
        row[:2] for row in collect_rows(spark.read.parquet(f"{tmp_path}/lists"))
    ) == [(7, 1), (7, 2)]
    assert ModelStore(spark, f"{tmp_path}/models").release().model.settings.size == 3
    stdout = capsys.readouterr().out
    assert "Published run 1" in stdout and "landed_rows" in stdout


def test_follow_command_maintains_selected_table(spark, odd_dir, tmp_path):
    follow_args = [
        "follow",
        "lists",
        f"--topic={odd_dir}/transaction_messages.parquet",
        f"--folder={tmp_path}/job",
    ]
    with pytest.raises(SystemExit, match="needs --model"):
        main(follow_args)
    main(
        [
            *follow_args,
            f"--model={odd_dir}/stored_product_vectors.parquet",
            f"--output={tmp_path}/lists",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/lists"),
        odd_dir,
        users_sql.STREAM_RECOMMENDATIONS,
    )
