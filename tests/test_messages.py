import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tastemap.entities import ENTITIES, PRODUCTS, TRANSACTIONS, USERS
from tastemap.functions.times import format_day, floor_to_half_hour, parse_purchase_time
from tastemap.operators.messages import decode, decode_requests, encode, split_by_time
from tastemap.plans.maintenance import publish_messages, publish_records
from tastemap.sources.shop import Shop
from tastemap.sources.topics import JsonLines, KafkaTopic, MessageLog, open_topic
from tests.helpers import assert_same_rows, collect_rows

NULL_ROW = (None, None, None, None)

# All payloads are synthetic, and most are intentionally malformed.
USER_CASES = [
    (b'{"user_id": 1, "name": "x", "age": 30, "gender": "F"}', (1, "x", 30, "F")),
    (b' {\n "gender": "", "name": " Zo\\u00eb\\n"\n}\r\n', (None, " Zoë\n", None, "")),
    (b'{"origin": {"user_id": 9}, "age": -1}', (None, None, -1, None)),
    (b'{"user_id": "7", "name": "x"}', (None, "x", None, None)),
    (b'{"user_id": 1.0, "age": true, "name": "x"}', (None, "x", None, None)),
    (b'{"user_id": 3000000000, "age": 3000000000}', (3000000000, None, None, None)),
    (
        b'{"user_id": 9223372036854775808, "age": [1], "name": "x"}',
        (None, "x", None, None),
    ),
    (b'{"USER_ID": 1, "name": "x"}', (None, "x", None, None)),
    (b'{"name": 5, "gender": false}', (None, "5", None, "false")),
    (b'{"name": {"a":[1,2]}}', (None, '{"a":[1,2]}', None, None)),
    (b'{"user_id": 1, "name": "\xff"}', NULL_ROW),
    (b"{'user_id': 1}", NULL_ROW),
    (b'{"user_id": 1} and more', NULL_ROW),
    (b'{"user_id": 1}{"user_id": 2}', NULL_ROW),
    (b'{"user_id": 1}, {"user_id": 2}', NULL_ROW),
    (b'{"user_id": 1}}', NULL_ROW),
    (b'{"user_id":7},"x":1', NULL_ROW),
    (b'{"user_id":7},"x":{}', NULL_ROW),
    (b'{"user_id":7},"is_whole":true} junk', NULL_ROW),
    (b'{"user_id":7}],"x":[1', NULL_ROW),
    (b'1],"record":{"user_id":7},"is_whole":true} junk', NULL_ROW),
    (b'null,"record":{"user_id":7}', NULL_ROW),
    (b'{"origin": {"score": NaN}, "name": "}{"}', (None, "}{", None, None)),
    *(
        (payload, NULL_ROW)
        for payload in (None, b"", b"junk", b"{}", b"null", b"7", b'[{"user_id": 1}]')
    ),
]


def decoded(spark, entity, payloads):
    messages = spark.createDataFrame(
        list(enumerate(payloads)), "number int, value binary"
    )
    return [
        row[1:]
        for row in sorted(collect_rows(decode(messages, entity, keep=["number"])))
    ]


def test_invalid_fields_and_malformed_messages_decode_to_null(spark):
    payloads, expected = zip(*USER_CASES)
    assert decoded(spark, USERS, payloads) == list(expected)


def test_truncated_message_decodes_to_null_row(spark):
    payload = b'{"user_id": "bad", "origin": {"age": 1}, "name": "a}", "age": 30, "gender": "F"}'
    assert set(
        decoded(spark, USERS, [payload[:end] for end in range(len(payload))])
    ) == {NULL_ROW}


def test_prices_are_unquoted_numbers_or_nan(spark):
    literals = ["0.5", "3", "1e2", '"0.5"', "true", '"Infinity"', "NaN", '"NaN"']
    prices = [
        row[3]
        for row in decoded(
            spark,
            PRODUCTS,
            [f'{{"price": {literal}}}'.encode() for literal in literals],
        )
    ]
    assert prices[:6] == [0.5, 3.0, 100.0, None, None, None]
    assert all(map(math.isnan, prices[6:]))


def test_request_requires_unquoted_integer_user_id(spark):
    invalid = [
        '{"user_id": "7"}',
        '{"user_id": 7.5}',
        '[{"user_id": 7}]',
        '{"user_id": 7',
        None,
    ]
    bodies = ['{"user_id": 7, "k": 3}', *invalid]
    requests = spark.createDataFrame(
        list(enumerate(bodies)), "request_id bigint, body string"
    )
    assert_same_rows(
        decode_requests(requests),
        [(0, 7), *((request_id, None) for request_id in range(1, 6))],
    )


def test_encode_omits_nulls_and_escapes_newlines(spark):
    records = spark.createDataFrame([(1, "a\nb", None, "F"), NULL_ROW], USERS.schema)
    assert_same_rows(
        encode(records), [(b'{"user_id":1,"name":"a\\nb","gender":"F"}',), (b"{}",)]
    )


@pytest.mark.parametrize("transport", [JsonLines, MessageLog])
@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_published_records_round_trip(spark, odd_dir, tmp_path, transport, entity):
    records = Shop(spark, odd_dir).landed(entity)
    topic = transport(str(tmp_path))
    publish_records(records, topic)
    assert_same_rows(decode(topic.read(spark), entity), records, tolerance=0)


def test_infinite_prices_round_trip(spark):
    rows = [(1, '"price":"Infinity"', "", math.inf), (2, "Infinity", "", -math.inf)]
    assert_same_rows(
        decode(encode(spark.createDataFrame(rows, PRODUCTS.schema)), PRODUCTS), rows
    )


def test_message_log_offsets_are_unique_per_shard(spark, odd_dir, tmp_path):
    records = Shop(spark, odd_dir).landed(USERS).repartition(3)
    topic = MessageLog(str(tmp_path))
    publish_records(records, topic)
    publish_records(records, topic)
    assert (
        topic.read(spark).select("msg_shard", "msg_offset").distinct().count()
        == 2 * records.count()
    )


def test_replay_reports_every_row_of_every_table(spark, odd_dir):
    published = publish_messages(spark, odd_dir)
    for entity in ENTITIES:
        messages = published.where(F.col("topic") == entity.topic)
        assert_same_rows(
            decode(messages, entity), Shop(spark, odd_dir).landed(entity), tolerance=0
        )
        for _, record_id, fields, value in collect_rows(messages):
            record = json.loads(value)
            assert (record_id, fields) == (
                record.get(entity.id_column),
                ",".join(record),
            )
            assert list(record) == [
                name for name in entity.schema.names if record.get(name) is not None
            ]


def test_open_topic_selects_transport_from_uri():
    assert open_topic("/data/users.parquet") == MessageLog("/data/users.parquet")
    assert open_topic("s3a://bucket/users", 2) == JsonLines("s3a://bucket/users", 2)
    assert open_topic("kafka://a:9092,b:9092/usuarios", 500).source_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "usuarios",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_map_to_common_envelope_in_utc(spark):
    records = spark.sql(
        "SELECT 5L AS offset, 2 AS partition, TIMESTAMP '2024-04-06 14:00:00.25Z' AS timestamp, X'7B7D' AS value"
    )
    assert collect_rows(KafkaTopic.envelope(records)) == [
        (5, 2, datetime(2024, 4, 6, 14, 0, 0, 250_000), b"{}")
    ]


def test_purchase_time_requires_valid_timestamp_in_exact_format(spark):
    texts = [
        "2024-09-29 02:59:59",
        "2024-02-30 10:00:00",
        "2024-02-03 10:00:00\n",
        "0000-01-01 00:00:00",
        "2024-02-03",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "timestamp string")
    actual = df.select(
        format_day(parse_purchase_time()), floor_to_half_hour(parse_purchase_time())
    )
    assert_same_rows(
        actual, [("2024-09-29", datetime(2024, 9, 29, 2, 30)), *[("invalid", None)] * 4]
    )


def test_split_by_time_returns_ordered_batches_covering_all_rows(spark, odd_dir):
    messages = Shop(spark, odd_dir).messages(TRANSACTIONS)
    batches = [
        sorted(collect_rows(batch.select("arrived_at")))
        for batch in split_by_time(messages, "arrived_at", 3)
    ]
    assert all(batches)
    assert sum(batches, []) == sorted(collect_rows(messages.select("arrived_at")))


def test_decode_requests_rejects_json_injection(spark):
    bodies = [
        '{"user_id":7},"x":1',
        '{"user_id":7},"is_whole":true} junk',
        'null,"record":{"user_id":7}',
    ]
    requests = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert collect_rows(decode_requests(requests)) == [(None,)] * 3
