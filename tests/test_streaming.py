"""Test that streaming jobs produce the same final tables regardless of micro-batch boundaries and restarts."""

import os
import random
import struct
from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from snapstrata import Entity, Kind
from snapstrata.functions.columns import schema_ddl
from snapstrata.names import LOAD_METADATA_COLUMNS
from snapstrata.retail import CHANGE_MESSAGES, CHANGE_TOPICS, CUSTOMER
from snapstrata.sources.messages import MESSAGE_COLUMNS, decode_protobuf, encode_change
from snapstrata.sources.snapshots import read_latest, read_snapshots
from snapstrata.sources.table import Table
from snapstrata.streaming import final_tables_sql, ingest, silver, speed_layer, views
from snapstrata.streaming.batches import stream_snapshots
from snapstrata.streaming.topics import TopicConsumer, stream_message_dead_letters
from tests.odd_tables import TABLE_SCHEMAS, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_delivery,
    values,
)

ITEM = Entity("item", Kind.FACT, ("id",), {"id": "bigint", "color": "string"})


def add_file(data_dir, table_name, columns, rows):
    """Add a Parquet file to a table's directory, with a later mtime so the stream reads it after existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    write_table(table_dir / f"{file_index}.parquet", columns, rows)
    os.utime(table_dir / f"{file_index}.parquet", (0, 1_700_000_000 + file_index))


def run_with_crash_and_restart(monkeypatch, run_job, table_name):
    """Run a job, inject a failure right after it publishes its second batch to the table, then restart it."""
    original_publish = Table.publish
    publish_counter = count(1)

    def publish_then_crash(table, draft, **notes):
        version = original_publish(table, draft, **notes)
        if table.path.endswith(table_name) and next(publish_counter) == 2:
            raise OSError("the machine is gone")
        return version

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(Table, "publish", publish_then_crash)
        run_job()
    return run_job()


@pytest.mark.parametrize(
    ("job", "sql", "stopped_after"),
    [
        (
            ingest.stream_bronze_dedup,
            final_tables_sql.DISTINCT_ORDER_LINES,
            "bronze/orderrow_stream",
        ),
        (
            silver.stream_scd1_orders,
            final_tables_sql.LATEST_ORDERS,
            "silver/order_stream",
        ),
        (
            views.stream_weekly_orders,
            final_tables_sql.WEEKLY_ORDERS,
            "gold/weekly_orders",
        ),
        (
            views.stream_orders_lines_join,
            final_tables_sql.LINES_WITH_ORDERS,
            "current_sales_orders",
        ),
        (
            views.stream_load_monitor,
            final_tables_sql.LOAD_WINDOWS,
            "orderrow_load_windows",
        ),
        (
            speed_layer.stream_batch_speed_view,
            final_tables_sql.LINES_FROM_BOTH_LAYERS,
            "orderrow_live_speed",
        ),
    ],
    ids=["dedup", "latest", "weekly", "join", "monitor", "speed"],
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, odd_dir, lake, monkeypatch, job, sql, stopped_after
):
    result_df = run_with_crash_and_restart(
        monkeypatch,
        lambda: job(spark, odd_dir, lake.root, files_per_batch=1),
        stopped_after,
    )
    if job is ingest.stream_bronze_dedup:
        result_df = result_df.drop("_ingested_at")
        sql = f"SELECT * EXCLUDE (_ingested_at) FROM ({sql})"
        quarantine_sql = "SELECT row_id FROM orderrow_snapshots WHERE order_key IS NULL OR line_number IS NULL"
        assert_matches_sql(
            lake.table("quarantine", "orderrow_stream").read().select("row_id"),
            quarantine_sql,
            odd_dir,
        )
    assert_matches_sql(result_df, sql, odd_dir)


def test_scd2_handles_loads_split_across_batches_and_rejects_late_loads(
    spark, odd_dir, lake, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{odd_dir}/customer_snapshots.parquet").to_pylist()
    random.Random(6).shuffle(rows)
    rows.sort(key=lambda row: row["load_ts"])
    batch_size = len(rows) // 8 + 1
    for start in range(0, len(rows), batch_size):
        add_file(
            tmp_path,
            "customer_snapshots",
            TABLE_SCHEMAS["customer_snapshots"],
            rows[start : start + batch_size],
        )

    def run_job():
        return silver.stream_scd2_customers(
            spark, str(tmp_path), lake.root, files_per_batch=1
        )

    history_df = run_with_crash_and_restart(
        monkeypatch, run_job, "silver/customer_stream"
    )
    assert_matches_sql(history_df, final_tables_sql.CUSTOMER_HISTORY, odd_dir)

    add_file(
        tmp_path,
        "customer_snapshots",
        TABLE_SCHEMAS["customer_snapshots"],
        [{**rows[0], "customer_key": 5}],
    )
    with pytest.raises(StreamingQueryException, match="LateLoadError"):
        run_job()


def test_stream_leaves_batch_layer_unchanged_and_batch_run_supersedes_speed_layer(
    spark, lake, tmp_path
):
    snapshots = {1: [(1, "a"), (2, "b")], 2: [(1, "a"), (2, "c"), (3, None)]}
    delivery = make_delivery(spark, ITEM, snapshots)
    view = speed_layer.SpeedView(lake, ITEM)
    add_file(
        tmp_path,
        "item_snapshots",
        LOAD_METADATA_COLUMNS | ITEM.columns,
        [row.asDict() for row in delivery.rows.collect()],
    )
    view.batch.apply(delivery.backlog())
    batch_version = view.batch.table.current()
    view.consume(stream_snapshots(spark, str(tmp_path), ITEM))
    assert view.batch.table.current() == batch_version
    assert values(view.publish()) == [
        (1, "a", "batch"),
        (2, "c", "speed"),
        (3, None, "speed"),
    ]
    view.batch.apply(make_delivery(spark, ITEM, {**snapshots, 3: [(2, "d")]}))
    assert values(view.publish()) == [
        (1, "a", "batch"),
        (2, "d", "batch"),
        (3, None, "batch"),
    ]


def test_small_batch_rewrites_only_one_speed_layer_key_range(spark, lake, tmp_path):
    view = speed_layer.SpeedView(replace(lake, range_rows=100), ITEM)
    paths_by_version = []
    for load_day, keys in ((1, range(400)), (2, [5])):
        rows = [
            {"row_id": key, "load_ts": day(load_day), "id": key, "color": str(load_day)}
            for key in keys
        ]
        add_file(tmp_path, "item_snapshots", LOAD_METADATA_COLUMNS | ITEM.columns, rows)
        view.consume(stream_snapshots(spark, str(tmp_path), ITEM))
        paths_by_version.append(set(view.speed.current().paths))
    assert (
        len(paths_by_version[0]),
        len(paths_by_version[0] & paths_by_version[1]),
    ) == (4, 3)
    assert values(view.publish(), "id", "color") == [
        (key, "2" if key == 5 else "1") for key in range(400)
    ]


def test_csv_files_are_ingested_once_with_per_file_headers_regardless_of_age(
    lake, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text("Id,Color\n1,red\nbroken\n")
    assert values(
        ingest.ingest_csv_folder(lake, ITEM, str(landing_dir)).read(), "id", "color"
    ) == [(1, "red")]
    (landing_dir / "second.csv").write_text('COLOR,Size,ID\n"dark, blue",9,2\n')
    os.utime(landing_dir / "second.csv", (0, 1_000_000_000))
    for _ in range(2):
        records_df = ingest.ingest_csv_folder(lake, ITEM, str(landing_dir)).read()
        assert values(records_df, "id", "color") == [(1, "red"), (2, "dark, blue")]
    assert values(
        lake.table("quarantine", "item_lines").read(), "line_no", "reason"
    ) == [(3, "field_count")]


def test_csv_ingestion_is_exactly_once_after_crash_between_appends(
    lake, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for file_index in range(3):
        (landing_dir / f"{file_index}.csv").write_text(
            f"Id,Color\n{file_index},red\nbroken {file_index}\n"
        )
    records_table = run_with_crash_and_restart(
        monkeypatch,
        lambda: ingest.ingest_csv_folder(lake, ITEM, str(landing_dir), 1),
        "item_lines",
    )
    assert values(records_table.read(), "id") == [(0,), (1,), (2,)]
    assert values(lake.table("quarantine", "item_lines").read(), "line_text") == [
        (f"broken {n}",) for n in range(3)
    ]


def test_message_round_trip_preserves_all_values(spark, odd_dir, lake, tmp_path):
    value_col = encode_change(CUSTOMER, is_delete=lit(False)).alias("value")
    messages_df = read_snapshots(spark, odd_dir, CUSTOMER).select("row_id", value_col)
    messages_df = messages_df.selectExpr(
        "'customers' AS topic", "0 AS partition", "row_id AS offset", "value"
    )
    messages_df.write.parquet(str(tmp_path / "topic"))
    stream_df = (
        spark.readStream.schema(messages_df.schema)
        .option("maxFilesPerTrigger", 2)
        .parquet(str(tmp_path / "topic"))
    )
    consumer = TopicConsumer(lake, "crm", {"customers": CUSTOMER})
    consumer.consume(stream_df)
    actual_df = consumer.tables["customers"].read().drop("_updated_at")
    assert_same_rows(
        actual_df.collect(), read_latest(spark, odd_dir, CUSTOMER).collect()
    )


def test_late_messages_do_not_undo_deletes_and_invalid_messages_are_dead_lettered(
    spark, lake, tmp_path
):
    changes_df = make_delivery(
        spark, ITEM, {1: [(1, "old"), (2, "kept"), (None, "keyless")], 2: [(1, None)]}
    ).rows
    encoded_rows = (
        changes_df.orderBy("row_id")
        .select(encode_change(ITEM, col("color").isNull()))
        .collect()
    )
    stale_msg, valid_msg, null_key_msg, delete_msg = (
        bytes(row[0]) for row in encoded_rows
    )
    string_key_entity = Entity("item", Kind.FACT, ("id",), {"id": "string"})
    wrong_type_msg = bytes(
        make_delivery(spark, string_key_entity, {1: [("x",)]})
        .rows.select(encode_change(string_key_entity, lit(False)))
        .first()[0]
    )
    # These messages are intentionally malformed.
    malformed_msgs = [
        None,
        b"\x02" + valid_msg[1:],
        valid_msg[:-3],
        valid_msg[:2],
        wrong_type_msg,
        null_key_msg,
    ]
    offsets = count()
    consumer = TopicConsumer(lake, "shop", {"items": ITEM})
    first_batch = [("items", delete_msg), ("other", stale_msg), (None, stale_msg)]
    for batch in (
        first_batch,
        [
            ("items", value)
            for value in (*malformed_msgs, stale_msg, valid_msg, valid_msg)
        ],
    ):
        rows = [
            {"topic": topic, "partition": 0, "offset": next(offsets), "value": value}
            for topic, value in batch
        ]
        add_file(tmp_path, "topic", MESSAGE_COLUMNS, rows)
        stream_df = spark.readStream.schema(schema_ddl(MESSAGE_COLUMNS)).parquet(
            str(tmp_path / "topic.parquet")
        )
        consumer.consume(stream_df)
    assert values(consumer.tables["items"].read()) == [(2, "kept", day(1))]
    reasons = [
        "bad_header",
        "bad_header",
        "bad_checksum",
        "bad_checksum",
        "bad_body",
        "null_key",
    ]
    dead_letters = values(consumer.dead_letters.read(), "offset", "reason", "value")
    assert [row[1:] for row in dead_letters] == [
        ("unknown_topic", stale_msg)
    ] * 2 + list(zip(reasons, malformed_msgs, strict=True))


def encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_protobuf(*fields):
    """Encode values in protobuf wire format, numbering fields from 1 and omitting those that are None."""
    message = b""
    for field_number, value in enumerate(fields, 1):
        if isinstance(value, bytes):
            message += (
                encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
            )
        elif isinstance(value, float):
            message += encode_varint(8 * field_number + 1) + struct.pack("<d", value)
        elif value is not None:
            message += encode_varint(8 * field_number) + encode_varint(value)
    return message


def test_protobuf_messages_are_routed_to_tables_or_dead_letters_across_restart(
    spark, lake, tmp_path, monkeypatch
):
    # These are synthetic messages, many of them intentionally malformed.
    rate_msg = encode_protobuf(1, 5, encode_protobuf(-1, b"EUR", b"", 1.5))
    messages = [
        (
            "fx",
            rate_msg
            + encode_protobuf(
                None, None, encode_protobuf(None, None, None, 2.5), b"unknown"
            ),
            None,
        ),
        ("fx", encode_protobuf(1, 4, encode_protobuf(-1, b"EUR", b"", 9.0)), None),
        ("order", encode_protobuf(2, 9, encode_protobuf(7)), None),
        ("order", encode_protobuf(1, 8, encode_protobuf(7, 1)), None),
        (
            "orderrow",
            encode_protobuf(
                1, 0, encode_protobuf(-(2**63), 0, b"another wire type", -3)
            ),
            None,
        ),
        ("FX", rate_msg, "unknown_topic"),
        (None, None, "unknown_topic"),
        *(
            ("fx", payload, "undecodable")
            for payload in (
                None,
                rate_msg[:-1],
                rate_msg + b"\x00\x00",
                rate_msg + b"\x0b",
            )
        ),
        ("fx", b"\x08" + b"\x80" * 10 + b"\x01", "undecodable"),
        (
            "fx",
            encode_protobuf(1, 5, encode_protobuf(0, b"\xff", b"USD")),
            "undecodable",
        ),
        (
            "fx",
            encode_protobuf(1, 5, encode_protobuf(3_000_000, b"EUR", b"USD")),
            "undecodable",
        ),
        ("orderrow", encode_protobuf(1, 5, encode_protobuf(1, 2**31)), "undecodable"),
        ("order", b"", "bad_operation"),
        ("order", encode_protobuf(3, 5, encode_protobuf(1)), "bad_operation"),
        ("order", encode_protobuf(1, None, encode_protobuf(1)), "no_sequence"),
        ("order", encode_protobuf(2, 5), "null_key"),
    ]
    rows = [
        {"message_id": n, "topic": topic, "payload": payload}
        for n, (topic, payload, _) in enumerate(messages)
    ]
    for batch_index in range(3):
        add_file(tmp_path, "change_messages", CHANGE_MESSAGES, rows[batch_index::3])

    def run_job():
        return stream_message_dead_letters(
            spark, str(tmp_path), lake.root, files_per_batch=1
        )

    expected_dead_letters = [
        (n, payload, reason)
        for n, (_, payload, reason) in enumerate(messages)
        if reason
    ]
    actual = values(
        run_with_crash_and_restart(monkeypatch, run_job, "topic_fx"),
        "message_id",
        "payload_bytes",
        "reason",
    )
    assert actual == [
        (n, None if payload is None else len(payload), reason)
        for n, payload, reason in expected_dead_letters
    ]
    consumer = TopicConsumer(lake, "change_messages", CHANGE_TOPICS, decode_protobuf)
    assert (
        values(consumer.dead_letters.read(), "message_id", "value", "reason")
        == expected_dead_letters
    )
    assert {
        topic: values(table.read()) for topic, table in consumer.tables.items()
    } == {
        "order": [],
        "orderrow": [(-(2**63), 0, None, -3, None, None, None, 0)],
        "fx": [(date(1969, 12, 31), "EUR", "", 2.5, 5)],
    }
