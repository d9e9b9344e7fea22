"""Tests for raw CSV ingestion. The malformed lines are synthetic test data."""

import csv
import math
import re
from datetime import date

import pytest

from snapstrata import Delivery, Entity, EntityFlow, Kind
from snapstrata.functions.columns import schema_ddl
from snapstrata.names import BRONZE, SILVER
from snapstrata.plans.csv_landing import CsvLanding
from snapstrata.plans.landing import Landing
from snapstrata.retail import CSV_FEEDS
from snapstrata.sources.csv_lines import (
    LINE_COLUMNS,
    parse_lines,
    read_csv_files,
    read_feed,
)
from snapstrata.sources.literal import literal_rows
from tests.support import assert_same_rows, day, settings, values

NOTE = Entity("note", Kind.FACT, ("id",), {"id": "int", "text": "string"})


def make_csv_delivery(spark, load_day, *lines):
    rows = [
        (line_no, day(load_day), f"{load_day}.csv", line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
    return Delivery(
        literal_rows(spark, rows, schema_ddl(LINE_COLUMNS)), [day(load_day)]
    )


def is_well_quoted(line):
    state = "start"
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "plain"},
        "plain": {",": "start", "other": "plain"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
        None: {},
    }
    for char in line:
        state = transitions[state].get(char if char in '",' else "other")
    return state not in (None, "quoted")


def reference_parse_value(text, data_type):
    text = text if data_type == "string" else text.strip(" ")
    if not text or data_type == "string":
        return text or None
    if not re.fullmatch("[-+.0-9eE]+", text):
        raise ValueError(text)
    if data_type == "date":
        return date.fromisoformat(text if len(text) == 10 else "")
    number = float(text) if data_type == "double" else int(text)
    limit = {"int": 2**31, "bigint": 2**63, "double": math.inf}[data_type]
    if not -limit <= number < limit:
        raise ValueError(text)
    return number


def reference_parse_record(header, line, entity):
    """Return a record's parse status, followed by its values if it is accepted."""
    if header is None or not is_well_quoted(line):
        return ("no_header" if header is None else "quoting",)
    names, fields = csv.reader([header.lower().replace("_", ""), line])
    if len(names) != len(fields):
        return ("field_count",)
    raw_values = dict(zip(names, fields, strict=True))
    try:
        record = {
            name: reference_parse_value(
                raw_values.get(entity.spellings(name)[0], ""), data_type
            )
            for name, data_type in entity.columns.items()
        }
    except ValueError:
        return ("bad_value",)
    return (
        ("null_key",)
        if any(record[name] is None for name in entity.key)
        else ("accepted", *record.values())
    )


@pytest.mark.parametrize("feed", CSV_FEEDS)
def test_parse_lines_matches_reference_parser(spark, odd_dir, feed):
    entity = CSV_FEEDS[feed]
    lines_df = read_feed(spark, odd_dir, feed).rows
    headers = {
        line.file_name: line.line_text
        for line in lines_df.filter("line_no = 1").collect()
    }
    expected = [
        (
            line.row_id,
            *reference_parse_record(
                headers.get(line.file_name), line.line_text, entity
            ),
        )
        for line in lines_df.filter("line_no > 1 AND line_text <> ''").collect()
    ]
    parsed_df = parse_lines(lines_df, entity).filter(
        "_verdict NOT IN ('header', 'empty')"
    )
    rows = parsed_df.select("row_id", "_verdict", *entity.columns).collect()
    assert_same_rows(
        [row if row[1] == "accepted" else row[:2] for row in rows], expected
    )
    assert {"accepted", "bad_value", "field_count", "no_header"} <= {
        row[1] for row in expected
    }


def test_million_character_field_is_not_truncated(spark):
    text = 'a, "b" ' * 150_000
    delivery = make_csv_delivery(
        spark,
        1,
        "Id,Text",
        '1,"' + text.replace('"', '""') + '"',
        '2,"' + "x" * 1_000_000,
    )
    assert values(
        parse_lines(delivery.rows, NOTE).filter("line_no > 1"), "_verdict", "text"
    ) == [
        ("accepted", text),
        ("quoting", None),
    ]


def test_row_ids_follow_file_and_line_order_across_input_splits(spark, tmp_path):
    for name, line_count in (("b.csv", 3000), ("a.csv", 500)):
        (tmp_path / name).write_bytes(
            "\r\n".join(
                ["﻿Id,Text", *(f"{n},é" for n in range(2, line_count + 1))]
            ).encode()
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        delivery = read_csv_files(spark, str(tmp_path), day(1))
    parsed_df = parse_lines(delivery.rows, NOTE).filter("_verdict = 'accepted'")
    expected = [(n, n, n) for n in range(2, 501)] + [
        (500 + n, n, n) for n in range(2, 3001)
    ]
    assert values(parsed_df, "row_id", "line_no", "id") == expected


def test_landing_retry_does_not_duplicate_quarantine_or_file_log_rows(
    spark, lake, monkeypatch
):
    landing = CsvLanding(lake, NOTE)
    delivery = make_csv_delivery(spark, 1, "Id,Text", "1,a", "", "x,b")

    def failing_publish(*args, **kwargs):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Landing, "publish", failing_publish)
        landing.land(delivery)
    assert landing.read().isEmpty()
    assert [landing.land(delivery), landing.land(delivery)] == [0, 0]
    assert values(landing.read()) == [(2, 1, "a")]
    assert values(landing.quarantine.read(), "line_text", "reason") == [
        ("x,b", "bad_value")
    ]
    assert values(landing.file_log.read()) == [(day(1), "1.csv", 1, 1, 1)]

    assert landing.land(make_csv_delivery(spark, 2, "Id,Text", ",c")) == 1
    assert landing.read().isEmpty()


def test_new_columns_get_stable_names_without_collisions(spark, lake):
    landing = CsvLanding(lake, NOTE, keep_new_columns=True)
    flow = EntityFlow(lake, NOTE)
    headers = [
        "SalesChannel",
        "RowId",
        "SourceRowId",
        "3DSecure",
        "Größe",
        "Grosse",
        "売上",
        "",
        "a b",
        "a.b",
        "Text",
    ]
    landing.land(
        make_csv_delivery(
            spark,
            1,
            ",".join(["Id", "Text", *headers]),
            ",".join(["1", "a", *map(str, range(11))]),
        )
    )
    flow.run(steps=(BRONZE, SILVER))
    landing.land(
        make_csv_delivery(spark, 2, "SALESCHANNEL,Id,3_d_secure,größe", "shop,2,yes,XL")
    )
    flow.run(steps=(BRONZE, SILVER))
    for layer in (BRONZE, SILVER):
        first_row, second_row = (
            row.asDict() for row in flow.read(layer).orderBy("id").collect()
        )
        names = [
            next(name for name, value in first_row.items() if value == str(index))
            for index in range(11)
        ]
        assert (names[0], names[1], names[3]) == (
            "sales_channel",
            "source_row_id",
            "source_3_d_secure",
        )
        assert first_row["text"] == "a"
        assert [second_row[name] for name in names] == [
            "shop",
            None,
            None,
            "yes",
            "XL",
            *[None] * 6,
        ]
