"""Generators for small retail tables of edge-case values. All names, addresses and malformed lines are synthetic.

Keys and values are sampled from small pools so that duplicates, conflicts, reverts to earlier values, hash
collisions and ties all occur frequently.
"""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapstrata.entity import Entity
from snapstrata.names import OPEN_END, LOAD_METADATA_COLUMNS
from snapstrata.retail import CSV_FEEDS, ENTITIES, PRODUCT

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
VALIDITY_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
TABLE_SCHEMAS = {
    **{
        f"{entity.name}_snapshots": {**LOAD_METADATA_COLUMNS, **entity.columns}
        for entity in ENTITIES
    },
    "product_versions": {**PRODUCT.columns, **VALIDITY_COLUMNS},
    "csv_lines": {
        **LOAD_METADATA_COLUMNS,
        "entity": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

LOAD_TIMESTAMPS = [
    datetime(2024, 1, 2),
    datetime(2024, 7, 1, 6),
    datetime(2024, 7, 1, 6, 0, 0, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 2, 6),
    datetime(2025, 7, 1, 23, 59, 59),
    datetime(2026, 1, 2),
]
LOAD_WITHOUT_KEYS = LOAD_TIMESTAMPS[3]
BEYOND_DOUBLE_PRECISION = 2**62
EDGE_CASE_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 2),
    date(2024, 2, 29),
    date(2024, 12, 30),
    date(2025, 7, 1),
    date(2025, 12, 31),
]
VALUES_BY_TYPE = {
    "bigint": [
        None,
        -1,
        0,
        1,
        2,
        3,
        BEYOND_DOUBLE_PRECISION,
        BEYOND_DOUBLE_PRECISION + 1,
    ],
    "int": [None, -2, 0, 1, 1, 3, 7, 2**31 - 1],
    "double": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -3.5,
        0.0001,
        0.25,
        0.25,
        12.0,
        12.0,
        12.01,
        1.25e7,
    ],
    "string": [
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "a||",
        "||a",
        "||",
        "␀",
        "É",
        "é",
        "é",
        "😀",
        "￿",
        'say "x", \\',
    ],
    "date": [None, *EDGE_CASE_DATES],
}
VALUES_BY_COLUMN = {
    "customer_key": [
        None,
        *range(-1, 28),
        BEYOND_DOUBLE_PRECISION,
        BEYOND_DOUBLE_PRECISION + 1,
    ],
    "order_key": [
        None,
        *range(-1, 68),
        BEYOND_DOUBLE_PRECISION,
        BEYOND_DOUBLE_PRECISION + 1,
    ],
    "line_number": [None, *range(12)],
    "currency_code": [None, "USD", "usd", "EUR", "EUR", "EUR ", "␀"],
    "from_currency": [None, "USD", "EUR", ""],
    "to_currency": [None, "USD", "EUR", "EUR "],
    "birthday": [None, date(1900, 1, 1), date(1980, 5, 6), date(1980, 5, 6)],
    "given_name": [None, "", "Ana", " ana", "Éva", "éva"],
    "surname": [None, " ", "Roe", "ROE ", "Poe"],
    "street_address": [None, "1 Elm Way", "1 elm way", "2 Oak Row"],
    "zip_code": [None, "007", "7"],
    "latitude": [*VALUES_BY_TYPE["double"], 2e23, 2.0**-44],
}
MALFORMED_CSV_FIELDS = [
    *('"', 'a"b', '"a"b', ' "1"', '""', '" 5 "', '"1,5"', "1,5"),
    *(
        " 7 ",
        "\t7",
        "+7",
        "007",
        "-0",
        "1.0",
        "1.",
        ".5",
        "1e3",
        "1e999",
        "1.5f",
        "0x10",
        "1_0",
        "$4",
        "٣",
    ),
    *("NaN", "Infinity", "2147483648", "9223372036854775808"),
    *(
        "2024-02-30",
        "2024-2-3",
        "2024-01-02 00:00",
        "0000-01-01",
        " 2024-02-29 ",
        "   ",
    ),
]


def write_table(path: Path, columns: Mapping[str, str], rows: list[dict]) -> None:
    """Write the rows to a single Parquet file."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty Parquet file for each table."""
    for name, columns in TABLE_SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", columns, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write each table as a directory of three Parquet files, with rows in random order."""
    rng = random.Random(seed)
    tables = {
        f"{entity.name}_snapshots": _snapshots(rng, entity) for entity in ENTITIES
    }
    tables |= {
        "product_versions": _generate_product_versions(
            rng, tables["product_snapshots"]
        ),
        "csv_lines": _generate_csv_lines(rng),
    }
    for name, rows in tables.items():
        rows_with_ids = [
            {**row, "row_id": row_id}
            for row_id, row in enumerate(rng.sample(rows, len(rows)), -5)
        ]
        rng.shuffle(rows_with_ids)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                TABLE_SCHEMAS[name],
                rows_with_ids[part::3],
            )
    return str(output_dir)


def _get_candidate_values(entity: Entity, column: str) -> list:
    return VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[entity.columns[column]]


def _snapshots(rng: random.Random, entity: Entity) -> list[dict]:
    """Generate snapshots where each key moves between a few states, two of which serialize to the same hash input."""
    rows = []
    for key in product(*(_get_candidate_values(entity, name) for name in entity.key)):
        if rng.random() < 0.1:
            continue
        base_row = {
            name: rng.choice(_get_candidate_values(entity, name))
            for name in entity.tracked
        }
        base_row |= dict(zip(entity.key, key, strict=True))
        null_columns = [
            name
            for name in entity.tracked
            if base_row[name] is None and entity.columns[name] == "string"
        ]
        states = [base_row, base_row, base_row | dict.fromkeys(null_columns[:1], "␀")]
        states += [
            base_row | {name: rng.choice(_get_candidate_values(entity, name))}
            for name in rng.choices(entity.tracked, k=3)
        ]
        for load_ts in LOAD_TIMESTAMPS[rng.choice([0, 0, 0, 1, 5, 6]) :]:
            if load_ts != LOAD_WITHOUT_KEYS or None in key:
                rows += [
                    {**rng.choice(states), "load_ts": load_ts}
                    for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
                ]
    return rows


def _generate_product_versions(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    timestamps = [
        datetime(2022, 1, 1) + timedelta(days=90 * step, microseconds=micros)
        for step in range(6)
        for micros in (0, 1)
    ]
    products = [row for row in snapshots if row["product_key"] is not None]
    return [
        {
            **row,
            "valid_from": rng.choice([*timestamps, LOAD_TIMESTAMPS[1]]),
            "valid_to": rng.choice([*timestamps, OPEN_END, OPEN_END]),
            "is_current": rng.random() < 0.4,
        }
        for row in rng.choices(products, k=8)
        for _ in range(6)
    ] * 2


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    lines = []
    for (feed, entity), load_ts in product(CSV_FEEDS.items(), LOAD_TIMESTAMPS[-4:]):
        records = [
            row
            for row in _snapshots(random.Random(feed), entity)
            if row["load_ts"] == load_ts
        ]
        for part in range(4):
            columns = [
                *entity.key,
                *rng.sample([*entity.tracked, "sales_channel"], len(entity.tracked)),
            ]
            rng.shuffle(columns)
            format_header = rng.choice(
                [str.upper, lambda name: name.title().replace("_", ""), '"{}"'.format]
            )
            texts = [
                ",".join(
                    format_header(entity.source_names.get(name, name))
                    for name in columns
                )
            ]
            texts += [
                _generate_csv_record(rng, columns, row)
                for row in records[part::3]
                if part < 3
            ]
            lacks_header = part == 2 and load_ts == LOAD_TIMESTAMPS[-1]
            file_metadata = {
                "load_ts": load_ts,
                "entity": feed,
                "file_name": f"{feed}/{load_ts}/{part}.csv",
            }
            lines += [
                {**file_metadata, "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(texts, 1 + lacks_header)
            ]
    return lines


def _generate_csv_record(rng: random.Random, columns: list[str], row: dict) -> str:
    fields = [_format_csv_field(row.get(name, "web")) for name in columns]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_CSV_FIELDS)
    return ",".join(fields[: rng.choice([None] * 20 + [0, -1])])


def _format_csv_field(value: object) -> str:
    if value is None:
        return ""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([value])
    return buffer.getvalue()
