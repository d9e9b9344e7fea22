"""Tests for entity declarations, source schema conformance, hashing and PII masking."""

import hashlib
import math
import random
import struct
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from snapstrata import Detect, Entity, Kind, YearPartition
from snapstrata.declarations import parse_declarations
from snapstrata.errors import DeclarationError
from snapstrata.functions.hashing import fingerprint, row_hash, state_digest
from snapstrata.operators.cleanse import cleanse, mask_pii
from snapstrata.retail import FX, ORDER
from snapstrata.sources.literal import literal_rows
from tests.support import values


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("changes", "problem"),
    [
        ({"key": ()}, "needs a key"),
        ({"key": ("id",)}, "id not among its columns"),
        ({"personal": ("email",)}, "email not among its columns"),
        ({"name": "../order"}, "not in snake case"),
        ({"untracked": ("order_key",)}, "only one of"),
        ({"versioned": ("store_key",)}, "only master data"),
        ({"overwritten": ("store_key",)}, "need versioned"),
        ({"partition": YearPartition("y", "store_key")}, "needs a date column"),
        (
            {"partition": YearPartition("store_key", "order_date")},
            "hides a source column",
        ),
    ],
)
def test_invalid_declaration_is_rejected(changes, problem):
    with pytest.raises(DeclarationError, match=problem):
        replace(ORDER, **changes)


def test_entities_can_be_declared_in_toml():
    text = """
        [shipment]
        kind = "fact"
        detect = "changes"
        key = ["id"]
        partition = { name = "year", of = "sent" }
        columns = { id = "bigint", sent = "date" }
    """
    columns = {"id": "bigint", "sent": "date"}
    partition = YearPartition("year", "sent")
    expected = Entity(
        "shipment",
        Kind.FACT,
        ("id",),
        columns,
        partition=partition,
        detect=Detect.CHANGES,
    )
    assert parse_declarations(text) == [expected]
    with pytest.raises(DeclarationError, match="shipment"):
        parse_declarations(text.replace("fact", "fiction"))


def test_cleanse_renames_casts_and_preserves_new_columns(spark):
    schema = "Exchange float, Date string, FROM_CURRENCY string, ToCurrency string, RateSourceID int"
    source_df = literal_rows(
        spark, [(0.5, " 2024-02-29", "USD", " eur", 1), (2.0, "", "USD", "", 2)], schema
    )
    cleansed_df = cleanse(source_df, FX)
    assert cleansed_df.dtypes == [*FX.columns.items(), ("rate_source_id", "int")]
    assert values(cleansed_df) == [
        (None, "USD", "", 2.0, 2),
        (date(2024, 2, 29), "USD", " eur", 0.5, 1),
    ]


def test_cleanse_rejects_incompatible_source_schema(spark):
    source_df = literal_rows(
        spark, [], "rate_date bigint, from_currency string, exchange_rate double"
    )
    with pytest.raises(
        DeclarationError,
        match="rate_date is bigint, declared date; to_currency is missing",
    ):
        cleanse(source_df, FX)


def test_pii_masking_is_deterministic_and_skipped_in_production(spark):
    # Synthetic personal data.
    people_df = literal_rows(
        spark,
        [(1, "Zoë", date(1980, 5, 6)), (2, "", None)],
        "id int, name string, born date",
    )
    assert values(mask_pii(people_df, ["name", "born"], "prod")) == [
        (1, "Zoë", "1980-05-06"),
        (2, "", None),
    ]
    expected_masked = [(1, sha256("Zoë"), sha256("1980-05-06")), (2, sha256(""), None)]
    assert values(mask_pii(people_df, ["name", "born"], "Prod")) == expected_masked
    assert values(mask_pii(people_df, ["born"], "dev", salt="x"), "born") == [
        (None,),
        (sha256("x1980-05-06"),),
    ]


def test_only_row_hash_collides_on_separators_and_null_sentinels(spark):
    columns = {"a": "string", "b": "string"}
    rows = [("x||y", "z"), ("x", "y||z"), (None, "x"), ("␀", "x"), ("x", None)]
    df = literal_rows(spark, rows, "a string, b string")
    hashes = df.select(
        row_hash(columns), state_digest(columns), fingerprint(columns)
    ).collect()
    assert hashes[0][0] == sha256("x||y||z")
    assert [len(set(column)) for column in zip(*hashes, strict=True)] == [3, 5, 5]


def test_doubles_are_hashed_using_shortest_round_trip_representation(spark):
    def format_double(number):
        if number == 0 or 1e-3 <= abs(number) < 1e7:
            return repr(number)
        mantissa, _, exponent = f"{Decimal(repr(number)).normalize():E}".partition("E")
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"

    rng = random.Random(5)
    numbers = [
        0.0,
        -0.0,
        0.001,
        0.0001,
        1e7,
        9999999.5,
        1.25e7,
        2e23,
        1e23,
        2.0**-44,
        2.82879384806159e17,
        0.1 + 0.2,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 14) for _ in range(500)]
    numbers += [
        float(f"{struct.unpack('d', rng.randbytes(8))[0]:.12e}") for _ in range(500)
    ]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    numbers += [4.788268112881683e18, *(10 ** rng.uniform(15, 26) for _ in range(5000))]
    df = literal_rows(
        spark, [(number,) for number in numbers if math.isfinite(number)], "x double"
    )
    assert [
        x
        for x, digest in df.select("x", row_hash({"x": "double"})).collect()
        if digest != sha256(format_double(x))
    ] == []
