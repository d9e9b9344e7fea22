"""Test that matching generates only viable candidate pairs, even when many accounts share a birthday or name."""

import random
from datetime import date
from string import ascii_lowercase

from pyspark.sql.functions import col, expr, spark_partition_id, struct

from snapstrata.models import matching
from snapstrata.operators.joins import salted_join
from snapstrata.sources.literal import literal_rows
from tests.support import values

ACCOUNT_SCHEMA = "customer_key bigint, given_name string, surname string, birthday date, street_address string, zip_code string"


def generate_random_accounts(spark, birthdays, given_name=None):
    """Generate one synthetic account per birthday, with random strings for names and street addresses."""
    rng = random.Random(3)

    def random_string(length):
        return "".join(rng.choices(ascii_lowercase, k=length))

    accounts = [
        (
            key,
            given_name or random_string(7),
            random_string(9),
            birthday,
            random_string(14),
            None,
        )
        for key, birthday in enumerate(birthdays)
    ]
    return literal_rows(spark, accounts, ACCOUNT_SCHEMA)


def test_candidate_generation_prunes_unrelated_accounts_with_same_birthday(spark):
    profiles_df = matching._build_profiles(
        generate_random_accounts(spark, [date(1980, 5, 6), date(1980, 5, 7)] * 150)
    )
    assert not any(
        pairs_df.filter("a.customer_key < b.customer_key").count()
        for pairs_df in matching._generate_candidate_pairs(profiles_df)
    )


def test_char_mask_upper_bound_is_never_below_exact_similarity(spark):
    rng = random.Random(8)
    words = [
        "".join(rng.choices("aab0zéß語𠮷", k=rng.choice([1, 2, 3, 5, 9, 80])))
        for _ in range(150)
    ]
    words_df = literal_rows(
        spark,
        [(word,) * 3 for word in words],
        "given_name string, surname string, address string",
    )
    profiles_df = matching._with_char_masks(words_df).select(struct("*"))
    pairs_df = profiles_df.toDF("a").join(
        profiles_df.toDF("b"), expr("a.address <= b.address")
    )
    similarities = pairs_df.select(
        matching._similarity_upper_bound("address"), matching._similarity("address")
    ).collect()
    assert all(bound + 1e-12 >= exact for bound, exact in similarities)
    assert min(bound for bound, _ in similarities) == 0


def test_account_with_null_birthday_is_paired_once_with_each_same_name_account(spark):
    accounts_df = generate_random_accounts(
        spark, [None] * 10 + [date(1980, 5, 6)] * 90, given_name="Maximiliane"
    )
    profiles_df = matching._build_profiles(accounts_df).withColumn(
        "number", col("customer_key")
    )
    pairs_df = matching._pairs_by_similar_name(
        matching._with_char_masks(profiles_df), "given_name"
    )
    assert pairs_df.count() == 10 * 100


def test_salted_join_matches_plain_join_and_spreads_skewed_key_across_partitions(spark):
    small_df = spark.range(30).selectExpr("id % 3 AS name", "id AS a")
    skewed_df = spark.range(200).selectExpr("IF(id < 195, 0L, 1L) AS name", "id AS b")
    joined_df = salted_join(small_df, skewed_df, ["name"], "b", tile_rows=10)
    assert values(joined_df) == values(small_df.join(skewed_df, "name"))
    assert (
        joined_df.filter("name = 0").select(spark_partition_id()).distinct().count() > 4
    )
