"""Test operators against brute-force results, including on the skewed keys and long chains they are designed for."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from snapstrata.jobs import histories_sql, quality_sql
from snapstrata.jobs.histories import PRODUCT_VALIDITY
from snapstrata.names import OPEN_END
from snapstrata.operators import validity
from snapstrata.operators.checks import (
    count_copy_violations,
    history_violations,
    count_key_violations,
)
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.graph import connected_components
from snapstrata.operators.itemsets import frequent_itemsets
from snapstrata.operators.joins import broadcast_if_small, lookup_join, tiled_self_join
from snapstrata.operators.ordered import explode_range, has_hot_key, number_rows
from snapstrata.operators.profile import lower_median
from snapstrata.operators.series import count_days_between, join_last_quote
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_table
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    day,
    connect_duckdb,
    final_plan,
    settings,
    values,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_splits_skewed_partition(spark, skewed):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        lookup_df = first_row_per_group(skewed, ["key"], "id").withColumnRenamed(
            "id", "first_id"
        )
        assert "skew=true" in final_plan(
            lookup_join(skewed, lookup_df, "key").agg(F.sum("first_id"), F.sum("id"))
        )
        assert "skew=true" not in final_plan(
            skewed.join(lookup_df, "key", "left").agg(F.sum("first_id"), F.sum("id"))
        )


def test_deduplication_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = final_plan(
        first_row_per_group(skewed, ["key"], "id").filter("id < 5")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_hot_key_detection_and_broadcast_respect_row_thresholds(spark, skewed):
    assert [has_hot_key(skewed, ["key"], limit) for limit in (29_999, 30_000)] == [
        True,
        False,
    ]
    with settings(spark, NO_BROADCAST_CONF):
        plans = [
            final_plan(skewed.join(broadcast_if_small(spark.range(9), limit), "id"))
            for limit in (8, 9)
        ]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


def test_row_numbers_are_consecutive_across_range_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(skewed, ["key", "id"], "number")
        assert [row[2] for row in values(numbered_df, "key", "id", "number")] == list(
            range(1, 90_001)
        )
        assert "SinglePartition" not in final_plan(numbered_df.filter("number = 1"))


def test_explode_range_handles_long_single_value_and_empty_ranges(spark):
    ranges_df = literal_rows(
        spark, [(1, 25_000), (7, 7), (9, 8)], "first bigint, last bigint"
    )
    exploded_df = explode_range(ranges_df, col("first"), col("last"), "n")
    assert values(exploded_df, "first", "n") == [
        *((1, n) for n in range(1, 25_001)),
        (7, 7),
    ]


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (validity.expire_superseded, histories_sql.EXPIRED_PRODUCT_VERSIONS),
        (validity.repair, histories_sql.REPAIRED_PRODUCT_VERSIONS),
        (validity.broken_links, quality_sql.BROKEN_VERSION_LINKS),
        (validity.overlapping_pairs, quality_sql.OVERLAPPING_VERSIONS),
    ],
    ids=["expire", "repair", "links", "overlaps"],
)
def test_validity_operators_match_sql_when_keys_span_partitions(
    spark, odd_dir, operator, sql
):
    with settings(spark, NO_COALESCE_CONF):
        history_df = read_table(spark, odd_dir, "product_versions")
        assert_matches_sql(
            operator(history_df, PRODUCT_VALIDITY, spread=True), sql, odd_dir
        )


def test_overlaps_are_counted_without_materializing_pairs(spark, odd_dir):
    with connect_duckdb(odd_dir) as connection, settings(spark, NO_COALESCE_CONF):
        overlap_count = validity.count_overlaps(
            read_table(spark, odd_dir, "product_versions"),
            PRODUCT_VALIDITY,
            spread=True,
        )
        assert (
            overlap_count
            == len(connection.sql(quality_sql.OVERLAPPING_VERSIONS).fetchall())
            > 0
        )
    valid_from_expr = (
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2020-01-01') AS valid_from"
    )
    open_versions_df = spark.range(200_000).selectExpr(
        "1L AS product_key", valid_from_expr, "TIMESTAMP_NTZ '9999-12-31' AS valid_to"
    )
    assert (
        validity.count_overlaps(open_versions_df, PRODUCT_VALIDITY)
        == 200_000 * 199_999 // 2
    )


@pytest.mark.parametrize("spread", [False, True])
def test_history_checks_detect_each_violation_type(spark, spread):
    rows = [
        *[("clean", day(1), day(2), False), ("clean", day(2), OPEN_END, True)],
        *[("gap", day(1), day(2), False), ("gap", day(3), OPEN_END, True)],
        *[("left open", day(1), OPEN_END, True), ("left open", day(2), OPEN_END, True)],
        *[("repeated", day(1), day(2), False), ("repeated", day(1), day(2), False)],
    ]
    schema = "key string, _valid_from timestamp_ntz, _valid_to timestamp_ntz, _is_current boolean"
    violations = history_violations(
        literal_rows(spark, rows, schema), validity.ValidityColumns(["key"]), spread
    )
    assert violations == {
        "unique_current": 1,
        "has_current": 1,
        "no_gaps": 1,
        "no_overlap": 2,
    }


def test_key_and_copy_checks_detect_violations(spark):
    df = literal_rows(
        spark, [(1, 1), (1, 1), (1, 1), (1, 2), (1, None), (1, None)], "a int, b int"
    )
    assert count_key_violations(df, ["a", "b"]) == {"not_null": 2, "unique": 1}
    assert count_copy_violations(df, df.repartition(3)) == {
        "same_row_count": 0,
        "same_values": 0,
    }
    assert count_copy_violations(df, df.selectExpr("b AS a", "a AS b")) == {
        "same_row_count": 0,
        "same_values": 1,
    }
    assert count_copy_violations(df, df.distinct()) == {
        "same_row_count": 3,
        "same_values": 1,
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(2).sample(range(-3000, 3000), 3000)
    chain = nodes[:500]
    star = nodes[500:2998]
    pair = nodes[2998:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair,
    ]
    edges_df = literal_rows(
        spark, [sorted(edge, reverse=True) for edge in edges], "high bigint, low bigint"
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in sorted(component)[1:]
    )
    assert values(connected_components(edges_df)) == expected


@pytest.mark.parametrize("min_count", [1, 4])
def test_frequent_itemsets_match_brute_force_counts(spark, min_count):
    rng = random.Random(min_count)
    baskets = [rng.choices(range(14), k=rng.randint(1, 6)) for _ in range(40)] + [
        range(12)
    ] * 2
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(set(basket)), size)
    )
    basket_items_df = literal_rows(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    actual = frequent_itemsets(basket_items_df, min_count, max_size=4).collect()
    expected = {
        items: (count, count / len(baskets))
        for items, count in counts.items()
        if count >= min_count
    }
    assert {
        tuple(items): (count, support) for items, count, support in actual
    } == expected


def test_frequent_itemsets_counts_oversized_basket_without_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = literal_rows(
        spark,
        [(basket, item) for basket in (1, 2) for item in (5, 6)],
        "basket bigint, item bigint",
    )
    single_item_df = spark.range(10, 400_000).selectExpr(
        "id AS basket", "id DIV 2 AS item"
    )
    assert values(
        frequent_itemsets(large_df.union(small_df).union(single_item_df), 3, 3),
        "items",
        "basket_count",
    ) == [([5, 6], 3)]


def test_duplicate_baskets_generate_candidate_itemsets_once(spark):
    duplicate_baskets_df = spark.range(50_000 * 20).selectExpr(
        "id DIV 20 AS basket", "id % 20 AS item"
    )
    counts_df = (
        frequent_itemsets(duplicate_baskets_df, 10, 4)
        .groupBy(F.size("items").alias("size"), "basket_count")
        .count()
    )
    assert values(counts_df) == [
        (size, 50_000, math.comb(20, size)) for size in (2, 3, 4)
    ]


def test_tiled_self_join_emits_each_pair_once_and_distributes_large_baskets(spark):
    basket_items_df = spark.range(20 * 200).selectExpr(
        "id % 20 AS basket", "id AS item"
    )
    pairs_df = tiled_self_join(
        basket_items_df, ["basket"], "item", tile_rows=20
    ).withColumn("task", spark_partition_id())
    task_counts_df = pairs_df.groupBy("basket", "task").count()
    basket_stats = values(
        task_counts_df.groupBy("basket").agg(
            F.sum("count").alias("all"), F.max("count").alias("most")
        )
    )
    assert [
        (total, max_per_task < total / 3) for _, total, max_per_task in basket_stats
    ] == [(math.comb(200, 2), True)] * 20


def test_as_of_join_returns_one_row_per_fact_without_exploding_dates(spark):
    days = [date(2024, 1, day_of_month) for day_of_month in (1, 2, 5, 9)]
    quote_rows = [("EUR", days[1], 1.0), ("EUR", days[3], None), ("EUR", date.max, 3.0)]
    fact_rows = [
        *(("EUR", day) for day in (None, *days, days[2])),
        (None, days[2]),
        ("GBP", days[2]),
    ]
    quotes_df = literal_rows(spark, quote_rows, "code string, day date, rate double")
    joined_df = join_last_quote(
        literal_rows(spark, fact_rows, "code string, day date"),
        quotes_df,
        ["code"],
        "day",
    )
    assert [rate for *_, rate in values(joined_df)] == [
        None,
        None,
        None,
        1.0,
        1.0,
        1.0,
        None,
        None,
    ]
    assert "Generate" not in final_plan(joined_df)


def test_lower_median_is_exact(spark):
    rng = random.Random(8)
    groups = {
        "wide": [10 ** rng.uniform(-300, 300) for _ in range(1000)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(1001)],
        "ties": [1.0, 1.0, 2.0, 2.0],
        "single": [5e-324],
    }
    df = literal_rows(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs],
        "key string, x double",
    )
    expected = sorted(
        (key, len(xs), statistics.median_low(xs)) for key, xs in groups.items()
    )
    assert values(lower_median(df, "key", "x")) == expected


def test_count_days_between_handles_dates_inside_and_outside_calendar(spark):
    days = [date(2024, 2, 20) + timedelta(days=n) for n in range(15)]
    business_days = [days[3], days[3], days[4], days[9], days[11]]
    intervals_df = literal_rows(
        spark,
        [*combinations(days, 2), (days[4], days[4]), (days[0], None)],
        "a date, b date",
    )
    calendar_df = literal_rows(
        spark, [(business_day,) for business_day in [*business_days, None]], "day date"
    )
    for start, end, day_count in count_days_between(
        intervals_df, calendar_df, col("a"), col("b"), "n"
    ).collect():
        assert day_count == (
            end
            and sum(start < business_day <= end for business_day in set(business_days))
        )
