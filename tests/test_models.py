"""Test that models beat their baselines on held-out data, avoid data leakage, and handle edge-case or missing input."""

import math
import random
import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, expr, lit, struct

from snapstrata import Entity, Kind
from snapstrata.functions.columns import schema_ddl
from snapstrata.jobs.common_sql import latest_rows_sql
from snapstrata.models import (
    delivery,
    demand,
    load_anomalies,
    matching,
    recommendations,
    repeat_purchase,
    segments,
)
from snapstrata.models.records import quality_table
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.graph import connected_components
from snapstrata.operators.stacking import union_all
from snapstrata.retail import CUSTOMER, ORDER, ORDERROW, PRODUCT
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_latest
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_delivery,
    values,
)

TWIN_AND_VARIANT_NAMES = ("Jonas", "Katharina", "Catarina")
PURCHASES_SQL = f"""(
    SELECT * FROM {latest_rows_sql(ORDERROW)} JOIN {latest_rows_sql(ORDER)} USING (order_key)
    LEFT JOIN {latest_rows_sql(PRODUCT)} USING (product_key) WHERE quantity > 0 AND order_date IS NOT NULL)"""


def quality(lake, model_name):
    return dict(quality_table(lake, model_name).read().collect())


def copy_with_replaced_orders(data_dir, output_dir, sql):
    """Copy the sales tables to ``output_dir``, replacing the orders with the result of ``sql``."""
    for table_name in ("orderrow_snapshots", "product_snapshots"):
        shutil.copyfile(
            f"{data_dir}/{table_name}.parquet", output_dir / f"{table_name}.parquet"
        )
    query_duckdb(data_dir, f"COPY ({sql}) TO '{output_dir}/order_snapshots.parquet'")
    return str(output_dir)


def test_delivery_days(spark, any_dir, large_dir, lake):
    predictions_df = delivery.delivery_days_model(spark, any_dir, lake.root)
    actuals_sql = f"""
        SELECT order_key, if(delivery_date >= order_date, delivery_date - order_date, NULL)::INT AS actual_days
        FROM {latest_rows_sql(ORDER)} WHERE order_date >= '2025-07-01'"""
    assert_matches_sql(predictions_df.drop("predicted_days"), actuals_sql, any_dir)
    assert all(0 <= row.predicted_days < math.inf for row in predictions_df.collect())
    if any_dir == large_dir:
        errors = [
            row.actual_days - row.predicted_days
            for row in predictions_df.dropna().collect()
        ]
        metrics = quality(lake, "delivery_days")
        assert metrics["rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
        assert metrics["rmse"] < 0.6 * metrics["baseline_rmse"]


def test_predicted_delivery_days_are_zero_without_training_data(
    spark, sample_dir, tmp_path
):
    holdout_only_dir = copy_with_replaced_orders(
        sample_dir,
        tmp_path,
        "SELECT * FROM order_snapshots WHERE order_date >= '2025-07-01'",
    )
    assert values(
        delivery.delivery_days_model(spark, holdout_only_dir)
        .select("predicted_days")
        .distinct()
    ) == [(0.0,)]


def test_demand_forecast(spark, any_dir, large_dir, lake):
    forecast_df = demand.category_demand_forecast(spark, any_dir, lake.root)
    actuals_sql = f"""
        WITH bought AS (SELECT * FROM {PURCHASES_SQL} WHERE category_key IS NOT NULL),
        days AS (
            SELECT category_key, DATE '2025-10-01' + unnest(range(92))::INT AS order_date
            FROM (SELECT DISTINCT category_key FROM bought WHERE order_date < '2025-10-01'))
        SELECT category_key, order_date AS forecast_date, coalesce(sum(quantity), 0)::BIGINT AS actual_units
        FROM days LEFT JOIN bought USING (category_key, order_date) GROUP BY ALL"""
    assert_matches_sql(forecast_df.drop("forecast_units"), actuals_sql, any_dir)
    assert all(0 <= row.forecast_units < math.inf for row in forecast_df.collect())
    if any_dir == large_dir:
        metrics = quality(lake, "category_demand")
        assert metrics["absolute_error"] < 0.7 * metrics["baseline_absolute_error"]


def test_seasonality_is_fitted_on_all_years_with_damped_growth(spark):
    start = date(2025, 1, 1)
    history = [
        (start - timedelta(days=days_back + 1), 4 ** (3 - days_back // 365))
        for days_back in range(4 * 365)
    ]
    trend_model = demand.Seasonality.fit(
        literal_rows(spark, history, "day date, units bigint"), start
    )
    assert trend_model.share(start) * 365 == pytest.approx(2, rel=0.01)
    history_with_peak = [
        (day, units * (100 if day < date(2021, 2, 1) else 1)) for day, units in history
    ]
    seasonal_model = demand.Seasonality.fit(
        literal_rows(spark, history_with_peak, "day date, units bigint"), start
    )
    assert seasonal_model.share(start) > 1.5 * seasonal_model.share(
        start + timedelta(weeks=20)
    )


def test_repeat_purchases(spark, any_dir, large_dir, lake):
    scored_df = repeat_purchase.repeat_purchase_model(spark, any_dir, lake.root)
    labeled_features_sql = f"""
        SELECT customer_key, count(*) FILTER (order_date < '2025-07-01') AS prior_orders,
            (DATE '2025-07-01' - max(order_date) FILTER (order_date < '2025-07-01'))::INT AS recency_days,
            bool_or(order_date BETWEEN '2025-07-01' AND '2025-12-31') AS ordered_again
        FROM {latest_rows_sql(ORDER)} WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING prior_orders > 0"""
    assert_matches_sql(scored_df.drop("probability"), labeled_features_sql, any_dir)
    rows = scored_df.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    if any_dir == large_dir:
        positive_scores, negative_scores = (
            np.array([row.probability for row in rows if row.ordered_again is label])
            for label in (True, False)
        )
        auc = np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5
        assert auc > 0.88
        assert quality(lake, "repeat_purchase")["area_under_roc"] == pytest.approx(
            auc, abs=0.002
        )


def test_segments(spark, any_dir, large_dir, lake):
    segments_df = segments.customer_segments(spark, any_dir, lake.root)
    features_sql = f"""
        SELECT customer_key, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
            count(DISTINCT order_key) AS order_count, sum(quantity * net_price) AS spend
        FROM {PURCHASES_SQL} WHERE isfinite(net_price) AND net_price > 0 AND customer_key IS NOT NULL GROUP BY customer_key"""
    assert_matches_sql(segments_df.drop("segment"), features_sql, any_dir)
    if any_dir == large_dir:
        segments_pdf = segments_df.toPandas()
        centroids_pdf = (
            lake.table("gold", "segment_centres")
            .read()
            .toPandas()
            .pivot(index="segment", columns="feature")
        )
        log_features = np.log1p(segments_pdf[centroids_pdf.centre.columns])
        scaled_features = (
            (log_features - centroids_pdf.log_mean.loc[0])
            / centroids_pdf.log_deviation.loc[0]
        ).to_numpy()
        squared_distances = np.square(
            scaled_features[:, None] - centroids_pdf.centre.to_numpy()
        ).sum(axis=2)
        assert set(segments_pdf.segment) == set(range(5))
        assert list(squared_distances.argmin(axis=1)) == list(segments_pdf.segment)
        assert (
            squared_distances.min(axis=1).sum() < 0.3 * np.square(scaled_features).sum()
        )


def test_recommendations(spark, any_dir, large_dir, lake):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    recommended = defaultdict(list)
    purchases_sql = f"""
        SELECT customer_key, product_key, order_date < '2025-07-01' FROM {PURCHASES_SQL}
        WHERE customer_key IS NOT NULL AND product_key IS NOT NULL"""
    for customer, product, is_train in query_duckdb(any_dir, purchases_sql):
        if is_train:
            train_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    for customer, rank, product in values(
        recommendations.product_recommendations(spark, any_dir, lake.root)
    ):
        recommended[customer].append(product)
        assert rank == len(set(recommended[customer]))
        assert product in buyer_counts and product not in train_purchases[customer]
    assert all(
        len(recommended[customer]) == min(10, len(buyer_counts) - len(purchased))
        for customer, purchased in train_purchases.items()
    )

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [product for product in best_sellers if product not in purchased][:10]
        for customer, purchased in train_purchases.items()
    }
    hits, baseline_hits = (
        sum(
            (customer, product) in holdout_purchases
            for customer, products in rankings.items()
            for product in products
        )
        for rankings in (recommended, baseline)
    )
    assert quality(lake, "product_recommendations") == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    if any_dir == large_dir:
        assert hits > 2 * baseline_hits


@pytest.mark.parametrize(
    ("job", "prediction", "orders"),
    [
        (
            delivery.delivery_days_model,
            ("order_key", "predicted_days"),
            f"""SELECT * REPLACE (if(order_date < '2025-07-01', delivery_date, NULL) AS delivery_date)
            FROM {latest_rows_sql(ORDER)}""",
        ),
        (
            repeat_purchase.repeat_purchase_model,
            ("customer_key", "probability"),
            f"SELECT * FROM {latest_rows_sql(ORDER)} WHERE order_date < '2025-07-01'",
        ),
        (
            recommendations.product_recommendations,
            ("customer_key", "rank_no", "product_key"),
            f"SELECT * FROM {latest_rows_sql(ORDER)} WHERE order_date < '2025-07-01'",
        ),
        (
            demand.category_demand_forecast,
            ("category_key", "forecast_date", "forecast_units"),
            f"SELECT * FROM {latest_rows_sql(ORDER)} WHERE order_date < '2025-10-01'",
        ),
    ],
    ids=["delivery", "repeat", "recommendations", "demand"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, prediction, orders
):
    no_holdout_dir = copy_with_replaced_orders(sample_dir, tmp_path, orders)
    assert_same_rows(
        *(
            job(spark, data_dir).select(*prediction).collect()
            for data_dir in (sample_dir, no_holdout_dir)
        )
    )


def test_matching_handles_typos_and_name_or_address_changes_without_merging_relatives(
    spark,
):
    # All personal data here is synthetic.
    birthday = date(1980, 5, 6)
    accounts = [
        (1, "Marta", "Lindqvist", birthday, "12 Elm Way", "007"),
        (2, "Marta", "Lindqvsit", birthday, "9 Harbour Road", "311"),
        (3, " MARTA", "Okonkwo", birthday, "12, Elm Way", "007"),
        (4, "Mara", "Lindqvist", birthday, None, None),
        (5, "Jonas", "Lindqvist", birthday, "12 Elm Way", "007"),
        (6, "Ravi", "Desai", date(1971, 1, 2), "1 Hill Court", "55"),
        (6, "Ravi", "Moreau", date(1971, 1, 2), "4 Rue Verte", "75"),
        (7, "Ravi", "Moreau", date(1971, 1, 2), "88 Quay Street", "10"),
        (8, "Li", "Wei", date(1900, 1, 1), "2 Oak Row", "1"),
        (9, "Li", "Wei", date(1900, 1, 1), "3 Ash Lane", "2"),
        *[(key, "", None, None, " ", None) for key in (None, 10, 11)],
    ]
    columns = (
        "customer_key",
        "given_name",
        "surname",
        "birthday",
        "street_address",
        "zip_code",
    )
    schema = schema_ddl(CUSTOMER.types(columns))
    pairs_df = matching.match_accounts(literal_rows(spark, accounts, schema))
    assert values(pairs_df, "customer_key_a", "customer_key_b", "decision") == [
        (1, 2, "merge"),
        (1, 3, "merge"),
        (1, 4, "merge"),
        (1, 5, "review"),
        (2, 4, "review"),
        (6, 7, "merge"),
    ]

    family = [
        (key, name, "Lindqvist", birthday, "12 Elm Way", "007")
        for key, name in enumerate(TWIN_AND_VARIANT_NAMES)
    ]
    for first_key, streets in (
        (10, ("1 Old Road", "2 New Road")),
        (20, ("3 Same Street",) * 2),
    ):
        for offset, (year, street) in enumerate(
            zip((1920, 2020), streets, strict=True)
        ):
            family.append(
                (
                    first_key + offset,
                    "John",
                    "Smith",
                    date(year, 3, first_key),
                    street,
                    "1",
                )
            )
    merged_df = matching.match_accounts(literal_rows(spark, family, schema)).where(
        "decision = 'merge'"
    )
    assert values(merged_df, "customer_key_a", "customer_key_b") == [(1, 2)]

    duplicates_df = literal_rows(
        spark, [(key, *accounts[0][1:]) for key in range(2000)], schema
    )
    assert values(
        matching.match_accounts(duplicates_df), "customer_key_a", "customer_key_b"
    ) == [(0, n) for n in range(1, 2000)]


@pytest.mark.parametrize(
    ("damage", "alerts"),
    [
        (lambda rows: rows, set()),
        (lambda rows: rows[::2], {"volume_growth", "delete_rate"}),
        (
            lambda rows: [(key, price * 100, name) for key, price, name in rows],
            {"typical_value:price", "update_rate"},
        ),
        (
            lambda rows: [(key, price, None) for key, price, _ in rows],
            {"null_share:name", "update_rate"},
        ),
    ],
    ids=["healthy", "cut short", "cents for dollars", "column lost"],
)
def test_only_corrupted_loads_raise_alerts(spark, damage, alerts):
    entity = Entity(
        "item",
        Kind.FACT,
        ("item_key",),
        {"item_key": "bigint", "price": "double", "name": "string"},
    )
    rng, rows, snapshots = random.Random(9), [], {}
    for load_day in range(1, 9):
        rows = [
            (key, price + (rng.random() < 0.03), name)
            for key, price, name in rows
            if rng.random() > 0.01
        ]
        rows += [
            (load_day * 10_000 + n, rng.uniform(5, 50), "x" * rng.randint(3, 9))
            for n in range(40 if rows else 2000)
        ]
        snapshots[load_day] = rows
    snapshots |= {8: snapshots[7], 9: damage(rows)}
    metrics_df = load_anomalies.compute_load_metrics(
        entity, make_delivery(spark, entity, snapshots)
    )
    alerts_df = load_anomalies.score_metrics(metrics_df, threshold=4.0).where(
        "is_alert"
    )
    assert set(values(alerts_df, "load_ts", "metric")) == {
        (day(9), metric) for metric in alerts
    }


@pytest.mark.parametrize(
    ("copies", "alerts"),
    [
        ([1], set()),
        ([5], {(7, "volume_growth"), (7, "duplicate_share")}),
        ([1] * 3, {(9, "hours_since_change")}),
    ],
    ids=["redelivered", "fivefold", "frozen"],
)
def test_unchanged_loads_are_scored(spark, copies, alerts):
    entity = Entity("item", Kind.FACT, ("item_key",), {"item_key": "bigint"})
    snapshots = {
        load_day: [(key,) for key in range(1000 + 20 * load_day)]
        for load_day in range(1, 7)
    }
    snapshots |= {
        load_day: snapshots[6] * copy_count
        for load_day, copy_count in enumerate(copies, 7)
    }
    scored_df = load_anomalies.score_metrics(
        load_anomalies.compute_load_metrics(
            entity, make_delivery(spark, entity, snapshots)
        ),
        4.0,
    )
    rows = scored_df.collect()
    assert {row.load_ts.day for row in rows if row.score is not None} == set(
        snapshots
    ) - {1, 2}
    assert {(row.load_ts.day, row.metric) for row in rows if row.is_alert} == alerts


def test_sample_order_lines_raise_alerts_only_after_price_unit_change(
    spark, sample_dir, tmp_path
):
    price_in_cents_sql = """
        SELECT * REPLACE (if(load_ts = max(load_ts) OVER (), 100, 1) * net_price AS net_price)
        FROM orderrow_snapshots"""
    query_duckdb(
        sample_dir,
        f"COPY ({price_in_cents_sql}) TO '{tmp_path}/orderrow_snapshots.parquet'",
    )
    assert (
        load_anomalies.load_anomaly_alerts(spark, sample_dir)
        .where("is_alert")
        .isEmpty()
    )
    alerts_df = load_anomalies.load_anomaly_alerts(
        spark, str(tmp_path), entities=[ORDERROW]
    ).where("is_alert")
    assert values(alerts_df, "metric") == [
        ("typical_value:net_price",),
        ("update_rate",),
    ]


def test_matching_finds_perturbed_duplicates_of_sample_customers(spark, sample_dir):
    # Each copy is deliberately perturbed and can be identified by its key offset.
    perturbations = [
        {
            "surname": "overlay(trim(surname), 'q', 3, 1)",
            "street_address": "'1 New Road'",
        },
        {
            "given_name": "overlay(given_name, '', 2, 1)",
            "street_address": "'2 New Road'",
        },
        {"surname": "'Newlywed'"},
        {"birthday": "CAST(NULL AS date)"},
    ]
    key_offset = 10**9
    customers_df = read_latest(spark, sample_dir, CUSTOMER).where(
        "given_name <> '' AND surname <> '' AND street_address <> '' AND year(birthday) > 1900"
    )
    customers_df = first_row_per_group(
        customers_df, ["given_name", "birthday"], "customer_key"
    )
    copies = [
        customers_df.withColumns(
            {name: expr(sql) for name, sql in overrides.items()}
        ).withColumn("customer_key", col("customer_key") + lit(copy_index * key_offset))
        for copy_index, overrides in enumerate([{}, *perturbations])
    ]
    merged_pairs = values(
        matching.match_accounts(union_all(copies)).where("decision = 'merge'")
    )
    true_positives = {
        (a, b) for a, b, *_ in merged_pairs if a % key_offset == b % key_offset
    }
    assert len(true_positives) >= 0.99 * len(merged_pairs)
    assert (
        sum(a < key_offset for a, _ in true_positives)
        >= 0.9 * len(perturbations) * customers_df.count()
    )


def test_matching_finds_same_merge_and_review_pairs_as_brute_force_scoring(spark):
    # All personal data here is synthetic, with deliberately injected typos.
    rng = random.Random(5)

    def inject_typos(text):
        chars = list(text)
        for _ in range(rng.randint(0, 1 + len(text) // 4)):
            i = rng.randrange(len(chars))
            j = rng.randrange(len(chars))
            if rng.random() < 0.25:
                chars[i], chars[j] = chars[j], chars[i]
            else:
                chars[i : i + rng.randint(0, 1)] = rng.choices(
                    "xyz", k=rng.randint(0, 1)
                )
        return "".join(chars) if rng.random() < 0.9 else None

    accounts = {}
    for year in range(1950, 1980):
        given_name, surname, street = (
            "".join(rng.choices("abcdefghik", k=rng.choice([3, 5, 8, 12, 33])))
            for _ in "123"
        )
        birthdays = [date(year, 5, 6), date(year, 6, 5), date(year, 5, 16), None]
        for birthday in birthdays * 5:
            accounts.setdefault(
                (
                    inject_typos(given_name),
                    inject_typos(surname),
                    birthday,
                    inject_typos(street),
                    None,
                ),
                len(accounts),
            )
    columns = (
        "customer_key",
        "given_name",
        "surname",
        "birthday",
        "street_address",
        "zip_code",
    )
    accounts_df = literal_rows(
        spark,
        [(key, *row) for row, key in accounts.items()],
        schema_ddl(CUSTOMER.types(columns)),
    )

    profiles_df = matching._build_profiles(accounts_df).select(struct("*"))
    pairs_df = profiles_df.toDF("a").join(
        profiles_df.toDF("b"), expr("a.customer_key < b.customer_key")
    )
    pairs_df = pairs_df.withColumns(
        {
            f"{field}_similarity": matching._similarity(field)
            for field in matching.MATCH_WEIGHTS
        }
    )
    log_odds = sum(
        map(matching._match_weight, matching.MATCH_WEIGHTS),
        lit(matching._PRIOR_LOG_ODDS),
    )
    scored_pairs = pairs_df.select(
        "a.customer_key", "b.customer_key", 1 / (1 + exp(-log_odds))
    ).collect()
    expected = sorted(
        (a, b, score) for a, b, score in scored_pairs if score >= matching.REVIEW_SCORE
    )
    actual_df = matching.match_accounts(accounts_df).where("decision != 'distinct'")
    assert sum(score >= matching.MERGE_SCORE for *_, score in expected) > 200
    assert values(actual_df, "customer_key_a", "customer_key_b", "score") == expected


def test_typed_account_matching_merges_single_name_typos_but_not_twin_siblings(
    spark, large_dir
):
    pairs_df = matching.typed_account_matching(spark, large_dir).where(
        "decision = 'merge'"
    )
    cluster_ids = dict(
        connected_components(
            pairs_df.selectExpr("customer_key_b AS high", "customer_key_a AS low")
        ).collect()
    )
    household_pairs_sql = """
        SELECT a.customer_key, b.customer_key, damerau_levenshtein(lower(trim(a.given_name)), lower(trim(b.given_name)))
        FROM customer_accounts a JOIN customer_accounts b USING (surname, birthday, street_address, zip_code)
        WHERE a.customer_key < b.customer_key AND year(birthday) > 1900
            AND least(length(a.given_name), length(b.given_name), length(surname), length(street_address)) > 3"""
    merge_results = [
        (edit_distance, cluster_ids.get(a, a) == cluster_ids.get(b, b))
        for a, b, edit_distance in query_duckdb(large_dir, household_pairs_sql)
        if edit_distance
    ]
    assert (
        np.mean(
            [
                is_merged
                for edit_distance, is_merged in merge_results
                if edit_distance == 1
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                is_merged
                for edit_distance, is_merged in merge_results
                if edit_distance > 3
            ]
        )
        < 0.05
    )


def test_six_hourly_feed_flags_volume_anomalies_with_low_overall_alert_rate(
    spark, large_dir
):
    alerts_df = load_anomalies.six_hourly_load_alerts(spark, large_dir).where(
        "is_alert AND entity = 'orderrow'"
    )
    growth_factors = query_duckdb(
        large_dir,
        "SELECT load_ts, count(*) / lag(count(*)) OVER (ORDER BY load_ts) FROM orderrow_loads GROUP BY 1",
    )
    anomalous_loads = sorted(
        (load_ts,)
        for load_ts, factor in growth_factors
        if factor and not 0.9 < factor < 1.1
    )
    assert (
        values(alerts_df.where("metric = 'volume_growth'"), "load_ts")
        == anomalous_loads
    )
    assert 0 < alerts_df.select("load_ts").distinct().count() < len(growth_factors) / 3


@pytest.mark.parametrize(
    "job", [load_anomalies.load_anomaly_alerts, matching.customer_fuzzy_matching]
)
def test_scoring_jobs_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, job):
    assert all(math.isfinite(row.score or 0) for row in job(spark, odd_dir).collect())
    assert job(spark, empty_dir).isEmpty()
