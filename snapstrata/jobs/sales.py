"""Gold tables and reports that join orders, order lines and master data.

A sale is an order line with a non-null quantity, a finite net price and a non-null order date. Revenue
is quantity times net price, so it is negative for returns. When ``lake_dir`` is set, the reports read the
lake's materialized latest-row tables instead of deduplicating all snapshots.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    isnotnull,
    lag,
    month,
    row_number,
    trunc,
    when,
    year,
)

from snapstrata.entity import Entity
from snapstrata.functions.calendar import date_key
from snapstrata.functions.columns import is_finite, sum_columns
from snapstrata.jobs.common import make_latest_reader
from snapstrata.jobs.dates_and_rates import filter_valid_rates
from snapstrata.jobs.histories import read_versions
from snapstrata.names import GOLD, LOAD_TS, VALID_FROM
from snapstrata.operators.checks import find_orphan_keys, require_no_violations
from snapstrata.operators.history import join_as_of
from snapstrata.operators.joins import lookup_join
from snapstrata.operators.ordered import number_rows
from snapstrata.operators.series import count_days_between, join_last_quote
from snapstrata.plans.lake import Lake
from snapstrata.retail import CALENDAR, CUSTOMER, FX, ORDER, ORDERROW, PRODUCT, STORE
from snapstrata.session import materialize, run_all
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_deduplicated_snapshots

REPORTING_CURRENCY = "USD"
UNKNOWN_MEMBER = 0


def priced_lines(lines: DataFrame) -> DataFrame:
    """Filter to order lines with a non-null quantity and a finite net price, and add ``units`` and ``revenue``."""
    valid_lines = lines.filter(isnotnull("quantity") & is_finite("net_price"))
    return valid_lines.selectExpr(
        "*", "quantity AS units", "quantity * net_price AS revenue"
    )


def order_sales(orders: DataFrame, lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per order that has sales, with its ``line_count``, ``units`` and ``revenue``.

    Lines are pre-aggregated, so each order contributes one row to the join regardless of its line count.
    """
    join_keys = ["order_key", *extra_keys]
    totals = (
        priced_lines(lines)
        .groupBy(*join_keys)
        .agg(count("*").alias("line_count"), *sum_columns("units", "revenue"))
    )
    return orders.dropna(subset="order_date").join(totals, join_keys)


def read_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest sales with their order line and order columns."""
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    orders = read_latest(ORDER).dropna(subset="order_date")
    return lookup_join(
        priced_lines(read_latest(ORDERROW)), orders, "order_key", "inner"
    )


def sales_flat(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write orders and order lines as a denormalized table partitioned by order year.

    Amounts are converted to the billing currency at the exchange rate as of the order date.
    """
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    rates = filter_valid_rates(read_latest(FX)).filter(
        col("from_currency") == REPORTING_CURRENCY
    )
    rates = rates.selectExpr(
        "to_currency AS currency_code", "rate_date AS order_date", "exchange_rate"
    )
    orders = join_last_quote(read_latest(ORDER), rates, ["currency_code"], "order_date")
    rate = when(col("currency_code") == REPORTING_CURRENCY, 1.0).otherwise(
        col("exchange_rate")
    )
    net_amount = expr("quantity * net_price")
    flat_sales = lookup_join(
        read_latest(ORDERROW), orders, "order_key", "inner"
    ).select(
        *ORDERROW.key,
        "order_date",
        "delivery_date",
        "customer_key",
        "store_key",
        *ORDERROW.tracked,
        "currency_code",
        rate.alias("exchange_rate"),
        net_amount.alias("net_amount"),
        (net_amount * rate).alias("billed_amount"),
        year("order_date").alias("order_year"),
    )
    return (
        Lake.open(spark, lake_dir)
        .store(GOLD, "sales", flat_sales, partition_by="order_year")
        .drop("order_year")
    )


def sales_point_in_time(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each order line with its product and customer attributes as of the start of the order date."""
    read_latest = make_latest_reader(spark, data_dir, lake_dir)

    def join_dimension_as_of(
        df: DataFrame, entity: Entity, *attributes: str
    ) -> DataFrame:
        versions = read_versions(spark, data_dir, entity).select(
            *entity.key, *attributes, VALID_FROM
        )
        joined_df = join_as_of(
            materialize(df, "facts"),
            versions,
            entity.key,
            col("order_date").cast("timestamp_ntz"),
        )
        return joined_df.withColumnRenamed(VALID_FROM, f"{entity.name}_valid_from")

    orders = join_dimension_as_of(
        read_latest(ORDER).dropna(subset="order_date"), CUSTOMER, "country", "city"
    )
    lines = lookup_join(
        read_latest(ORDERROW).select(*ORDERROW.key, "product_key"),
        orders,
        "order_key",
        "inner",
    )
    return join_dimension_as_of(lines, PRODUCT, "list_price", "category_name").select(
        *ORDERROW.key,
        "order_date",
        "product_key",
        "customer_key",
        "list_price",
        "category_name",
        "product_valid_from",
        "country",
        "city",
        "customer_valid_from",
    )


def star_schema_facts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the customer, product and store dimensions and the sales fact table.

    The fact table is published only if its surrogate keys pass referential integrity checks.
    """
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    lake = Lake.open(spark, lake_dir)
    build_tasks = [
        partial(_build_dimension, lake, entity, read_latest(entity))
        for entity in (CUSTOMER, PRODUCT, STORE)
    ]
    customers, products, stores = run_all(spark, *build_tasks)
    dimensions = {"customer_sk": customers, "product_sk": products, "store_sk": stores}

    orders = lookup_join(
        lookup_join(read_latest(ORDER), customers, "customer_key"), stores, "store_key"
    )
    lines = lookup_join(read_latest(ORDERROW), products, "product_key")
    facts = lookup_join(lines, orders, "order_key", "inner").select(
        *ORDERROW.key,
        *dimensions,
        date_key("order_date").alias("order_date_key"),
        date_key("delivery_date").alias("delivery_date_key"),
        "quantity",
        expr("quantity * net_price AS net_amount"),
        expr("quantity * unit_cost AS cost_amount"),
    )
    table = lake.table(GOLD, "fact_sales")
    draft = table.draft_overwrite(
        facts.fillna(
            UNKNOWN_MEMBER, [*dimensions, "order_date_key", "delivery_date_key"]
        )
    )

    checks = [
        find_orphan_keys(table.read(draft), dimension, surrogate_key).count
        for surrogate_key, dimension in dimensions.items()
    ]
    require_no_violations(
        table.path, dict(zip(dimensions, run_all(spark, *checks), strict=True))
    )
    return table.read(table.publish(draft))


def _build_dimension(lake: Lake, entity: Entity, rows: DataFrame) -> DataFrame:
    """Write an entity's dimension table and return its business and surrogate keys.

    Surrogate keys are assigned in business key order, starting after the unknown member.
    """
    surrogate_key = f"{entity.name}_sk"
    unknown_member = literal_rows(
        lake.spark, [(UNKNOWN_MEMBER,)], f"{surrogate_key} bigint"
    )
    known_members = number_rows(rows, entity.key, surrogate_key)
    dimension = lake.store(
        GOLD,
        f"dim_{entity.name}",
        unknown_member.unionByName(known_members, allowMissingColumns=True),
    )
    return dimension.select(*entity.key, surrogate_key)


def sales_metrics_all_levels(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a cube of exact sales metrics by year, store country and category.

    A plain cube with two distinct counts would expand each order line into 24 rows. Since an order has
    only one year, country and customer, lines are pre-aggregated per order, with and without category,
    and then per customer. Only those aggregates are rolled up over years and countries.
    """
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    products = read_latest(PRODUCT).select("product_key", "category_name")
    stores = read_latest(STORE).select("store_key", "country_code")
    orders = lookup_join(
        read_latest(ORDER).dropna(subset="order_date"), stores, "store_key"
    )
    order_totals = (
        lookup_join(priced_lines(read_latest(ORDERROW)), products, "product_key")
        .groupingSets(
            [["order_key", "category_name"], ["order_key"]],
            "order_key",
            "category_name",
        )
        .agg(
            (grouping("category_name") == 1).alias("all_categories"),
            *sum_columns("units", "revenue"),
        )
    )
    base_columns = ["customer_key", "all_categories", "category_name"]
    grouping_sets = [
        ["order_year", "country_code"],
        ["order_year"],
        ["country_code"],
        [],
    ]
    customer_totals = (
        lookup_join(
            order_totals,
            orders.withColumn("order_year", year("order_date")),
            "order_key",
            "inner",
        )
        .groupingSets(
            [base_columns + grouping_set for grouping_set in grouping_sets],
            *base_columns,
            *grouping_sets[0],
        )
        .agg(
            (grouping("order_year") == 1).alias("all_years"),
            (grouping("country_code") == 1).alias("all_countries"),
            count("*").alias("order_count"),
            *sum_columns("units", "revenue"),
        )
    )
    group_columns = [
        "all_years",
        "all_countries",
        "all_categories",
        "order_year",
        "country_code",
        "category_name",
    ]
    metrics = customer_totals.groupBy(*group_columns).agg(
        *sum_columns("order_count"),
        count("customer_key").alias("customer_count"),
        *sum_columns("units", "revenue"),
    )
    return Lake.open(spark, lake_dir).store(GOLD, "sales_metrics", metrics)


def store_revenue_year_over_year(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each store's monthly revenue, year-to-date revenue and revenue for the same month of the prior year."""
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    sales = order_sales(read_latest(ORDER), read_latest(ORDERROW))
    monthly_revenue = sales.groupBy(
        "store_key", trunc("order_date", "month").alias("order_month")
    ).agg(*sum_columns("revenue"))
    month_index = year("order_month") * 12 + month("order_month")
    ytd_window = Window.partitionBy("store_key", year("order_month")).orderBy(
        "order_month"
    )
    prior_year_window = (
        Window.partitionBy("store_key").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_revenue.withColumns(
        {
            "year_to_date_revenue": F.sum("revenue").over(ytd_window),
            "prior_year_revenue": F.sum("revenue").over(prior_year_window),
        }
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by units sold in each category and year."""
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    totals = (
        read_sales(spark, data_dir, lake_dir)
        .groupBy(year("order_date").alias("order_year"), "product_key")
        .agg(*sum_columns("units", "revenue"))
    )
    products = read_latest(PRODUCT).dropna(subset="category_key")
    rank_window = Window.partitionBy("order_year", "category_key").orderBy(
        desc("units"), "product_key"
    )
    return (
        totals.join(products, "product_key")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(
            "order_year",
            "category_key",
            "rank_no",
            "product_key",
            "product_name",
            "units",
            "revenue",
        )
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as reported by each load, alongside the previous load's totals for that month."""
    sales = order_sales(
        read_deduplicated_snapshots(spark, data_dir, ORDER),
        read_deduplicated_snapshots(spark, data_dir, ORDERROW),
        LOAD_TS,
    )
    monthly_totals = sales.groupBy(
        LOAD_TS, trunc("order_date", "month").alias("order_month")
    ).agg(*sum_columns("line_count", "units", "revenue"))
    load_window = Window.partitionBy("order_month").orderBy(LOAD_TS)
    return monthly_totals.withColumns(
        {
            f"previous_{name}": lag(name).over(load_window)
            for name in ("units", "revenue")
        }
    )


def delivery_working_days(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate delivery lead times per store and order year, in working days from the company calendar."""
    read_latest = make_latest_reader(spark, data_dir, lake_dir)
    working_days = (
        read_latest(CALENDAR).filter("working_day = 1").select("calendar_date")
    )
    orders = read_latest(ORDER).dropna(subset="order_date")
    order_date = col("order_date")
    delivery_date = col("delivery_date")
    lead_time = when(delivery_date >= order_date, col("working_days"))
    return (
        count_days_between(
            orders, working_days, order_date, delivery_date, "working_days"
        )
        .groupBy("store_key", year(order_date).alias("order_year"))
        .agg(
            count(lead_time).alias("delivered_count"),
            count_if(delivery_date.isNull()).alias("undelivered_count"),
            count_if(delivery_date < order_date).alias("invalid_count"),
            avg(lead_time).alias("mean_working_days"),
            F.max(lead_time).alias("max_working_days"),
        )
    )
