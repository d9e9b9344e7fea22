"""The seven entities of the retail source system."""

from snapstrata.entity import Entity, Kind, YearPartition

CUSTOMER = Entity(
    name="customer",
    kind=Kind.MASTER,
    key=("customer_key",),
    columns={
        "customer_key": "bigint",
        "geo_area_key": "bigint",
        "start_dt": "date",
        "end_dt": "date",
        "continent": "string",
        "gender": "string",
        "title": "string",
        "given_name": "string",
        "middle_initial": "string",
        "surname": "string",
        "street_address": "string",
        "city": "string",
        "state_code": "string",
        "state_full": "string",
        "zip_code": "string",
        "country": "string",
        "country_full": "string",
        "birthday": "date",
        "age": "int",
        "occupation": "string",
        "company": "string",
        "vehicle": "string",
        "latitude": "double",
        "longitude": "double",
    },
    personal=(
        "given_name",
        "middle_initial",
        "surname",
        "street_address",
        "city",
        "zip_code",
        "birthday",
        "company",
    ),
    source_names={"state_code": "State"},
)

PRODUCT = Entity(
    name="product",
    kind=Kind.MASTER,
    key=("product_key",),
    columns={
        "product_key": "bigint",
        "product_code": "string",
        "product_name": "string",
        "manufacturer": "string",
        "brand": "string",
        "color": "string",
        "weight_unit": "string",
        "weight": "double",
        "list_cost": "double",
        "list_price": "double",
        "category_key": "bigint",
        "category_name": "string",
        "sub_category_key": "bigint",
        "sub_category_name": "string",
    },
    source_names={"list_cost": "Cost", "list_price": "Price"},
)

STORE = Entity(
    name="store",
    kind=Kind.MASTER,
    key=("store_key",),
    columns={
        "store_key": "bigint",
        "store_code": "string",
        "geo_area_key": "bigint",
        "country_code": "string",
        "country_name": "string",
        "state_name": "string",
        "open_date": "date",
        "close_date": "date",
        "store_description": "string",
        "square_meters": "double",
        "store_status": "string",
    },
    source_names={
        "state_name": "State",
        "store_description": "Description",
        "store_status": "Status",
    },
)

CALENDAR = Entity(
    name="calendar",
    kind=Kind.LOOKUP,
    key=("date_key",),
    columns={
        "date_key": "bigint",
        "calendar_date": "date",
        "year_number": "int",
        "year_quarter": "string",
        "year_quarter_number": "int",
        "quarter_number": "int",
        "year_month_name": "string",
        "year_month_short": "string",
        "year_month_number": "int",
        "month_name": "string",
        "month_short": "string",
        "month_number": "int",
        "day_of_week": "string",
        "day_of_week_short": "string",
        "day_of_week_number": "int",
        "working_day": "int",
        "working_day_number": "int",
    },
    source_names={"calendar_date": "Date"},
)

FX = Entity(
    name="fx",
    kind=Kind.LOOKUP,
    key=("rate_date", "from_currency", "to_currency"),
    columns={
        "rate_date": "date",
        "from_currency": "string",
        "to_currency": "string",
        "exchange_rate": "double",
    },
    source_names={"rate_date": "Date", "exchange_rate": "Exchange"},
)

ORDER = Entity(
    name="order",
    kind=Kind.FACT,
    key=("order_key",),
    columns={
        "order_key": "bigint",
        "customer_key": "bigint",
        "store_key": "bigint",
        "order_date": "date",
        "delivery_date": "date",
        "currency_code": "string",
    },
    partition=YearPartition("order_year", of="order_date"),
)

ORDERROW = Entity(
    name="orderrow",
    kind=Kind.FACT,
    key=("order_key", "line_number"),
    columns={
        "order_key": "bigint",
        "line_number": "int",
        "product_key": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "net_price": "double",
        "unit_cost": "double",
    },
)

ENTITIES = (CUSTOMER, PRODUCT, STORE, CALENDAR, FX, ORDER, ORDERROW)

# Entities by feed name for a second source, which delivers its own customers and orders as raw CSV files.
CSV_FEEDS = {
    "customer": CUSTOMER.variant("csv_customer"),
    "orders": ORDER.variant("csv_order"),
    "orderrows": ORDERROW.variant("csv_orderrow"),
}

# Entities by topic for a third source, which sends Protobuf change events for its own orders and exchange rates.
CHANGE_TOPICS = {
    entity.name: entity.variant(f"topic_{entity.name}")
    for entity in (ORDER, ORDERROW, FX)
}
CHANGE_MESSAGES = {
    "message_id": "bigint",
    "topic": "string",
    "topic_partition": "int",
    "topic_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "payload": "binary",
}
