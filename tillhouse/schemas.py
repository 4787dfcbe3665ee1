"""Explicit schemas for the lake's shared tables. Nothing is inferred, so types cannot drift between loads."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by a nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Raw records as sent by their producers.
RAW_ORDER = columns(
    order_id=TEXT,
    user_id=LONG,
    product_id=LONG,
    price=TEXT,
    quantity=LONG,
    created_at=TEXT,
)
RAW_USER = columns(
    user_id=TEXT,
    name=TEXT,
    username=TEXT,
    email=TEXT,
    phone=TEXT,
    gender=TEXT,
    address=TEXT,
    job=TEXT,
    created_at=TEXT,
)
RAW_PRODUCT = columns(
    vendor=TEXT,
    vendor_product_id=TEXT,
    title=TEXT,
    price=DOUBLE,
    original_price=DOUBLE,
    rating_average=DOUBLE,
    review_count=LONG,
    image_url=TEXT,
)
RAW_PRICE = columns(observed_at=TEXT, vendor=TEXT, vendor_product_id=TEXT, price=TEXT)

# Collector output: raw payloads and their metadata.
ORDER_MESSAGES = columns(
    msg_offset=LONG, partition_id=LONG, broker_time=TIME, payload=TEXT
)
LANDING_FILES = columns(file_path=TEXT, modified_at=TIME, file_text=TEXT)
SEARCH_RESPONSES = columns(
    response_id=LONG,
    run_at=TIME,
    vendor=TEXT,
    search_term=TEXT,
    page_no=INT,
    http_status=INT,
    response_body=TEXT,
)
PRICE_RESPONSES = columns(
    response_id=LONG,
    run_at=TIME,
    vendor=TEXT,
    vendor_product_id=TEXT,
    http_status=INT,
    response_body=TEXT,
)

# Shop database tables. The first column of each table is its primary key.
SHOP_USERS = columns(user_id=LONG, name=TEXT, email=TEXT, created_at=TIME)
SHOP_PRODUCTS = columns(
    product_id=LONG,
    vendor=TEXT,
    vendor_product_id=TEXT,
    title=TEXT,
    category=TEXT,
    price=MONEY,
    currency=TEXT,
    created_at=TIME,
)
SHOP_CARTS = columns(
    cart_id=LONG, user_id=LONG, product_id=LONG, qty=INT, added_at=TIME
)

# Bronze tables are raw records plus these audit columns; copies of database tables have no source file.
FILE_AUDIT = columns(ingest_time=TIME, source_file=TEXT, data_source=TEXT)
COPY_AUDIT = columns(ingest_time=TIME, data_source=TEXT)
BRONZE_ORDERS = columns(RAW_ORDER, FILE_AUDIT)
BRONZE_USERS = columns(RAW_USER, FILE_AUDIT)
BRONZE_PRODUCTS = columns(RAW_PRODUCT, FILE_AUDIT)
BRONZE_PRICES = columns(RAW_PRICE, FILE_AUDIT)

SILVER_ORDERS = columns(
    order_id=TEXT,
    user_id=TEXT,
    product_id=TEXT,
    price=MONEY,
    quantity=INT,
    order_time=TIME,
    order_date=DATE,
)
SILVER_USERS = columns(
    user_id=TEXT,
    username=TEXT,
    name=TEXT,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
    gender=TEXT,
    job=TEXT,
    created_at=TIME,
)
SILVER_PRODUCTS = columns(
    product_id=TEXT,
    title=TEXT,
    price=DOUBLE,
    original_price=DOUBLE,
    rating_average=DOUBLE,
    review_count=DOUBLE,
    vendor=TEXT,
    image_url=TEXT,
    category=TEXT,
)
SILVER_PRICES = columns(
    vendor=TEXT, vendor_product_id=TEXT, observed_at=TIME, price=MONEY
)

DIM_DATE = columns(
    date_key=DATE,
    day=INT,
    month=INT,
    year=INT,
    quarter=INT,
    day_of_week=INT,
    day_name=TEXT,
    month_name=TEXT,
)
DIM_PRODUCTS = columns(
    product_id=TEXT,
    title=TEXT,
    price=DOUBLE,
    image_url=TEXT,
    category=TEXT,
    rating_average=DOUBLE,
)
DIM_USERS = columns(
    user_id=TEXT,
    name=TEXT,
    username=TEXT,
    email=TEXT,
    phone=TEXT,
    gender=TEXT,
    address=TEXT,
    job=TEXT,
    created_at=TIME,
)
VALIDITY = columns(valid_from=TIME, valid_to=TIME, is_current=BOOLEAN)
DIM_USERS_HISTORY = columns(
    columns(
        user_id=TEXT, version_no=INT, email=TEXT, phone=TEXT, address=TEXT, job=TEXT
    ),
    VALIDITY,
)
DIM_PRODUCTS_HISTORY = columns(
    columns(
        product_id=TEXT,
        version_no=INT,
        vendor=TEXT,
        title=TEXT,
        price=DOUBLE,
        original_price=DOUBLE,
    ),
    VALIDITY,
)
FACT_ORDERS = columns(
    order_id=TEXT,
    user_id=TEXT,
    product_id=TEXT,
    date_key=DATE,
    order_time=TIME,
    quantity=INT,
    price=MONEY,
    total_amount=MONEY,
)
DAILY_REVENUE = columns(date_key=DATE, orders=LONG, revenue=MONEY_TOTAL)
BUYER_SKETCHES = columns(date_key=DATE, orders=LONG, buyers=BINARY)
