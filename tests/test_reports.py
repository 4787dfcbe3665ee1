"""Test reports against synthetic cases and brute-force implementations, and check their query plans."""

import re
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.support import assert_same_rows, final_plan, frame, loaded, rows, run_sql
from tillhouse import schemas
from tillhouse.layers import gold, silver
from tillhouse.layers.views import Views
from tillhouse.quality.monitors import load_volume_alerts
from tillhouse.reports import places, queries
from tillhouse.reports.price_cuts import price_cut_uplift
from tillhouse.specs import with_dependencies

# Synthetic addresses mapped to their expected (house number, street, ward, city).
ADDRESSES = {
    "261 Nivwi Lane, Ward 16\nBrufove": ("261", "Nivwi Lane", "Ward 16", "Brufove"),
    ' 12b/3  NIVWI ln. ,w. 016,\r\n brufove \n"ring twice, Ward 9"': (
        "12B/3",
        "Nivwi Lane",
        "Ward 16",
        "Brufove",
    ),
    "Số 5, Lê Lợi, Phường Bến Mây, Quận 1, Hà Vân": (
        "5",
        "Lê Lợi",
        "Ward Bến Mây",
        "Hà Vân",
    ),
    "9 Elm Rd, P.3, Hà Vân": ("9", "Elm Road", "Ward 3", "Hà Vân"),
    unicodedata.normalize("NFD", "9 Elm Road, Ward 3, Hà Vân"): (
        "9",
        "Elm Road",
        "Ward 3",
        "Hà Vân",
    ),
    "7, Oak St, HA VAN": ("7", "Oak Street", None, "Hà Vân"),
    "W. Main Street 5, Ward 3, Brufove": ("5", "W. Main Street", "Ward 3", "Brufove"),
    "P.O. Box 12, Springfield": (None, None, None, "Springfield"),
    "Apt 4, 12 Main St, Springfield": ("12", "Main Street", None, "Springfield"),
    "5 Lê Lợi, Phường 3, Quận 1, Hà Vân": ("5", "Lê Lợi", "Ward 3", "Hà Vân"),
    unicodedata.normalize("NFD", "5 Lê Lợi, Phường 3, Quận 1, Hà Vân"): (
        "5",
        "Lê Lợi",
        "Ward 3",
        "Hà Vân",
    ),
    "5 Le Loi, Phuong 3, Quan Ba Dinh, Ha Noi": ("5", "Le Loi", "Ward 3", "Ha Noi"),
    "8/2 ĐƯỜNG SỐ 7 - XA BEN MAY - Q.2 - TP.HÀ VÂN, 123456": (
        "8/2",
        "Số 7",
        "Ward Bến Mây",
        "Hà Vân",
    ),
    "Wardrobe House, Q. Elm Road 9, P5, Q 3": ("9", "Q. Elm Road", "Ward 5", None),
    "3 Ward Street, Old Mill, Brufove": ("3", "Ward Street", None, None),
    "n/a": (None, None, None, None),
    "Ward 2, Brufove": (None, None, "Ward 2", "Brufove"),
    "Elm Road": (None, "Elm Road", None, None),
    " , ": (None, None, None, None),
    None: (None, None, None, None),
}


@pytest.fixture
def users(spark):
    return frame(
        spark,
        schemas.DIM_USERS,
        [{"user_id": str(n), "address": text} for n, text in enumerate(ADDRESSES)],
    )


def test_addresses_are_parsed_and_standardized(users):
    result = places.standardize_user_addresses(users).collect()
    assert {
        row.address: (row.house_number, row.street, row.ward, row.city)
        for row in result
    } == ADDRESSES
    assert sum(row.is_complete for row in result) == 10
    assert {row.unit for row in result} == {None, "Apt 4", "P.O. Box 12"}
    assert {row.district for row in result} == {
        None,
        "District 1",
        "District 2",
        "District 3",
        "District Ba Dinh",
    }


def test_all_sample_addresses_are_fully_parsed(spark, sample_dir):
    addresses_df = queries.standardize_user_addresses(spark, sample_dir)
    assert addresses_df.filter("address IS NOT NULL AND NOT is_complete").isEmpty()


def test_ward_district_and_street_are_not_parsed_as_city_in_free_text_addresses(
    spark, sample_dir
):
    addresses_df = spark.read.parquet(f"{sample_dir}/user_addresses.parquet")
    parsed_rows = places.standardize_user_addresses(addresses_df).collect()
    cities = {row.city for row in parsed_rows} - {None}
    assert not [
        city
        for city in cities
        if re.search(r"(?i)\d|\b(ward|ph..ng|qu.n|huy.n|x[aã]|tp|lane|house)\b", city)
    ]
    assert len(cities) < len(parsed_rows) / 15
    assert sum(row.city is not None for row in parsed_rows) > 0.85 * len(parsed_rows)


def test_revenue_by_place_includes_all_orders(spark, users):
    facts = [
        {"user_id": user, "total_amount": Decimal(5)}
        for user in ("0", "0", "1", "5", "19", "stranger", None)
    ]
    assert rows(
        places.revenue_by_place(frame(spark, schemas.FACT_ORDERS, facts), users)
    ) == [
        ("Brufove", "Ward 16", 3, 15, 2),
        ("Hà Vân", "Unknown", 1, 5, 1),
        ("Unknown", "Unknown", 3, 15, 2),
    ]


def test_uplift_recovers_known_effect_despite_seasonality_and_sales_spike(spark):
    start = datetime(2025, 1, 1)
    facts = []
    prices = []
    for day in range(20):
        ts, is_discounted = start + timedelta(day), day >= 10
        demand = (2 if is_discounted else 1) * (3 if day == 15 else 1)
        price = Decimal(80 if is_discounted else 100)
        sales = [("cut", price)] * (2 * demand + 3 * is_discounted) + [
            ("other", Decimal(50))
        ] * (10 * demand)
        facts += [
            {
                "product_id": product,
                "date_key": ts.date(),
                "price": amount,
                "quantity": 1,
                "total_amount": amount,
            }
            for product, amount in sales
        ]
        # The other product has a single 100x price outlier, which must not be detected as a price cut.
        prices += [
            ("v", "cut", ts, price),
            ("v", "other", ts, Decimal(5000 if day == 4 else 50)),
        ]

    uplift_df = price_cut_uplift(
        frame(spark, schemas.FACT_ORDERS, facts),
        frame(spark, schemas.SILVER_PRICES, prices),
    )
    (row,) = uplift_df.collect()
    assert (row.vendor_product_id, row.cut_date, row.days_before, row.days_after) == (
        "cut",
        date(2025, 1, 11),
        10,
        10,
    )
    assert row.market_factor == pytest.approx(2.4)
    assert row.extra_orders == pytest.approx(30)
    assert row.extra_revenue == pytest.approx(78 * 80 - 48 * 100)


def compute_price_cut_uplifts(
    spark, price_periods: list[tuple], vendors: str = "v"
) -> list:
    """Return price cut uplifts for a product's (days, price, daily orders) periods, with other sales held constant."""
    daily_sales = [
        (Decimal(price), num_orders)
        for num_days, price, num_orders in price_periods
        for _ in range(num_days)
    ]
    facts, prices = [], []
    for day, (price, num_orders) in enumerate(daily_sales):
        ts = datetime(2025, 1, 1) + timedelta(day)
        sales = [("cut", price)] * num_orders + [("other", Decimal(50))] * 4
        facts += [
            {
                "product_id": product,
                "date_key": ts.date(),
                "price": amount,
                "quantity": 1,
            }
            for product, amount in sales
        ]
        prices += [(vendor, "cut", ts, price) for vendor in vendors]
    uplift_df = price_cut_uplift(
        frame(spark, schemas.FACT_ORDERS, facts),
        frame(spark, schemas.SILVER_PRICES, prices),
    )
    return rows(uplift_df, "has_evidence", "extra_orders", "extra_revenue")


@pytest.mark.parametrize(
    ("spells", "vendors", "expected"),
    [
        pytest.param(
            [(90, 100, 1), (90, 75, 4)],
            "v",
            [(True, 270.0, 18_000.0)],
            id="a long cut counts whole",
        ),
        pytest.param(
            [(10, 11, 4), (10, 9, 10)],
            "v",
            [(True, 60.0, 460.0)],
            id="a cheap product earns too",
        ),
        pytest.param(
            [(30, 100, 1), (10, 15, 3)],
            "v",
            [(True, 20.0, -550.0)],
            id="a deep cut is no glitch",
        ),
        pytest.param(
            [(30, 100, 1), (5, 5, 3)],
            "v",
            [(True, 10.0, -425.0)],
            id="nor is a lasting clearance",
        ),
        pytest.param(
            [(10, 100, 1), (1, 1, 1), (10, 100, 1)], "v", [], id="a brief slip is"
        ),
        pytest.param(
            [(10, 100, 1), (10, 80, 3)],
            "vw",
            [(True, 10.0, 700.0)] * 2,
            id="two vendors share an effect",
        ),
        pytest.param(
            [(10, 100, 0), (10, 80, 0)],
            "v",
            [(False, None, None)],
            id="no orders are no evidence",
        ),
    ],
)
def test_uplift_for_synthetic_price_cuts(spark, spells, vendors, expected):
    assert_same_rows(compute_price_cut_uplifts(spark, spells, vendors), expected)


def test_uplift_matches_known_price_elasticity_of_deal_orders(spark, sample_dir):
    # Order volume on the deals page is inversely proportional to the square of the price.
    events_df = spark.read.schema(schemas.BRONZE_ORDERS).parquet(
        f"{sample_dir}/deal_order_events.parquet"
    )
    uplift_df = price_cut_uplift(
        gold.fact_orders(silver.silver_orders(events_df)),
        Views(spark, sample_dir).silver_prices,
    )
    expected_uplift_expr = "orders_after * (1 - pow(new_price / old_price, 2))"
    actual, expected = uplift_df.selectExpr(
        "sum(extra_orders)", f"sum({expected_uplift_expr})"
    ).first()
    assert actual == pytest.approx(expected, rel=0.35)


def test_load_volume_alerts_flag_every_date_after_last_load_as_missing(spark):
    loads = [loaded({}, datetime(2025, 1, day)) for day in range(1, 11)]
    alerts_df = load_volume_alerts(
        frame(spark, schemas.BRONZE_ORDERS, loads), as_of=date(2025, 1, 20)
    )
    assert rows(alerts_df.filter("status = 'missing'"), "load_date") == [
        (date(2025, 1, day),) for day in range(11, 21)
    ]


def test_load_volume_alerts_use_day_of_week_baseline(spark):
    volumes = [10, 10, 10, 10, 10, 30, 30] * 4 + [0, 5, 20, 11, 10, 30, 10]
    loads = [
        loaded({}, datetime(2025, 1, 6) + timedelta(day))
        for day, size in enumerate(volumes)
        for _ in range(size)
    ]
    alerts_df = load_volume_alerts(
        frame(spark, schemas.BRONZE_ORDERS, loads), as_of=date(2025, 2, 9)
    )
    daily_statuses = rows(alerts_df, "load_date", "status")
    expected_last_week = ["missing", "low", "high", "normal", "normal", "normal", "low"]
    assert [status for _, status in daily_statuses] == ["unknown"] * 21 + [
        "normal"
    ] * 7 + expected_last_week


def test_purchase_rank_matches_power_iteration(spark, data_dir):
    sql = """-- uses: fact_orders
        SELECT list(product_id ORDER BY order_time, order_id) FROM fact_orders
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_time IS NOT NULL GROUP BY user_id"""
    histories = [history for (history,) in run_sql(data_dir, with_dependencies(sql))[1]]
    edges = [(a, b) for history in histories for a, b in pairwise(history) if a != b]
    products = {product for history in histories for product in history}
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contributions = dict.fromkeys(
            products,
            sum(scores[p] for p in products if not out_degree[p]) / len(products),
        )
        for a, b in edges:
            contributions[b] += scores[a] / out_degree[a]
        scores = {
            product: 0.15 / len(products) + 0.85 * contributions[product]
            for product in products
        }
    expected = [(product, scores[product], in_degree[product]) for product in products]
    assert_same_rows(queries.product_purchase_rank(spark, data_dir).collect(), expected)


def test_daily_revenue_uses_filter_pushdown_column_pruning_and_partial_aggregation(
    spark, sample_dir
):
    plan = final_plan(queries.revenue_by_day(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "source_file" not in plan
    assert "partial_max" in plan
    assert "partial_sum" in plan
