"""Test report boundary conditions against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assert_same_rows, frame, loaded, rows
from tillhouse import schemas
from tillhouse.layers import gold
from tillhouse.reports.carts import cart_conversion
from tillhouse.reports.customers import customer_rfm
from tillhouse.reports.prices import inflated_discounts, vendor_price_index
from tillhouse.reports.products import product_abc_classes

ONE_MICROSECOND = timedelta(microseconds=1)


def test_rfm_scores_ties_equally_by_counting_strictly_worse_customers(spark):
    latest = date(2025, 12, 31)
    earlier = date(2025, 12, 1)
    orders = [
        ("a", latest, 5),
        ("b", latest, 5),
        ("c", latest, None),
        ("d", earlier, -1),
    ]
    orders += [
        ("e", earlier, 4),
        ("e", earlier, 1),
        ("e", date(2026, 1, 1), 99),
        (None, latest, 99),
    ]
    facts = [
        {"user_id": user, "date_key": day, "total_amount": amount}
        for user, day, amount in orders
    ]
    scores_df = customer_rfm(
        frame(spark, schemas.FACT_ORDERS, facts), gold.dim_date(spark)
    )
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "decimal(38,2)",
        "int",
        "int",
        "int",
    ]
    assert rows(scores_df) == [
        ("a", 1, 1, 5, 3, 1, 3),
        ("b", 1, 1, 5, 3, 1, 3),
        ("c", 1, 1, 0, 3, 1, 2),
        ("d", 31, 1, -1, 1, 1, 1),
        ("e", 31, 2, 5, 1, 5, 3),
    ]


def test_next_abc_class_starts_after_exactly_80_or_95_percent(spark):
    revenues = {
        "1": 60,
        "2": 20,
        "3": 10,
        "10": 5,
        "9": 5,
        "refunded": -3,
        "unknown": 1000,
    }
    facts_df = frame(
        spark,
        schemas.FACT_ORDERS,
        [{"product_id": key, "total_amount": n} for key, n in revenues.items()],
    )
    products_df = frame(
        spark,
        schemas.DIM_PRODUCTS,
        [(key,) for key in {*revenues, "unsold"} - {"unknown"}],
    )
    assert rows(
        product_abc_classes(facts_df, products_df),
        "product_id",
        "cumulative_share",
        "abc_class",
    ) == [
        ("1", 0.6, "A"),
        ("10", 0.95, "B"),
        ("2", 0.8, "A"),
        ("3", 0.9, "B"),
        ("9", 1.0, "C"),
        ("refunded", None, "none"),
        ("unsold", None, "none"),
    ]


def test_cart_conversion_window_is_0_to_168_hours_inclusive(spark):
    added_at = datetime(2025, 1, 31, 12)
    week = timedelta(hours=168)
    delays = [-ONE_MICROSECOND, timedelta(0), week, week + ONE_MICROSECOND]
    carts_df = frame(
        spark,
        schemas.SHOP_CARTS,
        [(user, user, 1, 1, added_at) for user in range(len(delays))],
    )
    facts = [
        {
            "order_id": "o",
            "user_id": str(user),
            "product_id": "1",
            "order_time": added_at + delay,
        }
        for user, delay in enumerate(delays)
    ]
    monthly_df = cart_conversion(
        carts_df,
        frame(spark, schemas.SHOP_PRODUCTS, []),
        frame(spark, schemas.FACT_ORDERS, facts),
    )
    assert rows(monthly_df) == [(date(2025, 1, 1), None, 4, 2, 2, 0.5, 84.0)]


def test_discount_lookback_includes_day_30_and_excludes_day_31_and_same_day(spark):
    midnight = datetime(2025, 3, 31)
    observed_at = {
        "day 30": midnight - timedelta(30),
        "day 31": midnight - timedelta(30) - ONE_MICROSECOND,
        "same day": midnight,
    }
    prices = [("v", key, ts, Decimal(100)) for key, ts in observed_at.items()]
    prices.append(("v", "day 31", midnight - ONE_MICROSECOND, Decimal("99.99")))
    offers = [
        loaded(
            {
                "vendor": "v",
                "vendor_product_id": key,
                "price": 80.0,
                "original_price": 100.0,
            },
            midnight + ONE_MICROSECOND,
        )
        for key in observed_at
    ]
    crawls_df = frame(spark, schemas.BRONZE_PRODUCTS, offers)
    discounts_df = inflated_discounts(
        crawls_df, frame(spark, schemas.SILVER_PRICES, prices)
    )
    assert rows(discounts_df, "vendor_product_id", "observations", "verdict") == [
        ("day 30", 1, "supported"),
        ("day 31", 1, "inflated"),
        ("same day", 0, "untracked"),
    ]


def test_price_index_carries_forward_over_gaps_and_ignores_new_listings(spark):
    history = [
        ("a", 1, 10),
        ("b", 1, 10),
        ("a", 2, 40),
        ("b", 2, 10),
        ("a", 4, 100),
        ("a", 5, 25),
        ("new", 5, 999),
    ]
    prices = [
        ("v", key, datetime(2025, month, 9), Decimal(price))
        for key, month, price in history
    ]
    expected = [
        (1, 2, 0, None, 100.0),
        (2, 2, 2, 2.0, 200.0),
        (4, 1, 0, None, 200.0),
        (5, 2, 1, 0.25, 50.0),
    ]
    index_df = vendor_price_index(frame(spark, schemas.SILVER_PRICES, prices))
    assert_same_rows(
        index_df.collect(),
        [("v", date(2025, month, 1), *metrics) for month, *metrics in expected],
    )
