"""Entry points that run the reports on a directory of exported tables.

Silver and gold tables are computed on the fly. When a report scans one of them multiple times, the required columns
are materialized first.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.views import Views
from tillhouse.reports import (
    carts,
    customers,
    estimates,
    order_prices,
    places,
    price_cuts,
    prices,
    products,
    revenue,
)
from tillhouse.sources.inputs import read_input
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue for each day with orders, sorted by date."""
    return revenue.revenue_by_day(Views(spark, data_dir).fact_orders)


def revenue_by_vendor_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue and buyers by vendor and year."""
    views = Views(spark, data_dir)
    return revenue.revenue_by_vendor_year(
        views.fact_orders, views.silver_products, views.dim_date
    )


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and buyers by month, with quarter, year and grand totals."""
    views = Views(spark, data_dir)
    return revenue.revenue_calendar_rollup(views.fact_orders, views.dim_date)


def revenue_customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by gender, job and weekday, with all subtotals."""
    views = Views(spark, data_dir)
    return revenue.revenue_customer_cube(
        views.fact_orders, views.dim_users, views.dim_date
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day, year-to-date and year-over-year metrics."""
    views = Views(spark, data_dir)
    return revenue.revenue_trend(views.fact_orders, views.dim_date)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by revenue."""
    views = Views(spark, data_dir)
    return products.top_products_by_month(views.fact_orders, views.dim_products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share."""
    views = Views(spark, data_dir)
    return products.product_abc_classes(views.fact_orders, views.dim_products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that customers order on the same day."""
    return products.products_bought_together(Views(spark, data_dir).fact_orders)


def product_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the purchase transition graph."""
    facts = Views(spark, data_dir).fact_orders.select(
        "order_id", "user_id", "product_id", "order_time"
    )
    return products.product_purchase_rank(materialize(facts))


def cross_vendor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products across vendors by title similarity."""
    return products.cross_vendor_matches(Views(spark, data_dir).silver_products)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime orders, spend, purchase cadence and favourite product."""
    views = Views(spark, data_dir)
    return customers.customer_summary(
        views.fact_orders, views.dim_users, views.dim_date
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    views = Views(spark, data_dir)
    return customers.customer_rfm(views.fact_orders, views.dim_date)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each monthly sign-up cohort who order in each later month."""
    views = Views(spark, data_dir)
    return customers.cohort_retention(views.fact_orders, views.dim_users)


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails and phone numbers."""
    return customers.user_identity_clusters(Views(spark, data_dir).dim_users)


def standardize_user_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user's address into house number, street, ward and city."""
    return places.standardize_user_addresses(Views(spark, data_dir).dim_users)


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and buyers by city and ward."""
    views = Views(spark, data_dir)
    return places.revenue_by_place(views.fact_orders, views.dim_users)


def cart_value_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cart value at current prices, per currency."""
    return carts.cart_value_per_user(
        *map(
            Views(spark, data_dir).input, ("shop_carts", "shop_products", "shop_users")
        )
    )


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cart lines that convert to an order within a week, by month and category."""
    views = Views(spark, data_dir)
    return carts.cart_conversion(
        views.input("shop_carts"), views.input("shop_products"), views.fact_orders
    )


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked price with the listing's previous price."""
    return prices.price_change(materialize(Views(spark, data_dir).silver_prices))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's current price, when that price took effect, and the all-time price range."""
    return prices.latest_price(materialize(Views(spark, data_dir).silver_prices))


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily price per listing, forward-filled over days without observations."""
    return prices.daily_price_series(Views(spark, data_dir).silver_prices)


def vendor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's monthly price index."""
    return prices.vendor_price_index(Views(spark, data_dir).silver_prices)


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check advertised discounts against prices tracked in the preceding 30 days."""
    views = Views(spark, data_dir)
    return prices.inflated_discounts(views.input("product_crawls"), views.silver_prices)


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's price with the tracked price as of the order time."""
    views = Views(spark, data_dir)
    facts = materialize(
        views.fact_orders.select("order_id", "product_id", "order_time", "price")
    )
    return order_prices.order_price_as_of(facts, views.silver_prices)


def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is an outlier for the product."""
    facts = Views(spark, data_dir).fact_orders.select("order_id", "product_id", "price")
    return order_prices.order_price_outliers(materialize(facts))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return order_prices.price_elasticity(Views(spark, data_dir).fact_orders)


def price_cut_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental orders and revenue per tracked price cut, controlling for seasonality and promotions."""
    views = Views(spark, data_dir)
    return price_cuts.price_cut_uplift(views.fact_orders, views.silver_prices)


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers from one stored sketch per day."""
    views = Views(spark, data_dir)
    sketches = estimates.store_buyer_sketches(
        Lake.temporary(spark), views.fact_orders, views.dim_date
    )
    return estimates.approx_active_buyers(sketches, views.dim_date)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per vendor and month."""
    views = Views(spark, data_dir)
    return estimates.approx_order_value_quantiles(
        views.fact_orders, views.silver_products
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products and users in the order events."""
    return estimates.approx_heavy_hitters(read_input(spark, data_dir, "order_events"))
