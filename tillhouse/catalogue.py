"""Registry of the reports and streaming jobs that can be run by name."""

from collections.abc import Callable
from inspect import Parameter, signature
from typing import Any

from tillhouse.layers import gold, history
from tillhouse.learning import (
    categories,
    demand,
    recommendations,
    repeat_purchases,
    segments,
)
from tillhouse.quality import bronze, monitors, raw, star, topic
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
from tillhouse.streaming import (
    cart_matches,
    dashboards,
    landing,
    orders,
    price_alerts,
    sessions,
)


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


REPORTS = _index_by_name(
    revenue.revenue_by_day,
    revenue.revenue_by_vendor_year,
    revenue.revenue_calendar_rollup,
    revenue.revenue_customer_cube,
    revenue.revenue_trend,
    products.top_products_by_month,
    products.product_abc_classes,
    products.products_bought_together,
    products.product_purchase_rank,
    products.cross_vendor_matches,
    customers.customer_summary,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.user_identity_clusters,
    history.fact_user_versions,
    gold.order_calendar,
    places.standardize_user_addresses,
    places.revenue_by_place,
    carts.cart_value_per_user,
    carts.cart_conversion,
    prices.price_change,
    prices.latest_price,
    prices.daily_price_series,
    prices.vendor_price_index,
    prices.inflated_discounts,
    order_prices.order_price_as_of,
    order_prices.order_price_outliers,
    order_prices.price_elasticity,
    price_cuts.price_cut_uplift,
    estimates.approx_active_buyers,
    estimates.approx_order_value_quantiles,
    estimates.approx_heavy_hitters,
    topic.order_micro_batches,
    topic.topic_delivery_audit,
    raw.raw_schema_drift,
    raw.raw_file_audit,
    raw.crawl_run_health,
    bronze.quarantine_orders,
    bronze.order_version_conflicts,
    bronze.order_arrival_delay,
    bronze.bronze_column_profile,
    monitors.load_volume_alerts,
    monitors.price_tracking_gaps,
    star.daily_coverage,
    star.gold_quality_checks,
    star.fact_orphans,
    star.user_source_reconciliation,
    categories.predict_product_category,
    recommendations.recommend_products,
    repeat_purchases.repeat_purchase_scores,
    segments.customer_segments,
    demand.product_demand_forecast,
)

STREAMS = _index_by_name(
    landing.land_orders,
    orders.deduplicate_orders,
    orders.feed_live_orders,
    orders.upsert_order_facts,
    dashboards.track_hourly_revenue,
    dashboards.track_trending_products,
    sessions.track_sessions,
    cart_matches.match_carts,
    price_alerts.alert_on_price_drops,
)


def required_inputs(function: Callable) -> list[str]:
    """Return the required parameters of a report or job, which are named after its input tables."""
    return [
        name
        for name, parameter in signature(function).parameters.items()
        if parameter.default is Parameter.empty
    ]


def call_with_inputs(function: Callable, resolve_input: Callable[[str], Any]) -> Any:
    """Call a report or job with ``resolve_input(name)`` for each of its required inputs."""
    return function(*map(resolve_input, required_inputs(function)))
