"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import final_plan, frame, rows, run_sql
from tillhouse import schemas
from tillhouse.layers import gold
from tillhouse.reports import estimates, queries
from tillhouse.specs import with_dependencies


def test_active_buyer_estimates_are_close_to_exact_counts(spark, data_dir):
    statement = """-- uses: fact_orders, dim_date
        SELECT date_key, list(user_id) FROM fact_orders JOIN dim_date USING (date_key)
        WHERE user_id IS NOT NULL GROUP BY 1"""
    buyers = defaultdict(list, run_sql(data_dir, with_dependencies(statement))[1])
    result = queries.approx_active_buyers(spark, data_dir).collect()
    assert len(result) == 731
    for day, order_count, *estimated in result:
        assert order_count == len(buyers[day])
        exact = [
            len(
                {user for lag in range(window) for user in buyers[day - timedelta(lag)]}
            )
            for window in (1, 7, 30)
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_are_compact_and_merge_over_any_date_range(spark, lake):
    facts = spark.range(600_000).selectExpr(
        "string(id div 2) AS user_id", "DATE '2024-01-01' + int(id % 3) AS date_key"
    )
    sketches = estimates.store_buyer_sketches(lake, facts, gold.dim_date(spark))
    assert max(len(row.buyers) for row in sketches.collect()) < 17_000
    for start, end, exact in [(1, 1, 200_000), (1, 3, 300_000), (4, 9, 0)]:
        estimate = (
            estimates.estimate_distinct_buyers(
                sketches, date(2024, 1, start), date(2024, 1, end)
            )
            .first()
            .buyers
        )
        assert estimate == pytest.approx(exact, rel=0.03)
    no_orders_row = (
        estimates.approx_active_buyers(sketches, gold.dim_date(spark))
        .filter("date_key = '2024-01-10'")
        .first()
    )
    assert no_orders_row[1:] == (0, 0, 0, pytest.approx(300_000, rel=0.03))


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    statement = """-- uses: fact_orders, silver_products
        SELECT coalesce(vendor, 'Unknown'), date_trunc('month', date_key)::DATE,
               list(total_amount ORDER BY total_amount)
        FROM fact_orders LEFT JOIN silver_products USING (product_id)
        WHERE date_key IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2"""
    amounts_by_group = {
        (vendor, month): amounts
        for vendor, month, amounts in run_sql(data_dir, with_dependencies(statement))[1]
    }
    result = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(result) == len(amounts_by_group)
    for vendor, month, order_count, *estimated in result:
        amounts = amounts_by_group[vendor, month]
        assert order_count == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), estimated):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - quantile * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )


def test_quantiles_preserve_decimal_precision_for_large_groups_and_amounts(spark):
    base = Decimal("9000000000000000.01")
    count = 400_000
    facts = spark.range(count).selectExpr(
        "'1' AS product_id",
        "DATE '2025-01-01' AS date_key",
        f"CAST({base} + id AS DECIMAL(18, 2)) AS total_amount",
    )
    ((*_, p50, p90, p99),) = rows(
        estimates.approx_order_value_quantiles(
            facts, frame(spark, schemas.SILVER_PRODUCTS, [])
        )
    )
    assert [
        float(amount - base) / count for amount in (p50, p90, p99)
    ] == pytest.approx([0.5, 0.9, 0.99], abs=0.005)
    assert {amount % 1 for amount in (p50, p90, p99)} == {Decimal("0.01")}


@pytest.mark.parametrize("column", ["product_id", "user_id"])
def test_heavy_hitters_agree_with_exact_counts(spark, data_dir, column):
    counts = dict(
        run_sql(
            data_dir, f"SELECT {column}, count({column}) FROM order_events GROUP BY 1"
        )[1]
    )
    total = sum(counts.values())
    heavy_hitters = rows(
        queries.approx_heavy_hitters(spark, data_dir).filter(
            f"column_name = '{column}'"
        )
    )
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        key for _, key, _, _ in heavy_hitters
    }
    for _, key, estimated_rows, total_rows in heavy_hitters:
        assert counts[key] >= 0.004 * total
        assert (estimated_rows, total_rows) == (
            pytest.approx(counts[key], abs=0.001 * total),
            total,
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(600_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS product_id",
        "CASE WHEN id < 200000 THEN NULL WHEN id < 202000 THEN 7 ELSE id END AS user_id",
    )
    assert rows(estimates.approx_heavy_hitters(events)) == [
        ("product_id", -1, pytest.approx(3000, abs=600), 600_000),
        ("user_id", 7, pytest.approx(2000, abs=400), 400_000),
    ]


def test_heavy_hitters_use_single_scan_and_two_level_merge(spark, sample_dir):
    plan = final_plan(queries.approx_heavy_hitters(spark, sample_dir))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange hashpartitioning"),
        plan.count("SinglePartition"),
    ) == (1, 2, 0)
