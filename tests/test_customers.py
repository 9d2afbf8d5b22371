"""Customer scores against counts of smaller values. The orders are made up for the test."""

from __future__ import annotations

import datetime as dt

from quarry.plans.customers import customer_orders_df, scored_df

SCHEMA = "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double"


def test_scores_count_customers_with_smaller_values(spark):
    day = dt.datetime(1996, 1, 1)
    orders = [(c, day + dt.timedelta(days=c % 4), price) for c in range(11) for price in [10.25] * (1 + c // 3)]
    orders += [(20, day, None), (21, day, float("nan")), (22, day, float("inf")), (None, day, 5.0), (23, None, 5.0)]
    found = scored_df(customer_orders_df(spark.createDataFrame(orders, SCHEMA))).collect()
    assert {r.o_custkey for r in found} == {*range(11), 20, 21, 22}
    for value, score in (("last_order_at", "recency_score"), ("n_orders", "frequency_score"), ("total_price", "value_score")):
        for r in found:
            assert r[score] == 1 + 5 * sum(other[value] < r[value] for other in found) // len(found)


def test_no_customers(spark):
    assert scored_df(customer_orders_df(spark.createDataFrame([], SCHEMA))).collect() == []
