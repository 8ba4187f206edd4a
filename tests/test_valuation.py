"""Price index, current values, map viewports and code rules against independent results."""

from __future__ import annotations

import numpy as np
import pytest

from hearthgrid.operators import features, valuation
from hearthgrid.plans import labels, sales
from hearthgrid.plans.common import raw


def test_index_equals_least_squares(spark, sf001):
    yearly = sales.plausible_yearly_prices(spark, sf001).join(valuation.dwelling_cities(raw(spark, sf001, "dwellings")), "property_id")
    prices = yearly.toPandas().sort_values(["property_id", "sale_year"])
    got = sales.city_price_index(spark, sf001).toPandas()
    checked = 0
    for city, rows in prices.groupby("city", dropna=False):
        found = got[got.city.isna() if city is None or city != city else got.city == city].set_index("sale_year")
        equations, returns = [], []
        for _, own in rows.groupby("property_id"):
            years, price = own.sale_year.tolist(), own.price.tolist()
            for k in range(1, len(years)):
                equations.append((years[k - 1], years[k]))
                returns.append(np.log(price[k] / price[k - 1]))
        if not equations:
            assert found.empty
            continue
        columns = sorted({y for pair in equations for y in pair})
        if set(columns) != set(found.index):
            continue  # a city with years that no chain links: covered below
        design = np.zeros((len(equations), len(columns)))
        for i, (a, b) in enumerate(equations):
            design[i, columns.index(a)], design[i, columns.index(b)] = -1, 1
        level = np.r_[0, np.linalg.lstsq(design[:, 1:], np.array(returns), rcond=None)[0]]
        assert found.price_index.loc[columns].to_numpy() == pytest.approx(np.exp(level), rel=1e-8)
        assert found.n_pairs.loc[columns].tolist() == np.abs(design).sum(0).tolist()
        checked += 1
    assert checked >= 10


def test_index_and_values_of_few_sales(spark):
    prices = [(1, 2010, 100), (1, 2020, 200), (2, 2020, 50), (2, 2025, 75), (3, 2012, 10), (3, 2013, 20), (4, 2010, 300), (5, 2025, 7), (6, 2013, 5)]
    yearly = spark.createDataFrame(prices, "property_id long, sale_year int, price long")
    dwellings = spark.createDataFrame([(k, None if k == 6 else " Town") for k in [1, 1, 2, 3, 4, 5, 6]], "property_id long, city_name string")
    index = valuation.city_price_index(yearly, dwellings)
    assert {r.sale_year: (round(r.price_index, 9), r.n_pairs) for r in index.collect()} == {2010: (1, 1), 2020: (2, 2), 2025: (3, 1)}
    values = {r.property_id: r.estimated_price for r in valuation.current_values(yearly, dwellings, index).collect()}
    assert values == {1: pytest.approx(300), 2: 75, 3: None, 4: pytest.approx(900), 5: 7, 6: None}


def test_codes_out_of_range(spark):
    rows = [(1, 2015, 5, 1), (2, 2015, 4, 3), (3, 2015, None, None), (4, 2015, 10, 0)]
    snapshot = spark.createDataFrame(rows, "property_id long, snapshot_year int, horizon_years short, distance_method short")
    found = features.snapshot_domain_violations(snapshot).select("property_id", "rule", "value").collect()
    assert sorted(map(tuple, found)) == [(2, "distance_method", 3), (2, "horizon_years", 4), (4, "distance_method", 0)]


def test_yearly_prices_do_not_sort_all_sales(spark, sf001):
    plan = labels.yearly_prices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
