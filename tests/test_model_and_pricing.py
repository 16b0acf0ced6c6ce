"""The distributed fit against a dense brute-force solve, and the pricing branches."""

import numpy as np
import pytest

from curdle.operators import pricing
from curdle.operators.fact import enrich_sales
from curdle.operators.iterative import fit_iterative
from curdle.operators.model import DemandModel, ModelInputError, fit_demand, fit_full_and_baseline
from curdle.sources.tables import read_products, read_sales


def dense_fit(fact_pdf, with_price=True):
    """Minimum-norm least squares by SVD on the centred dense design (the brute force)."""
    numeric = (["price"] if with_price else []) + ["volume_g", "packsize"]
    cols = [fact_pdf[c].astype(float).fillna(0.0).to_numpy() for c in numeric]
    names = list(numeric)
    for col, prefix in (("brand", "brand"), ("flavour", "flavor")):
        for level in sorted({v for v in fact_pdf[col] if isinstance(v, str)}):
            cols.append((fact_pdf[col] == level).astype(float).to_numpy())
            names.append(f"{prefix}_{level}")
    x = np.column_stack(cols)
    y = fact_pdf["units"].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    w, *_ = np.linalg.lstsq(xc, yc, rcond=None)
    r2 = 1 - ((yc - xc @ w) ** 2).sum() / (yc ** 2).sum()
    return dict(zip(names, w)) | {"intercept": y.mean() - x.mean(0) @ w}, r2


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_fit_matches_dense_solve(spark, request, which):
    folder = request.getfixturevalue(which)
    fact = enrich_sales(read_sales(spark, folder), read_products(spark, folder))
    pdf = fact.toPandas()
    full, base = fit_full_and_baseline(fact)
    for model, with_price in ((full, True), (base, False)):
        want, r2 = dense_fit(pdf, with_price)
        got = dict(model.terms())
        assert set(got) == set(want)
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-7, abs=1e-7), k
        assert model.r2 == pytest.approx(r2, rel=1e-9)
    assert full.r2 >= base.r2 - 1e-12


def test_fit_does_not_depend_on_partitioning(spark, sf001):
    fact = enrich_sales(read_sales(spark, sf001), read_products(spark, sf001))
    a = dict(fit_demand(fact).terms())
    b = dict(fit_demand(fact.repartition(3)).terms())
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9)


def test_iterative_fit_agrees_with_closed_form(spark, sf001):
    fact = enrich_sales(read_sales(spark, sf001), read_products(spark, sf001))
    exact = fit_demand(fact)
    it = fit_iterative(fact)
    assert it["price_slope"] == pytest.approx(exact.price_slope, rel=1e-4)
    assert it["r2"] == pytest.approx(exact.r2, rel=1e-4)
    assert it["iterations"] > 0


def test_clear_errors_on_null_units_and_empty_input(spark):
    products = spark.createDataFrame([(1, "A", "x", 1.0, 1)], "product_id bigint, brand string, flavour string, volume_g double, packsize bigint")
    sales = spark.createDataFrame([(1, 1.0, None, "2024-01-01"), (1, 2.0, 3.0, "2024-01-01")], "product_id bigint, price double, units double, date string")
    with pytest.raises(ModelInputError, match="null"):
        fit_demand(enrich_sales(sales, products))
    with pytest.raises(ModelInputError, match="empty"):
        fit_demand(enrich_sales(sales.limit(0), products))


CASES = [
    # a, b, pmin, pmed, pmax, price, units, revenue, rule
    (3, -20, 0.05, 0.5, 1, 0.10, 1.0, 0.10, "lower"),
    (90, -20, 0.04, 0.045, 0.05, 0.06, 88.8, 5.33, "upper"),
    (10, -20, 2, 2.5, 3, 1.60, -22.0, 0.00, "lower"),
    (50, 0, 1, 2, 4, 2.00, 50.0, 100.00, "median"),
    (50, 5, 1, 2, 4, 2.00, 60.0, 120.00, "median"),
    (50, 0, 0.02, 0.04, 0.06, 0.04, 50.0, 2.00, "median"),
    (90, -20, None, None, None, None, 90.0, 0.00, "no_price"),
]


@pytest.mark.parametrize("case", CASES)
def test_pricing_branches(spark, case):
    a, b, pmin, pmed, pmax, price, units, revenue, rule = case
    model = DemandModel(float(a), (("price", float(b)),), (), None, 1, 1, 1)
    products = spark.createDataFrame([(1, "A", "x", 1.0, 1)], "product_id bigint, brand string, flavour string, volume_g double, packsize bigint")
    bounds = spark.createDataFrame(
        [] if pmin is None else [(1, float(pmin), float(pmed), float(pmax))],
        "product_id bigint, pmin double, pmed double, pmax double",
    )
    row = pricing.round_prices(pricing.recommend(pricing.guardrails(products, bounds), model)).first()
    assert (row.optimal_price, row.pred_units, row.pred_revenue, row.price_rule) == (price, units, revenue, rule)


def test_no_price_within_bounds_beats_the_recommendation(spark, sf001):
    sales, products = read_sales(spark, sf001), read_products(spark, sf001)
    model = fit_demand(enrich_sales(sales, products))
    recs = pricing.recommendations(products, sales, model).where("price_rule <> 'no_price'").collect()
    b = model.price_slope
    assert b < 0
    for r in recs:
        lo, hi = r.low, r.high
        if lo > hi:
            continue
        grid = np.linspace(lo, hi, 101)
        best = max(max(0.0, p) * max(0.0, r.base_units + b * p) for p in grid)
        assert r.pred_revenue >= best - 1e-9


def test_brand_price_response_matches_brute_force(spark):
    from curdle.operators.grouping import brand_price_response

    rng = np.random.default_rng(21)
    products = spark.createDataFrame(
        [(1, "Alder"), (2, "Alder"), (3, "Birch"), (4, None), (5, "Birch"), (6, "Cedar")],
        "product_id bigint, brand string",
    )
    rows = []
    for _ in range(600):
        p = int(rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]))  # product 1 is hot; 7 is unknown
        price = float(np.round(rng.uniform(1, 3), 2)) if p != 5 else 2.0  # product 5 never changes price
        roll = rng.random()
        price = None if roll < 0.03 else float("nan") if roll < 0.05 else price
        rows.append((p, price, float(rng.integers(0, 80) - (10 * (price or 0)))))
    rows.append((None, 1.5, 4.0))
    sales = spark.createDataFrame(rows, "product_id bigint, price double, units double")
    got = {r.brand: r for r in brand_price_response(sales, products).collect()}

    brand_of = {1: "Alder", 2: "Alder", 3: "Birch", 5: "Birch", 6: "Cedar"}
    want = {}
    for b in sorted(set(brand_of.values())):
        sxx = sxy = n = sp = su = 0.0
        movers = 0
        for pid in [k for k, v in brand_of.items() if v == b]:
            pts = [(x, y) for q, x, y in rows if q == pid and x is not None and not np.isnan(x)]
            if not pts:
                continue
            xs, ys = np.array(pts).T
            sxx_p = ((xs - xs.mean()) ** 2).sum()
            sxx += sxx_p
            sxy += ((xs - xs.mean()) * (ys - ys.mean())).sum()
            n += len(xs)
            sp += xs.sum()
            su += ys.sum()
            movers += sxx_p > 0
        want[b] = (movers, n, sxy / sxx, sp / n, su / n)
    assert set(got) == set(want)
    for b, (movers, n, slope, mp, mu) in want.items():
        r = got[b]
        assert (r.n_products, r.n_obs) == (movers, n)
        assert r.within_slope == pytest.approx(slope, rel=1e-9)
        assert (r.mean_price, r.mean_units) == (pytest.approx(mp, rel=1e-12), pytest.approx(mu, rel=1e-12))
        assert r.elasticity == pytest.approx(slope * mp / mu, rel=1e-9)


def _round_even(x, d):
    return None if x is None else float(np.round(x, d)) + 0.0


def test_within_brand_prices_match_brute_force(spark):
    # made-up products: brand A falls with price, brand B rises, C never changes price,
    # product 5 has no brand and product 6 never sells with a usable price
    products = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "B"), (4, "C"), (5, None), (6, "A")], "product_id bigint, brand string"
    ).selectExpr("product_id", "brand", "'plain' AS flavour", "CAST(125.0 AS DOUBLE) AS volume_g", "CAST(4 AS BIGINT) AS packsize")
    rng = np.random.default_rng(8)
    rows = []
    for pid, base, slope in ((1, 90, -20), (2, 40, -5), (3, 10, 3), (4, 30, 0), (5, 50, -10)):
        for _ in range(60):
            price = 2.0 if pid == 4 else float(np.round(rng.uniform(1, 3), 2))
            rows.append((pid, price, float(round(base + slope * price + rng.normal(0, 2)))))
    rows += [(1, None, 5.0), (1, float("nan"), 7.0), (6, None, 3.0), (9, 2.0, 1.0)]
    sales = spark.createDataFrame(rows, "product_id bigint, price double, units double")
    got = {r.product_id: r for r in pricing.within_brand_prices(products, sales).collect()}

    brand_of = {1: "A", 2: "A", 3: "B", 4: "C", 5: None, 6: "A"}
    pts = {p: [(x, y) for q, x, y in rows if q == p and x is not None and not np.isnan(x)] for p in brand_of}
    sxx, sxy = {}, {}
    for p, b in brand_of.items():
        if b is None or not pts[p]:
            continue
        xs, ys = np.array(pts[p]).T
        sxx[b] = sxx.get(b, 0.0) + ((xs - xs.mean()) ** 2).sum()
        sxy[b] = sxy.get(b, 0.0) + ((xs - xs.mean()) * (ys - ys.mean())).sum()
    assert set(got) == set(brand_of)
    for p, brand in brand_of.items():
        r = got[p]
        b = sxy[brand] / sxx[brand] if brand in sxx and sxx[brand] > 0 else None
        if not pts[p]:
            assert (r.price_rule, r.optimal_price) == ("no_price", None)
            continue
        xs, ys = np.array(pts[p]).T
        slope = 0.0 if b is None else b
        a = ys.mean() - slope * xs.mean()
        lo, hi = max(0.1, 0.8 * xs.min()), 1.2 * xs.max()
        if slope < 0:
            peak = -a / (2 * slope)
            price = min(max(peak, lo), hi)
            rule = "upper" if max(peak, lo) > hi else "lower" if peak < lo else "interior"
        else:
            price, rule = float(np.median(xs)), "median"
        units = a + slope * price
        assert r.price_rule == rule, p
        assert r.brand_slope == _round_even(b, 6)
        assert r.base_units == _round_even(a, 2)
        assert r.optimal_price == _round_even(price, 2)
        assert r.pred_units == _round_even(units, 1)
        assert r.pred_revenue == _round_even(max(0.0, price) * max(0.0, units), 2)
    assert got[1].price_rule in ("interior", "lower", "upper") and got[3].price_rule == "median"
