"""The pooled linear demand model, fitted from distributed moments.

units = c + b*price + b_v*volume_g + b_k*packsize + brand effect + flavour effect

One slope b serves every product. Features are zero-filled numerics and one 0/1 indicator
per distinct non-null brand and flavour text (no level dropped), so on complete data each
indicator block duplicates the intercept and the design is singular. The fit returns the
minimum-norm least-squares solution with the intercept outside the norm; the slope,
fitted values and R^2 do not depend on that choice.

How it scales: executors reduce the fact table to one row of count, means and
co-moments per (brand, flavour) cell, with map-side partial aggregation, so a hot product
or brand never concentrates rows in one task. Only that cell table, whose size depends on
the number of levels and not on the number of sales, reaches the driver, which merges the
cells with the parallel-axis formula, eliminates the factor with more levels (its block is
diagonal) and solves a small system for the rest. To
predict, the levels' effects are joined as a table (see ``scoring``).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.functions.cleaning import nan_to_null

NUMERIC = ("price", "volume_g", "packsize")
# Factor column and the prefix of its indicator names ('flavor' is the established spelling).
FACTORS = (("brand", "brand"), ("flavour", "flavor"))
TARGET = "units"
_VARS = ("x_price", "x_volume_g", "x_packsize", "y")


class ModelInputError(ValueError):
    """The fact table cannot be fitted (empty, or null target values)."""


@dataclasses.dataclass(frozen=True)
class DemandModel:
    """An immutable fitted model: intercept, named coefficients and fit statistics."""

    intercept: float
    numeric: tuple[tuple[str, float], ...]
    levels: tuple[tuple[str, str, float], ...]  # (factor column, level text, effect)
    r2: float | None
    n_rows: int
    rank: int
    n_features: int

    @property
    def price_slope(self) -> float | None:
        return dict(self.numeric).get("price")

    def terms(self) -> list[tuple[str, float]]:
        """('intercept', c), numeric terms, then 'brand_<level>' and 'flavor_<level>' terms."""
        prefix = dict(FACTORS)
        out = [("intercept", self.intercept)]
        out += list(self.numeric)
        out += [(f"{prefix[f]}_{level}", est) for f, level, est in self.levels]
        return out

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, estimate double")

    def effects(self, factor: str) -> dict[str, float]:
        return {level: est for f, level, est in self.levels if f == factor}


@dataclasses.dataclass(frozen=True)
class Moments:
    """Merged sufficient statistics of the fact table for the demand model."""

    n: int
    mean: np.ndarray  # over _VARS
    scatter: np.ndarray  # centred cross products over _VARS
    minimum: np.ndarray
    maximum: np.ndarray
    levels: dict  # factor -> sorted list of levels
    level_n: dict  # (factor, level) -> count
    level_dev: dict  # (factor, level) -> sum over its rows of (v - mean), over _VARS
    cross_n: dict  # (brand level, flavour level) -> count
    cells: list  # (brand, flavour, count, means, population co-moments, sum of the target)


def feature_frame(fact: DataFrame, target: str = TARGET) -> DataFrame:
    """Zero-filled numeric inputs, the target and the factor columns of every fact row."""
    return fact.select(
        *[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)).alias(f"x_{c}") for c in NUMERIC],
        F.col(target).cast("double").alias("y"),
        *[F.col(f) for f, _ in FACTORS],
    )


def cell_moments(fact: DataFrame, target: str = TARGET) -> DataFrame:
    """One row per (brand, flavour) cell: counts, extremes, means and population co-moments.

    The number of rows depends only on the number of levels, never on the number of sales.
    """
    x = feature_frame(fact, target)
    aggs = [F.count(F.lit(1)).alias("n"), F.count("y").alias("n_y"), F.sum("y").alias("sum_y")]
    for i, v in enumerate(_VARS):
        aggs += [F.min(v).alias(f"lo_{i}"), F.max(v).alias(f"hi_{i}"), F.avg(v).alias(f"m_{i}")]
    for i in range(len(_VARS)):
        for j in range(i, len(_VARS)):
            aggs.append(F.covar_pop(_VARS[i], _VARS[j]).alias(f"c_{i}_{j}"))
    return x.groupBy(*[f for f, _ in FACTORS]).agg(*aggs)


def merge_moments(rows: Sequence) -> Moments:
    """Merge per-cell statistics on the driver (parallel-axis formula; exact integer counts)."""
    k = len(_VARS)
    cells = []
    n = 0
    n_y = 0
    lo = np.full(k, np.inf)
    hi = np.full(k, -np.inf)
    for r in rows:
        d = r.asDict()
        cn = int(d["n"])
        if cn == 0:
            continue
        n += cn
        n_y += int(d["n_y"])
        m = np.array([d[f"m_{i}"] if d[f"m_{i}"] is not None else 0.0 for i in range(k)], dtype=float)
        c = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                val = d[f"c_{i}_{j}"]
                c[i, j] = c[j, i] = 0.0 if val is None else float(val)
        for i in range(k):
            if d[f"lo_{i}"] is not None:
                lo[i] = min(lo[i], d[f"lo_{i}"])
                hi[i] = max(hi[i], d[f"hi_{i}"])
        cells.append((d["brand"], d["flavour"], cn, m, c, d["sum_y"]))
    if n == 0:
        raise ModelInputError("the fact table is empty: there is nothing to fit")
    if n_y < n:
        raise ModelInputError(f"{n - n_y} fact rows have a null {TARGET}; the target must be complete")
    mean = sum(cn * m for _, _, cn, m, _, _ in cells) / n
    scatter = np.zeros((k, k))
    for _, _, cn, m, c, _ in cells:
        dev = m - mean
        scatter += cn * c + cn * np.outer(dev, dev)
    level_n: dict = {}
    level_dev: dict = {}
    cross_n: dict = {}
    for b, f, cn, m, _, _ in cells:
        dev = cn * (m - mean)
        for factor, level in (("brand", b), ("flavour", f)):
            if level is None:
                continue
            key = (factor, level)
            level_n[key] = level_n.get(key, 0) + cn
            level_dev[key] = level_dev.get(key, 0.0) + dev
        if b is not None and f is not None:
            cross_n[(b, f)] = cross_n.get((b, f), 0) + cn
    levels = {
        factor: sorted(level for (fa, level) in level_n if fa == factor) for factor, _ in FACTORS
    }
    return Moments(n, mean, scatter, lo, hi, levels, level_n, level_dev, cross_n, cells)


def _min_norm_weights(mo: Moments, numeric: Sequence[str], y: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray], int]:
    """Weights of the numeric features and of both factors' levels, and the rank of the design.

    No row has two levels of a factor, so that factor's block of the normal equations is
    diagonal: the factor with more levels is eliminated, which leaves a system of the numeric
    features and the other factor's levels. Of all least-squares solutions the one with the
    least norm is returned, the intercept outside the norm: the null space of the small system
    extends to that of the whole one and is projected out.
    """
    at = [NUMERIC.index(name) for name in numeric]
    varies = (mo.maximum[at] > mo.minimum[at]).astype(float)
    few, many = sorted((factor for factor, _ in FACTORS), key=lambda factor: len(mo.levels[factor]))
    count = {f: np.array([mo.level_n[(f, level)] for level in mo.levels[f]], float) for f in (few, many)}
    dev = {f: np.array([mo.level_dev[(f, level)] for level in mo.levels[f]]).reshape(-1, len(_VARS)) for f in (few, many)}
    place = {f: {level: i for i, level in enumerate(mo.levels[f])} for f in (few, many)}
    both = np.zeros((len(count[many]), len(count[few])))
    for (brand, flavour), n in mo.cross_n.items():
        level = {"brand": brand, "flavour": flavour}
        if level[many] is not None and level[few] is not None:
            both[place[many][level[many]], place[few][level[few]]] = n

    # Columns that stay: intercept, numeric features, levels of the smaller factor.
    num = slice(1, 1 + len(at))
    rest = slice(1 + len(at), None)
    kept = np.diag(np.concatenate([[float(mo.n)], np.zeros(len(at)), count[few]]))
    kept[num, num] = mo.scatter[np.ix_(at, at)] * np.outer(varies, varies)
    kept[0, rest] = kept[rest, 0] = count[few]
    kept[rest, num] = dev[few][:, at] * varies
    kept[num, rest] = kept[rest, num].T
    target = np.concatenate([[0.0], mo.scatter[at, y] * varies, dev[few][:, y]])
    share = np.hstack([count[many][:, None], dev[many][:, at] * varies, both]) / count[many][:, None]
    small = kept - share.T @ (share * count[many][:, None])

    diagonal = np.diag(kept)
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1.0))
    size, vectors = np.linalg.eigh(small * np.outer(scale, scale))
    solid = size > 1e-10 * max(1.0, size.max())
    right = scale * (target - share.T @ dev[many][:, y])
    found = scale * (vectors[:, solid] @ ((vectors[:, solid].T @ right) / size[solid]))
    free = scale[:, None] * vectors[:, ~solid]
    weights = np.concatenate([found[1:], dev[many][:, y] / count[many] - share @ found])
    null = np.vstack([free[1:], -share @ free])
    if null.shape[1]:
        basis, _ = np.linalg.qr(null)
        weights = weights - basis @ (basis.T @ weights)
    split = len(at), len(at) + len(count[few])
    of_levels = {few: weights[split[0] : split[1]], many: weights[split[1] :]}
    return weights[: split[0]], varies, of_levels, len(weights) - null.shape[1]


def solve(mo: Moments, numeric: Sequence[str] = NUMERIC, target: str = TARGET) -> DemandModel:
    """Fit the model on merged moments, with the given numeric features; the target may be another
    numeric input instead of units."""
    y = len(_VARS) - 1 if target == TARGET else NUMERIC.index(target)
    weights, varies, of_levels, rank = _min_norm_weights(mo, numeric, y)
    at = [NUMERIC.index(name) for name in numeric]
    intercept = float(mo.mean[y] - mo.mean[at] @ weights)
    explained = float((mo.scatter[at, y] * varies) @ weights)
    level_terms = []
    for factor, _ in FACTORS:
        for level, weight in zip(mo.levels[factor], of_levels[factor].tolist()):
            intercept -= mo.level_n[(factor, level)] / mo.n * weight
            explained += mo.level_dev[(factor, level)][y] * weight
            level_terms.append((factor, level, weight))
    if mo.n < 2:
        r2 = None
    elif mo.maximum[y] == mo.minimum[y]:
        r2 = 1.0  # a constant target is fitted exactly by the intercept
    else:
        r2 = float(explained / mo.scatter[y, y])
    numeric_terms = tuple(zip(numeric, weights.tolist()))
    return DemandModel(intercept, numeric_terms, tuple(level_terms), r2, mo.n, rank, len(numeric) + len(level_terms))


def collect_moments(fact: DataFrame, target: str = TARGET) -> Moments:
    """Run the single aggregation pass over the fact table and merge its cells."""
    return merge_moments(cell_moments(fact, target).collect())


def fit_demand(fact: DataFrame, exclude: Sequence[str] = ()) -> DemandModel:
    """Ordinary least squares of units on price, volume, pack size, brand and flavour."""
    return solve(collect_moments(fact), [c for c in NUMERIC if c not in exclude])


def fit_full_and_baseline(fact: DataFrame) -> tuple[DemandModel, DemandModel]:
    """The full model and the model without price, from one pass over the data."""
    mo = collect_moments(fact)
    return solve(mo, NUMERIC), solve(mo, [c for c in NUMERIC if c != "price"])
