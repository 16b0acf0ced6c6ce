"""Profiling of a table: shape, types, nulls, distinct counts, roles and distributions.

Each profile is one aggregation over all profiled columns at once, so the number of scans
does not grow with the number of columns. Only per-column results (their size set by the
number of columns, or columns x bins) come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdle.functions.cleaning import epoch_seconds
from curdle.operators.quantiles import exact_quantiles

CAT_THRESHOLD = 10  # non-string columns with fewer distinct values are categorical
CAR_THRESHOLD = 20  # string columns with more distinct values are high-cardinality
QUANTILES = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)
QUANTILE_NAMES = ("p05", "p10", "p20", "p30", "p40", "p50", "p60", "p70", "p80", "p90", "p95", "p99")
BINS = 20


def _is_string(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def numeric_value(df: DataFrame, c: str) -> Column:
    """A column as double; timestamps as UTC epoch seconds."""
    dt = df.schema[c].dataType
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return epoch_seconds(F.col(c).cast("timestamp_ntz") if isinstance(dt, T.TimestampType) else F.col(c))
    return F.col(c).cast("double")


def profiled(df: DataFrame, weight: str | None) -> list[str]:
    """The columns to profile: all but the one that says how many rows each row stands for."""
    return [c for c in df.columns if c != weight]


def _times(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)


def _stack(row: DataFrame, names: Sequence[str], prefix: str, out: str, kind: str = "bigint") -> DataFrame:
    pairs = ", ".join(f"{_quote_literal(c)}, CAST(`{prefix}{i}` AS {kind})" for i, c in enumerate(names))
    return row.select(F.expr(f"stack({len(names)}, {pairs}) AS (column_name, {out})"))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_shape(df: DataFrame, n_columns: int | None = None) -> DataFrame:
    """Rows and columns; ``n_columns`` is for a table whose rows ``df`` has, but not all columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(n_columns or len(df.columns)).cast("int").alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Position, type and non-null count of every column, from one aggregation."""
    row = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    counts = _stack(row, df.columns, "c", "n_non_null")
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(df.columns)],
        "position int, column_name string, data_type string",
    )
    return types.join(counts, "column_name").select("position", "column_name", "data_type", "n_non_null")


def null_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    columns = profiled(df, weight)
    nulls = [F.coalesce(F.sum(F.when(F.col(c).isNull(), _times(weight))), F.lit(0)) for c in columns]
    return _stack(df.agg(*[n.alias(f"c{i}") for i, n in enumerate(nulls)]), columns, "c", "n_null")


def distinct_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Exact distinct non-null values per column (text compared exactly)."""
    columns = profiled(df, weight)
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    return _stack(row, columns, "c", "n_distinct")


def _measurable(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.NumericType, T.TimestampType, T.TimestampNTZType))


def _moment_aggs(value: Column, i: int, weight: str | None = None) -> list[Column]:
    ends = [F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}")]
    if weight is None:
        return [F.count(value).alias(f"n{i}"), F.avg(value).alias(f"m{i}"), F.stddev_samp(value).alias(f"s{i}"), *ends]
    n = F.coalesce(F.sum(F.when(value.isNotNull(), F.col(weight))), F.lit(0))
    total, squares = F.sum(F.col(weight) * value), F.sum(F.col(weight) * value * value)
    spread = F.greatest(squares - total * total / F.nullif(n, F.lit(0)), F.lit(0.0))
    return [
        n.alias(f"n{i}"), F.try_divide(total, n).alias(f"m{i}"),
        F.when(n > 1, F.sqrt(F.try_divide(spread, n - 1))).alias(f"s{i}"), *ends,
    ]


def _moments_of(row, i: int) -> tuple:
    """(count, mean, sample std, min, max) of slot i of an aggregated row."""
    return int(row[f"n{i}"]), row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]


def column_moments(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> dict:
    """{column: (count, mean, sample std, min, max)} of numeric values, from one aggregation."""
    nums = _numeric_frame(df, columns, weight)
    row = nums.agg(*[a for i in range(len(columns)) for a in _moment_aggs(F.col(f"v{i}"), i, weight)]).first()
    return {c: _moments_of(row, i) for i, c in enumerate(columns)}


def _distinct_with_sketch(df: DataFrame, columns: Sequence[str], rsd: float, exact_below: int) -> dict:
    """{column: distinct count}: HyperLogLog++ estimates, small ones recounted exactly.

    Columns whose estimate is under ``exact_below`` get an exact distinct count in a
    second pass; those columns are low-cardinality, so map-side combining keeps that pass
    cheap.
    """
    est = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    values = {c: int(est[f"c{i}"]) for i, c in enumerate(columns)}
    small = [c for c in columns if values[c] < exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(F.col(c)).alias(f"c{i}") for i, c in enumerate(small)]).first()
        values.update({c: int(exact[f"c{i}"]) for i, c in enumerate(small)})
    return values


# Width of the hash bit map that sizes column roles (one bit per hash value mod 64).
ROLE_BITS = 64


def _hash_bit(df: DataFrame, c: str) -> Column:
    """One bit of a 64-bit map chosen by the hash of a non-null value; null for null.

    Doubles are normalised first (negative zero to zero, every NaN to one NaN) so that
    values Spark counts as one distinct value set one bit.
    """
    value = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        value = F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0))
    bit = F.pmod(F.xxhash64(value), F.lit(ROLE_BITS)).cast("int")
    return F.when(F.col(c).isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def _role_pass(df: DataFrame, measure: bool = True, weight: str | None = None) -> tuple[int, dict, dict]:
    """(n_rows, {column: set bits of its hash map}, {column: moments}) from one aggregation.

    Each distinct non-null value sets one bit, so the set bits never exceed the number of
    distinct values. The aggregation is plain bitwise OR, sums and extremes, all inside
    code generation. Moments are taken only with ``measure``, for the numeric and
    timestamp columns.
    """
    columns = profiled(df, weight)
    measured = [c for c in columns if measure and _measurable(df, c)]
    row = df.agg(
        F.coalesce(F.sum(_times(weight)), F.lit(0)).alias("n_rows"),
        *[F.bit_or(_hash_bit(df, c)).alias(f"c{i}") for i, c in enumerate(columns)],
        *[a for i, c in enumerate(measured) for a in _moment_aggs(numeric_value(df, c), i, weight)],
    ).first()
    bits = {c: bin((row[f"c{i}"] or 0) & (2**ROLE_BITS - 1)).count("1") for i, c in enumerate(columns)}
    moments = {c: _moments_of(row, i) for i, c in enumerate(measured)}
    return int(row["n_rows"]), bits, moments


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000, weight: str | None = None) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches, recounted exactly where they are small.

    Counts under ``exact_below`` are exact; larger ones carry the sketch's error (rsd,
    about 1% by default). No pass shuffles the distinct values of a large column.
    """
    values = _distinct_with_sketch(df, profiled(df, weight), rsd, exact_below)
    return df.sparkSession.createDataFrame(
        [(c, n) for c, n in values.items()], "column_name string, n_distinct bigint"
    )


def _role(df: DataFrame, c: str, n: int, cat_th: int, car_th: int) -> str:
    if _is_string(df, c):
        return "categorical" if n <= car_th else "high_cardinality"
    return "numeric_categorical" if n < cat_th else "numeric"


def _lower_role_limit(df: DataFrame, c: str, cat_th: int, car_th: int) -> int:
    """The most distinct values of the lower role (categorical or numeric_categorical)."""
    return car_th if _is_string(df, c) else cat_th - 1


def _role_open(df: DataFrame, c: str, bits: int, cat_th: int, car_th: int) -> bool:
    """Whether a column's set hash bits leave its role undecided, so it needs a count.

    More set bits than the lower role's limit prove more distinct values than that limit,
    so the upper role (high_cardinality, numeric) is certain without counting.
    """
    return bits <= _lower_role_limit(df, c, cat_th, car_th)


def _upper_role(df: DataFrame, c: str) -> str:
    return "high_cardinality" if _is_string(df, c) else "numeric"


def classify(
    df: DataFrame, cat_th: int = CAT_THRESHOLD, car_th: int = CAR_THRESHOLD, exact: bool = True, weight: str | None = None
) -> tuple[int, list]:
    """(n_rows, [(column, n_distinct, role)]) from one aggregation.

    Strings: categorical up to car_th distinct values, else high_cardinality. Others:
    numeric_categorical below cat_th, else numeric (timestamps and ids included).

    With ``exact=False`` the roles are still exact, but a column whose hash bit map
    already proves it above the thresholds gets no count (n_distinct is None): only
    columns the map leaves open (see ``_role_open``) are counted exactly, so the values
    of wide columns are never shuffled.
    """
    columns = profiled(df, weight)
    if exact:
        row = df.agg(
            F.coalesce(F.sum(_times(weight)), F.lit(0)).alias("n_rows"),
            *[F.count_distinct(F.col(c)).alias(f"c{i}") for i, c in enumerate(columns)],
        ).first()
        n_rows = int(row["n_rows"])
        counts = {c: int(row[f"c{i}"]) for i, c in enumerate(columns)}
        return n_rows, [(c, counts[c], _role(df, c, counts[c], cat_th, car_th)) for c in columns]
    n_rows, counts, _ = _sized_columns(df, cat_th, car_th, measure=False, weight=weight)
    return n_rows, [(c, counts[c], _role_of(df, c, counts[c], cat_th, car_th)) for c in columns]


def _role_of(df: DataFrame, c: str, n: int | None, cat_th: int, car_th: int) -> str:
    """The role from an exact count, or the upper role when the count was not needed."""
    return _upper_role(df, c) if n is None else _role(df, c, n, cat_th, car_th)


def _sized_columns(
    df: DataFrame, cat_th: int, car_th: int, measure: bool, text: bool = True, weight: str | None = None
) -> tuple[int, dict, dict]:
    """Role pass, then exact distinct counts of the columns whose role it leaves open.

    Returns (n_rows, {column: exact count or None}, moments). With ``text=False`` open
    text columns are not counted either (None): callers that only look for the numeric
    role need nothing about text, which is never numeric.
    """
    n_rows, bits, moments = _role_pass(df, measure, weight)
    open_ = [
        c for c in bits
        if (text or not _is_string(df, c)) and _role_open(df, c, bits[c], cat_th, car_th)
    ]
    counts: dict = {c: None for c in bits}
    if open_:
        exact = df.agg(*[F.count_distinct(F.col(c)).alias(f"c{i}") for i, c in enumerate(open_)]).first()
        counts.update({c: int(exact[f"c{i}"]) for i, c in enumerate(open_)})
    return n_rows, counts, moments


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None) -> tuple[list[str], dict]:
    """The columns to profile as numbers (the numeric role when not given) and their moments.

    When the columns are chosen here, the pass that decides the roles also measures them.
    """
    if columns is not None:
        return list(columns), column_moments(df, columns, weight) if columns else {}
    _, counts, moments = _sized_columns(df, CAT_THRESHOLD, CAR_THRESHOLD, measure=True, text=False, weight=weight)
    chosen = [
        c for c in counts
        if not _is_string(df, c) and _role_of(df, c, counts[c], CAT_THRESHOLD, CAR_THRESHOLD) == "numeric"
    ]
    missing = [c for c in chosen if c not in moments]
    if missing:
        moments.update(column_moments(df, missing, weight))
    return chosen, moments


def classify_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    _, roles = classify(df, weight=weight)
    return df.sparkSession.createDataFrame(roles, "column_name string, n_distinct bigint, role string")


def role_counts(df: DataFrame) -> DataFrame:
    n_rows, roles = classify(df, exact=False)
    return role_sizes(df.sparkSession, n_rows, roles)


def role_sizes(spark: SparkSession, n_rows: int, roles: list) -> DataFrame:
    """Rows, columns and the size of each role list, from (column, count, role) of all columns."""
    count = {r: sum(1 for _, _, x in roles if x == r) for r in ("categorical", "numeric_categorical", "numeric", "high_cardinality")}
    row = (
        n_rows, len(roles), count["categorical"] + count["numeric_categorical"],
        count["numeric_categorical"], count["numeric"], count["high_cardinality"],
    )
    return spark.createDataFrame(
        [row],
        "n_rows bigint, n_columns int, n_categorical int, n_numeric_categorical int, n_numeric int, n_high_cardinality int",
    )


def columns_with_role(df: DataFrame, *wanted: str) -> tuple[int, list[str]]:
    """Row count and the columns whose role is one of ``wanted`` (roles exact, counts not needed)."""
    n_rows, roles = classify(df, exact=False)
    return n_rows, [c for c, _, r in roles if r in wanted]


def _value_text(df: DataFrame, c: str) -> Column:
    """A value as text for counting; a negative zero counts with zero, as Spark groups it."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def _value_counts(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """(slot, value, n): rows per non-null value of each column, from one aggregation."""
    texts = df.select(*[_value_text(df, c).alias(f"v{i}") for i, c in enumerate(columns)], _times(weight).alias("w"))
    long = texts.unpivot(["w"], [f"v{i}" for i in range(len(columns))], "slot", "value").where(F.col("value").isNotNull())
    return long.groupBy("slot", "value").agg(F.sum("w").alias("n"))


CATEGORY_SCHEMA = "column_name string, value string, n bigint, ratio double"


def category_summary(df: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None) -> DataFrame:
    """Count and percentage of all rows for each value of each categorical column.

    Nulls count in the denominator but get no row. The columns are unpivoted into one
    (column, value) stream and counted by a single aggregation.

    When the columns are not given, a role pass keeps the columns that may be
    categorical (their hash bit map leaves the role open; see ``_role_open``). Their
    value counts are computed once and kept on the executors; the number of values per
    column (one row per column) decides each role exactly, and only the columns found
    categorical, at most car_th or cat_th values each, come back to the driver. Two passes
    over the table in all, and no distinct values of a wide column are ever shuffled.
    """
    spark = df.sparkSession
    if columns is None:
        n_rows, bits, _ = _role_pass(df, measure=False, weight=weight)
        candidates = [c for c in bits if _role_open(df, c, bits[c], CAT_THRESHOLD, CAR_THRESHOLD)]
        if not candidates:
            return spark.createDataFrame([], CATEGORY_SCHEMA)
        counted = _value_counts(df, candidates, weight).persist()
        try:
            sizes = {r["slot"]: int(r["n_values"]) for r in counted.groupBy("slot").agg(F.count(F.lit(1)).alias("n_values")).collect()}
            keep = {
                f"v{i}": c for i, c in enumerate(candidates)
                if _role(df, c, sizes.get(f"v{i}", 0), CAT_THRESHOLD, CAR_THRESHOLD) in ("categorical", "numeric_categorical")
            }
            rows = counted.where(F.col("slot").isin(list(keep))).collect() if keep else []
        finally:
            counted.unpersist()
        return spark.createDataFrame(
            [(keep[r["slot"]], r["value"], int(r["n"]), 100.0 * r["n"] / n_rows) for r in rows], CATEGORY_SCHEMA
        )
    n_rows = df.agg(F.sum(_times(weight))).first()[0] or 0
    if not columns:
        return spark.createDataFrame([], CATEGORY_SCHEMA)
    names = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(f"v{i}"), F.lit(c))])
    return _value_counts(df, columns, weight).select(
        names[F.col("slot")].alias("column_name"),
        "value",
        "n",
        (F.lit(100.0) * F.col("n") / F.lit(float(n_rows))).alias("ratio"),
    )


def _numeric_frame(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    further = [] if weight is None else [F.col(weight)]
    return df.select(*[numeric_value(df, c).alias(f"v{i}") for i, c in enumerate(columns)], *further)


def numeric_summary(
    df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False, accuracy: int = 10_000, weight: str | None = None
) -> DataFrame:
    """Count, mean, sample std, min, max and twelve quantiles per numeric column.

    Exact quantiles come from distributed rank selection (see quantiles.py); with
    ``approximate`` they come from percentile_approx sketches (rank error <= 1/accuracy).
    """
    columns, moments = numeric_columns(df, columns, weight)
    spark = df.sparkSession
    schema = "column_name string, count bigint, mean double, std double, min double, max double, " + ", ".join(
        f"{q} double" for q in QUANTILE_NAMES
    )
    if not columns:
        return spark.createDataFrame([], schema)
    nums = _numeric_frame(df, columns, weight)
    if approximate and weight is None:
        row = nums.agg(*[F.percentile_approx(f"v{i}", list(QUANTILES), accuracy) for i in range(len(columns))]).first()
        quant = {c: list(row[i] or [None] * len(QUANTILES)) for i, c in enumerate(columns)}
    else:
        long = nums.withColumn("w", _times(weight)).unpivot(["w"], [f"v{i}" for i in range(len(columns))], "k", "v").where(
            F.col("v").isNotNull() & ~F.isnan("v")
        )
        # Each column reduced to its distinct values with their counts (combined map-side,
        # so repeated values never travel one by one); the selection reads this table on
        # every pass, so it is kept.
        weighted = long.groupBy("k", "v").agg(F.sum("w").alias("n")).persist()
        try:
            res = exact_quantiles(weighted, "k", "v", QUANTILES, weight="n")
        finally:
            weighted.unpersist()
        quant = {c: res.get(f"v{i}", (0, [None] * len(QUANTILES)))[1] for i, c in enumerate(columns)}
    out = []
    for c in columns:
        cnt, mean, std, lo, hi = moments[c]
        out.append((c, cnt, mean, std, lo, hi, *[None if x is None else float(x) for x in quant[c]]))
    return spark.createDataFrame(out, schema)


def _edges(lo: float, hi: float, bins: int) -> list[float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    return [i * step + lo for i in range(bins)] + [hi]


def _bins(long: DataFrame, bins: int) -> DataFrame:
    """The equal-width bin of v per row, with the edge corrections numpy.histogram applies.

    ``long`` has columns v, lo, hi, step and norm (the column's range). The steps are
    separate projections so that no sub-expression is repeated.
    """
    def edge(k: str) -> Column:
        return F.when(F.col(k) >= bins, F.col("hi")).otherwise(F.col(k).cast("double") * F.col("step") + F.col("lo"))

    first = F.least(((F.col("v") - F.col("lo")) * F.col("norm")).cast("int"), F.lit(bins - 1))
    staged = long.withColumn("b0", first)
    staged = staged.withColumn("b1", F.when(F.col("v") < edge("b0"), F.col("b0") - 1).otherwise(F.col("b0")))
    staged = staged.withColumn("b1_next", F.col("b1") + 1)
    up = (F.col("v") >= edge("b1_next")) & (F.col("b1") != bins - 1)
    return staged.withColumn("bin", F.when(up, F.col("b1") + 1).otherwise(F.col("b1")))


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = BINS, weight: str | None = None) -> DataFrame:
    """Equal-width bin counts per numeric column, empty bins included.

    The range is [min, max] (a constant column spans its value +/- 0.5); bins are
    half-open except the last. Extremes come from one aggregation (the one that picks the
    columns when they are not given); the columns are then
    unpivoted, joined to their (broadcast, one row per column) ranges and counted by one
    more aggregation with map-side combining.
    """
    columns, moments = numeric_columns(df, columns, weight)
    spark = df.sparkSession
    schema = "column_name string, bin int, lo double, hi double, n bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    nums = _numeric_frame(df, columns, weight).withColumn("w", _times(weight))
    grid = []
    ranges = []
    for i, c in enumerate(columns):
        lo, hi = moments[c][3], moments[c][4]
        if lo is None:
            continue
        edges = _edges(lo, hi, bins)
        grid += [(c, b, edges[b], edges[b + 1]) for b in range(bins)]
        step = (edges[-1] - edges[0]) / bins
        ranges.append((f"v{i}", edges[0], edges[-1], step, bins / (edges[-1] - edges[0])))
    if not grid:
        return spark.createDataFrame([], schema)
    bounds = spark.createDataFrame(ranges, "slot string, lo double, hi double, step double, norm double")
    long = nums.unpivot(["w"], [r[0] for r in ranges], "slot", "v").where(F.col("v").isNotNull())
    binned = _bins(long.join(F.broadcast(bounds), "slot"), bins)
    counts = binned.groupBy("slot", "bin").agg(F.sum("w").alias("n"))
    names = spark.createDataFrame([(f"v{i}", c) for i, c in enumerate(columns)], "slot string, column_name string")
    counts = counts.join(F.broadcast(names), "slot").select("column_name", "bin", "n")
    frame = spark.createDataFrame(grid, "column_name string, bin int, lo double, hi double")
    return frame.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    Null (never an error) when a column is constant on those rows or fewer than two remain.
    Two passes: column means (taken from the pass that picks the columns when they are not
    given), then plain sums of mean-shifted values and their products per null pattern (rows grouped by which columns are present). Sums keep the aggregation
    small and code-generated; shifting by the mean keeps them accurate. The driver merges
    the few null-pattern groups per pair.
    """
    columns, moments = numeric_columns(df, columns)
    k = len(columns)
    groups = []
    if k:
        nums = _numeric_frame(df, columns)
        shift = [0.0 if moments[c][1] is None else float(moments[c][1]) for c in columns]
        centred = nums.select(
            *[(F.col(f"v{i}") - F.lit(shift[i])).alias(f"d{i}") for i in range(k)],
            F.concat(*[F.when(F.col(f"v{i}").isNull(), "0").otherwise("1") for i in range(k)]).alias("mask"),
        )
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.sum(f"d{i}").alias(f"s{i}") for i in range(k)]
        aggs += [F.min(f"d{i}").alias(f"lo{i}") for i in range(k)] + [F.max(f"d{i}").alias(f"hi{i}") for i in range(k)]
        aggs += [F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
        groups = centred.groupBy("mask").agg(*aggs).collect()
    return correlations(df.sparkSession, columns, groups)


def correlations(spark: SparkSession, columns: Sequence[str], groups: list) -> DataFrame:
    """Correlation of every ordered pair from sums per set of columns that are present (``mask``)."""
    out = []
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            both = [g for g in groups if g["mask"][i] == "1" and g["mask"][j] == "1"]
            n, sx, sy, sxx, syy, sxy = (sum(g[name] for g in both) for name in ("n", f"s{i}", f"s{j}", f"p{i}_{i}", f"p{j}_{j}", f"p{i}_{j}"))
            varied = all(min(g[f"lo{x}"] for g in both) < max(g[f"hi{x}"] for g in both) for x in (i, j)) if both else False
            r = None
            if n >= 2 and varied:
                vx, vy = sxx - sx * sx / n, syy - sy * sy / n
                if vx > 0 and vy > 0:
                    r = max(-1.0, min(1.0, (sxy - sx * sy / n) / (vx * vy) ** 0.5))
            out.append((columns[i], columns[j], r))
            if i != j:
                out.append((columns[j], columns[i], r))
    return spark.createDataFrame(out, "column_a string, column_b string, r double")


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first n rows by an explicit order, with pos 1..n (a distributed top-k)."""
    cols = list(columns or df.columns)
    order = [F.col(c).asc() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *cols)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The last n rows by an explicit order, shown in forward order with pos 1..n."""
    cols = list(columns or df.columns)
    back = [F.col(c).desc() for c in order_by]
    top = df.orderBy(*back).limit(n)
    fwd = [F.col(c).asc() for c in order_by]
    return top.select(F.row_number().over(Window.orderBy(*fwd)).cast("int").alias("pos"), *cols)
