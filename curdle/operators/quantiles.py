"""Exact quantiles of large columns without holding a column in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer,
which is fine for a few thousand brand means and wrong for a near-unique column of
billions of rows. ``exact_quantiles`` selects the wanted ranks instead:

1. one pass counts each column and finds its extremes;
2. each refinement pass splits the value range that holds a wanted rank into equal-width
   buckets and counts rows per bucket (an aggregation with map-side combining);
3. the driver keeps, per wanted rank, only the bucket holding it, so the range shrinks by
   about the bucket count per pass; a row reaches the next pass through an equi-join on
   its bucket path with the small broadcast table of kept buckets, so no row is repeated;
4. once a range holds few rows, one window ranks just those rows (a range is refined while
   it holds more than ``small_range`` rows, however many observations they stand for).

Rows may carry a weight (how many observations share the value), so a column can first be
reduced to its distinct values with their counts by an aggregation with map-side
combining; rank positions then count observations, not rows.

What reaches the driver per pass is bounded by (wanted ranks x buckets), never by the data.
Results are exact and interpolate linearly at position q*(n-1), like numpy and pandas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
SMALL_RANGE = 50_000


def _ranks(n: int, q: float) -> tuple[int, int, float]:
    pos = q * (n - 1)
    lo = int(math.floor(pos))
    hi = min(lo + 1, n - 1)
    return lo, hi, pos - lo


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the form numpy uses, so results agree to the last bit."""
    if t == 0 or a == b:
        return a
    d = b - a
    return b - d * (1 - t) if t >= 0.5 else a + d * t


def _path_schema(level: int) -> str:
    return ", ".join(["k string"] + [f"b{i} int" for i in range(1, level + 1)])


def exact_quantiles(
    values: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
    buckets: int = BUCKETS,
    small_range: int = SMALL_RANGE,
    weight: str | None = None,
) -> dict:
    """{key: (count, [quantile per prob])} over the non-null, non-NaN values of each key.

    ``values`` holds a key column and a double value column, with one row per observation,
    or with ``weight`` naming a positive integer column of how many observations each row
    stands for.
    """
    spark = values.sparkSession
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    data = values.select(
        F.col(key).cast("string").alias("k"), F.col(value).cast("double").alias("v"), w.alias("w")
    ).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = {
        r["k"]: (int(r["n"]), r["lo"], r["hi"], int(r["rows"]))
        for r in data.groupBy("k").agg(
            F.sum("w").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("rows")
        ).collect()
    }
    # wanted rank -> state; a window is (key, bucket path) with its value range, its number
    # of observations ("size", what ranks count) and of rows ("rows", what one task sorts)
    targets: dict = {}
    for k, (n, lo, hi, rows_in) in stats.items():
        for q in probs:
            for r in _ranks(n, q)[:2]:
                resolved = lo if (r == 0 or lo == hi) else hi if r == n - 1 else None
                targets.setdefault(
                    (k, r), {"path": (), "lo": lo, "hi": hi, "below": 0, "size": n, "rows": rows_in, "value": resolved}
                )
    frames = [data]  # frames[L]: rows of the windows refined at level L, with b1..bL
    for level in count():  # every pass narrows each range to the values it holds
        open_ = [t for t in targets.values() if t["value"] is None and t["rows"] > small_range and len(t["path"]) == level]
        if not open_:
            break
        windows = {(t_k, t["path"]): (t["lo"], t["hi"]) for (t_k, _), t in targets.items() if t in open_}
        table = spark.createDataFrame(
            [(k, *path, lo, hi) for (k, path), (lo, hi) in windows.items()], _path_schema(level) + ", lo double, hi double"
        )
        path_cols = ["k"] + [f"b{i}" for i in range(1, level + 1)]
        width = F.col("hi") - F.col("lo")
        b = F.least(F.floor((F.col("v") - F.col("lo")) / width * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")
        rows = frames[level].join(F.broadcast(table), path_cols).select(*path_cols, "v", "w", b.alias(f"b{level + 1}"))
        frames.append(rows)
        counted = rows.groupBy(*path_cols, f"b{level + 1}").agg(
            F.sum("w").alias("n"), F.min("v").alias("bmin"), F.max("v").alias("bmax"), F.count(F.lit(1)).alias("r")
        ).collect()
        per_window: dict = {}
        for row in counted:
            path = tuple(row[f"b{i}"] for i in range(1, level + 1))
            per_window.setdefault((row["k"], path), []).append(
                (row[f"b{level + 1}"], row["n"], row["bmin"], row["bmax"], row["r"])
            )
        for (k, r), t in targets.items():
            if t not in open_:
                continue
            within = r - t["below"]
            seen = 0
            for bucket, cnt, bmin, bmax, n_rows in sorted(per_window[(k, t["path"])]):
                if within < seen + cnt:
                    t.update(path=t["path"] + (bucket,), lo=bmin, hi=bmax, below=t["below"] + seen, size=cnt, rows=n_rows)
                    if bmin == bmax:
                        t["value"] = bmin
                    break
                seen += cnt
    pending = [(k, r, t) for (k, r), t in targets.items() if t["value"] is None]
    by_level: dict = {}
    for k, r, t in pending:
        by_level.setdefault(len(t["path"]), []).append((k, r, t))
    for level, items in by_level.items():
        path_cols = ["k"] + [f"b{i}" for i in range(1, level + 1)]
        want = spark.createDataFrame(
            [(k, *t["path"], r - t["below"] + 1, r) for k, r, t in items], _path_schema(level) + ", rn long, tr long"
        )
        windows = want.select(*path_cols).distinct()
        # observations up to and including each row, in value order within its window
        order = Window.partitionBy(*path_cols).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        upto = frames[level].join(F.broadcast(windows), path_cols).withColumn("upto", F.sum("w").over(order))
        asked = want.select(*[F.col(c).alias(f"want_{c}") for c in path_cols], "rn", "tr")
        same = [F.col(c) == F.col(f"want_{c}") for c in path_cols]
        hit = (F.col("upto") - F.col("w") < F.col("rn")) & (F.col("rn") <= F.col("upto"))
        ranked = upto.join(F.broadcast(asked), same + [hit]).select("k", "tr", "v").collect()
        for row in ranked:
            targets[(row["k"], row["tr"])]["value"] = row["v"]
    out: dict = {}
    for k, (n, _lo, _hi, _rows) in stats.items():
        vals = []
        for q in probs:
            r0, r1, frac = _ranks(n, q)
            vals.append(_lerp(targets[(k, r0)]["value"], targets[(k, r1)]["value"], frac))
        out[k] = (n, vals)
    return out
