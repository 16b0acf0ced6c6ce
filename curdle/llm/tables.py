"""Intermediate tables of the operators, and joins that a hot key doesn't stop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curdle.storage import run_dir

#: Positions of a bit map, a prime near 2^24.
MAP_SIZE = 16_777_213


def stored(frame: DataFrame, job: str) -> DataFrame:
    """The same rows, computed once and read back from the cluster's shared folder.

    Later steps then neither repeat the work nor depend on executors that held its results.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def looked_up(rows: DataFrame, answers: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``answers``, which has one row a key, to rows of which very many may share a key.

    The rows ask in as many groups as there are shuffle partitions, dealt by the column
    ``spread_by``, and each group asks once for each of its keys.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asking = rows.withColumn("_group", F.pmod(F.xxhash64(spread_by), F.lit(groups)))
    asked = asking.where(F.col(key).isNotNull()).select(key, "_group").distinct()
    return asking.join(asked.join(answers, key), [key, "_group"], "left").drop("_group")


def bit_map(places: DataFrame) -> np.ndarray | None:
    """Bit map, 2 MB at any size of the input, of the numbers in ``place``, each below MAP_SIZE; none
    if there are none."""
    bits = F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")
    table = places.groupBy(F.expr("place div 64").alias("at")).agg(bits).toArrow()
    if not table.num_rows:
        return None
    words = np.zeros(MAP_SIZE // 64 + 1, np.uint64)
    words[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return words


def in_map(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    return words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1) == 1


def likely_among(keys: DataFrame, key: str) -> Column:
    """Condition on the column ``key`` that holds for all rows whose key is in ``keys``, and for few
    others while keys are fewer than a bit map has places. A join with the keys after it then shuffles
    little else."""
    place = F.pmod(F.xxhash64(key), F.lit(MAP_SIZE))
    found = bit_map(keys.select(place.alias("place")))
    if found is None:
        return F.lit(False)
    shared = keys.sparkSession.sparkContext.broadcast(found)

    @F.arrow_udf("boolean")
    def likely(places: pa.Array) -> pa.Array:
        return pa.array(in_map(shared.value, places.to_numpy(zero_copy_only=False)))

    return likely(place)
