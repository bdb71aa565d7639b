"""Small stored profiles per partition, from which any set of partitions is described without reading its rows.

A profile holds an exact row count and mergeable sketches: one for distinct values, one for
quantiles. Merging sketches does not widen their errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehop.plans.naming import quote_ident

# Sizes of the sketches: distinct counts are off by 0.8 % (one standard error), ranks by about 0.3 % of the rows.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 1000


def store_profiles(rows: DataFrame, keys: Sequence[str], distinct: str, measured: str, path: str) -> None:
    """Write one profile per partition of ``rows`` as Parquet: its keys, ``n_rows`` and two sketches.

    ``distinct`` is the column whose values are counted, ``measured`` a number whose quantiles are wanted. The
    sketches are filled where the rows are read, so that a large partition does not meet in one task.
    """
    value = F.col(quote_ident(measured)).cast("double")
    (rows.groupBy(*map(quote_ident, keys)).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg(quote_ident(distinct), DISTINCT_LOG_SIZE).alias("distinct_sketch"),
        F.count(value).alias("n_measured"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("quantile_sketch"))
     .write.parquet(path))


def merged_profiles(profiles: DataFrame, partition_set: Column, quantiles: Sequence[float]) -> DataFrame:
    """Describe sets of partitions by their stored profiles alone.

    ``partition_set`` names the set of each profile. Returns that name, ``n_rows``, ``n_distinct`` and ``quantiles``,
    an array in the order asked for, or NULL if no row of the set has a measured value.
    """
    merged = profiles.groupBy(partition_set.alias("partition_set")).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("n_distinct"),
        F.sum("n_measured").alias("n_measured"), F.kll_merge_agg_double("quantile_sketch", QUANTILE_SIZE).alias("sketch"))
    found = F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))) for q in quantiles])
    return merged.select("partition_set", "n_rows", "n_distinct", F.when(F.col("n_measured") > 0, found).alias("quantiles"))
