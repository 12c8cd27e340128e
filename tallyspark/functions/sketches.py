"""Mergeable distinct-count sketches as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct non-null values of ``col`` in the group.

    A HyperLogLog sketch with 2^``lg_config_k`` buckets is aggregated per
    group and read out as a bigint estimate.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))
