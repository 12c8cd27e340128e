"""Neighbours in a global order without a window over all rows.

The key range is cut into tiles. Every row lands in the tile of its key, and
the rows at a tile's edge are repeated in the tile beside it, so a window inside
one tile sees every neighbour. Texts are shuffled once.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILES_PER_PARTITION = 16


def with_tiles(df: DataFrame, order: list[str], tiles: int | None = None) -> DataFrame:
    """Add ``_tile`` and ``_edge`` to rows ordered by the columns ``order``.

    ``_edge`` is 0 for a row in its own tile, 1 for a copy that follows the
    tile's own rows and -1 for a copy that precedes them. The order is circular:
    the first row follows the last one. Nulls come first, and rows with equal
    keys share a tile. Only the two end keys of each tile reach the driver.
    """
    spark = df.sparkSession
    tiles = tiles or TILES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*order)
    ends = (
        df.select(key.alias("k"))
        .repartitionByRange(tiles, "k")
        .withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.min("k").alias("low"), F.max("k").alias("high"))
        .orderBy("part")
        .collect()
    )
    if not ends:
        return df.withColumns({"_tile": F.lit(1), "_edge": F.lit(0)})
    key_type = df.select(key.alias("k")).schema["k"].dataType.simpleString()
    lows = [row["low"].asDict() for row in ends]
    highs = [row["high"].asDict() for row in ends]
    width = math.isqrt(len(ends) - 1) + 1
    spans = [lows[i : i + width] for i in range(0, len(lows), width)]

    def constant(value: list, kind: str):
        return F.from_json(F.lit(json.dumps(value)), kind, {"mode": "FAILFAST"})

    def reached(bounds):
        return F.size(F.filter(bounds, lambda b: b <= F.col("_key")))

    # Two short searches, among the spans of tiles and inside one span, find the tile of a key.
    placed = (
        df.withColumn("_key", key)
        .withColumn("_span", reached(constant([s[0] for s in spans], f"array<{key_type}>")))
        .withColumn("_tile", (F.col("_span") - 1) * width + reached(F.get(constant(spans, f"array<array<{key_type}>>"), F.col("_span") - 1)))
    )
    first = F.get(constant(lows, f"array<{key_type}>"), F.col("_tile") - 1).eqNullSafe(F.col("_key"))
    last = F.get(constant(highs, f"array<{key_type}>"), F.col("_tile") - 1).eqNullSafe(F.col("_key"))
    n = len(ends)

    def place(tile, edge: int):
        return F.struct(tile.cast("int").alias("tile"), F.lit(edge).alias("edge"))

    places = F.array_compact(
        F.array(
            place(F.col("_tile"), 0),
            F.when(first, place(F.when(F.col("_tile") == 1, n).otherwise(F.col("_tile") - 1), 1)),
            F.when(last, place(F.when(F.col("_tile") == n, 1).otherwise(F.col("_tile") + 1), -1)),
        )
    )
    return (
        placed.withColumn("_place", F.explode(places))
        .withColumns({"_tile": F.col("_place.tile"), "_edge": F.col("_place.edge")})
        .drop("_place", "_span", "_key")
    )
