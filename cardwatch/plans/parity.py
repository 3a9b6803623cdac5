"""Distance parity with geography engines.

Warehouses that measure distance between geography points compute the central
angle with ``atan2``, on a sphere of slightly another radius than the mean one.
This job computes movement with that form and radius next to the haversine form
the alert fact uses, so a migration can show, row by row, how far the distances
and speeds of both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.geo import WAREHOUSE_RADIUS_KM, chord_distance_km, speed_kmh
from cardwatch.operators import movement
from cardwatch.plans.core import staged_payments


def warehouse_distance_parity(spark: SparkSession, tables_dir: str, radius_km: float = WAREHOUSE_RADIUS_KM) -> DataFrame:
    """Per payment with a previous one: both distances, both speeds and their differences."""
    moves = movement.with_movement(movement.with_previous(staged_payments(spark, tables_dir)))
    geo_km = chord_distance_km("prev_lat", "prev_lon", "merchant_lat", "merchant_lon", radius_km)
    return (
        moves.where(F.col("prev_trx_at").isNotNull())
        .withColumn("geography_km", geo_km)
        .withColumn("geography_speed_kmh", speed_kmh("geography_km", "time_diff_minutes"))
        .select(
            "trx_id",
            "user_id",
            "trx_at_utc",
            "time_diff_minutes",
            "distance_km",
            "geography_km",
            F.abs(F.col("distance_km") - F.col("geography_km")).alias("distance_diff_km"),
            "speed_kmh",
            "geography_speed_kmh",
            F.abs(F.col("speed_kmh") - F.col("geography_speed_kmh")).alias("speed_diff_kmh"),
        )
    )
