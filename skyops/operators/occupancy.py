"""How many airplanes will stand at each airport at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.functions.sweeps import running_sum
from skyops.operators.positions import ON_GROUND, flight_positions
from skyops.operators.timetable import TURNAROUND_SECONDS, flight_timetable
from skyops.session import staged
from skyops.sources.snapshot import Snapshot, load_snapshot


def airport_occupancy(snap: Snapshot) -> DataFrame:
    """Per airport the number of stays, the peak of flights that stand there at once, when it begins first and how long it lasts in total.

    A grounded flight stands at its airport from second 0 until its next_time, and every flight for an hour where it
    arrives by the timetable. Each flight counts as one airplane. Columns: airportID, stays, peak, peak_from, peak_seconds.
    """
    waiting = flight_positions(snap["flight"], snap["route_path"], snap["leg"], carry=("next_time",)).filter(
        F.col("airplane_status") == ON_GROUND).select(
        F.col("airport").alias("airportID"), F.lit(0).cast("long").alias("since"), F.col("next_time").cast("long").alias("until"))
    landed = flight_timetable(snap).select(
        F.col("arriving_at").alias("airportID"), F.col("arrives").alias("since"), (F.col("arrives") + TURNAROUND_SECONDS).alias("until"))
    return peaks(waiting.unionByName(landed))


def peaks(stays: DataFrame) -> DataFrame:
    """Sweep over ``stays`` (airportID, since, until): a stay includes its first second, but not the one at which it ends.

    Only the seconds at which something changes are swept, an hour in one task, so a hub is spread over the day.
    """
    changes = stays.filter("since < until").select("airportID", F.inline(F.array(
        F.struct(F.col("since").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("began")),
        F.struct(F.col("until").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("began")))))
    changes = changes.groupBy("airportID", "second").agg(F.sum("change").alias("change"), F.sum("began").alias("began"))
    levels = staged(running_sum(changes, F.col("change"), "level", "second", F.expr("floor(second / 3600)"), ("airportID",)))
    totals = levels.groupBy("airportID").agg(F.sum("began").alias("stays"), F.max("level").alias("peak"))
    # A time at the peak lasts from a second that reaches it to the next change, before which it still holds.
    reaches, holds = F.col("level") == F.col("peak"), F.col("level") - F.col("change") == F.col("peak")
    lasts = F.when(holds, F.col("second")).otherwise(0) - F.when(reaches, F.col("second")).otherwise(0)
    return levels.join(totals, "airportID").groupBy("airportID", "stays", "peak").agg(
        F.min(F.when(reaches, F.col("second"))).alias("peak_from"), F.sum(lasts).alias("peak_seconds"))


def airport_occupancy_job(spark: SparkSession, folder: str) -> DataFrame:
    """airport_occupancy over the tables stored under ``folder``."""
    return airport_occupancy(load_snapshot(spark, folder, ("flight", "route_path", "leg", "airplane")))
