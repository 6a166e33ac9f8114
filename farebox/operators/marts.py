"""The enriched ride mart and its daily and monthly city aggregates.

The mart joins each ride to small dimensions (ZIPs, cities, dates: their
sizes follow the ZIP and calendar domains, not the ride count). Each
dimension is broadcast only after its row count is checked against a limit;
a larger one is joined by shuffle. The ZIP-to-city join is done once and the
result serves both the pickup and the dropoff role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import trip_duration_seconds
from farebox.functions.arithmetic import div_half_up
from farebox.operators.reports import one_row

# Largest dimension (rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows.

    Counting a dimension is cheap; the check keeps a dimension that grows
    past the limit from being broadcast.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


# ---------------------------------------------------------------- ride mart


def zip_cities(zipcodes: DataFrame, cities: DataFrame) -> DataFrame:
    """Each ZIP row with its city name and state (left join: a missing city gives nulls)."""
    c = cities.select(F.col("city_key").alias("__ck"), "city_name", "state_code")
    return zipcodes.join(small_side(c), zipcodes["city_key"] == c["__ck"], "left").select(
        "zipcode_key", "zipcode", "city_name", "state_code"
    )


def fct_rides(rides: DataFrame, zipcodes: DataFrame, cities: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per ride with pickup/dropoff ZIP, city and state, pickup calendar
    attributes and the duration in whole seconds. Every join is a left join:
    a ride is never dropped, and lookups without a match give nulls."""
    zc = small_side(zip_cities(zipcodes, cities))
    pick = zc.select(
        F.col("zipcode_key").alias("__pk"),
        F.col("zipcode").alias("pickup_zipcode"),
        F.col("city_name").alias("pickup_city"),
        F.col("state_code").alias("pickup_state"),
    )
    drop = zc.select(
        F.col("zipcode_key").alias("__dk"),
        F.col("zipcode").alias("dropoff_zipcode"),
        F.col("city_name").alias("dropoff_city"),
        F.col("state_code").alias("dropoff_state"),
    )
    d = small_side(
        dates.select(
            F.col("date_key").alias("__date"),
            F.col("full_date").alias("pickup_date"),
            F.col("year_num").alias("pickup_year"),
            F.col("month_num").alias("pickup_month"),
            F.col("day_name").alias("pickup_day_name"),
        )
    )
    joined = (
        rides.join(pick, rides["pickup_zipcode_key"] == pick["__pk"], "left")
        .join(drop, rides["dropoff_zipcode_key"] == drop["__dk"], "left")
        .join(d, rides["pickup_date_key"] == d["__date"], "left")
    )
    return joined.select(
        "ride_key",
        "pickup_ts",
        "dropoff_ts",
        "pickup_zipcode",
        "pickup_city",
        "pickup_state",
        "dropoff_zipcode",
        "dropoff_city",
        "dropoff_state",
        "pickup_date",
        "pickup_year",
        "pickup_month",
        "pickup_day_name",
        "fare_amount",
        trip_duration_seconds(F.col("pickup_ts"), F.col("dropoff_ts")).alias("trip_duration_seconds"),
    )


# ---------------------------------------------------------------- aggregates


def ride_measures() -> list[Column]:
    """ride_count, total_fare (exact), avg_fare (mean to six places, then two,
    half up) and avg_trip_seconds (mean rounded half up)."""
    return [
        F.count(F.lit(1)).alias("ride_count"),
        F.sum("fare_amount").cast("decimal(22,2)").alias("total_fare"),
        F.round(F.avg("fare_amount"), 2).cast("decimal(13,2)").alias("avg_fare"),
        _mean_half_up(F.col("trip_duration_seconds")).alias("avg_trip_seconds"),
    ]


def _mean_half_up(value: Column) -> Column:
    """Mean of the non-null integers rounded half up (away from zero) to a whole
    number, as a double; null when there is none. Computed from the exact sum
    and count, so floating-point error cannot move a mean across a .5 boundary."""
    n = F.count(value)
    return F.when(n > 0, div_half_up(F.sum(value.cast("decimal(38,0)")), n).cast("double"))


def agg_daily(fct: DataFrame) -> DataFrame:
    """Rides and fares per pickup date, city and state (null groups kept)."""
    return fct.groupBy("pickup_date", "pickup_city", "pickup_state").agg(*ride_measures())


def agg_monthly(fct: DataFrame) -> DataFrame:
    """Rides and fares per pickup year, month, city and state (null groups kept)."""
    return fct.groupBy("pickup_year", "pickup_month", "pickup_city", "pickup_state").agg(*ride_measures())


def ride_sums() -> list[Column]:
    """Measures that add up over days and cities, from which ``figures`` follow."""
    seconds = F.col("trip_duration_seconds")
    return [
        F.count(F.lit(1)).alias("ride_count"),
        F.sum(F.col("fare_amount").cast("decimal(38,2)")).alias("fare_sum"),
        F.sum(seconds.cast("decimal(38,0)")).alias("duration_sum"),
        F.count(seconds).alias("duration_count"),
    ]


def figures() -> list[Column]:
    """The measures of ``ride_measures`` from summed ``ride_sums``.

    avg_fare is the fare mean carried to six decimals, then to two, both half up;
    avg_trip_seconds the duration mean rounded half up. Both come from exact
    integer arithmetic on the sums.
    """
    cents = (F.col("fare_sum") * F.lit(100)).cast("decimal(38,0)")
    micro_units = div_half_up(cents * F.lit(10_000), F.col("ride_count"))
    seconds = F.when(F.col("duration_count") > 0, div_half_up(F.col("duration_sum"), F.col("duration_count")).cast("double"))
    return [
        F.col("ride_count"),
        F.col("fare_sum").cast("decimal(22,2)").alias("total_fare"),
        (div_half_up(micro_units, F.lit(10_000)) / F.lit(100)).cast("decimal(13,2)").alias("avg_fare"),
        seconds.alias("avg_trip_seconds"),
    ]


def summed(sums: DataFrame, *group: str | Column) -> DataFrame:
    """Rows of ``ride_sums`` added up per group."""
    return sums.groupBy(*group).agg(*[F.sum(name).alias(name) for name in ("ride_count", "fare_sum", "duration_sum", "duration_count")])


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily city figures that were added, removed or changed between two aggregates.

    Both sides hold one row per group. They are stacked and grouped once, so null
    group values meet like any other.
    """
    group = ["pickup_date", "pickup_city", "pickup_state"]
    figures = F.struct("ride_count", "total_fare")
    old = before.select(*group, figures.alias("old"), F.lit(None).cast(after.select(figures).schema[0].dataType).alias("new"))
    new = after.select(*group, F.lit(None).cast(before.select(figures).schema[0].dataType).alias("old"), figures.alias("new"))
    sides = old.unionByName(new).groupBy(*group).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *group,
        change.alias("change"),
        F.col("old.ride_count").alias("old_ride_count"),
        F.col("new.ride_count").alias("new_ride_count"),
        F.col("old.total_fare").alias("old_total_fare"),
        F.col("new.total_fare").alias("new_total_fare"),
    )


def _smallest_reaching(percent: int, value: str) -> Column:
    """The smallest value that at least so many percent of the non-null ones don't exceed."""
    return F.min(F.when((F.col("kind") == value) & (F.col("up_to") * 100 >= F.col("total") * percent), F.col("value")))


def monthly_report(fct: DataFrame) -> DataFrame:
    """Rides, typical fare, long trips, growth and rank of each pickup city and month.

    Groups are those of the monthly aggregate. Medians come from counts of equal
    fares and durations, which are exact, shrink before the shuffle and do not grow
    with a city's rides.
    """
    group = ["pickup_year", "pickup_month", "pickup_city", "pickup_state"]
    cents = (F.col("fare_amount") * 100).cast("bigint")
    values = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (("fare", cents), ("seconds", F.col("trip_duration_seconds")))]
    counts = fct.select(*group, F.inline(F.array(*values))).groupBy(*group, "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    # Nulls come last and count for the rides alone.
    ordered = Window.partitionBy(*group, "kind").orderBy(F.col("value").asc_nulls_last())
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
    counts = counts.withColumns({"up_to": F.sum("n").over(ordered), "total": known.over(Window.partitionBy(*group, "kind"))})
    months = counts.groupBy(*group).agg(
        F.sum(F.when(F.col("kind") == "fare", F.col("n"))).alias("ride_count"),
        (_smallest_reaching(50, "fare").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("median_fare"),
        _smallest_reaching(95, "seconds").alias("p95_trip_seconds"),
    )
    month = F.col("pickup_year") * 12 + F.col("pickup_month")
    before = F.sum("ride_count").over(Window.partitionBy("pickup_city", "pickup_state").orderBy(month).rangeBetween(-1, -1))
    rank = F.rank().over(Window.partitionBy("pickup_year", "pickup_month").orderBy(F.desc("ride_count")))
    return months.select(
        "*", F.when(month.isNotNull(), F.coalesce(before, F.lit(0))).alias("previous_rides"), rank.cast("bigint").alias("city_rank")
    )


def city_flows(fct: DataFrame) -> DataFrame:
    """Rides from each city to each other per month, with those in the opposite direction.

    Rides are counted per direction first; each count is then listed under both
    directions, so null cities meet like any other and no join is needed.
    """
    ends = [["pickup_city", "pickup_state"], ["dropoff_city", "dropoff_state"]]
    group = ["pickup_year", "pickup_month", *ends[0], *ends[1]]
    flows = fct.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare"))

    def listed(places: list[str], rides: Column, fare: Column, returns: Column) -> Column:
        sums = [rides.cast("bigint").alias("ride_count"), fare.cast("decimal(22,2)").alias("total_fare"), returns.cast("bigint").alias("return_rides")]
        return F.struct(*[F.col(place).alias(name) for place, name in zip(places, group[2:])], *sums)

    there = listed([*ends[0], *ends[1]], F.col("n"), F.col("fare"), F.lit(0))
    back = listed([*ends[1], *ends[0]], F.lit(0), F.lit(None), F.col("n"))
    both = flows.select(*group[:2], F.inline(F.array(there, back)))
    totals = both.groupBy(*group).agg(
        F.sum("ride_count").alias("ride_count"), F.sum("total_fare").cast("decimal(22,2)").alias("total_fare"), F.sum("return_rides").alias("return_rides")
    )
    return totals.where("ride_count > 0")


def reconciliation(fact: DataFrame, fct: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Ride count and fare total of the fact, the mart and both aggregates side by side."""
    dec = "decimal(22,2)"
    values = one_row(
        fact_count=fact.agg(F.count(F.lit(1))),
        fact_fare=fact.agg(F.sum("fare_amount")),
        mart_count=fct.agg(F.count(F.lit(1))),
        mart_fare=fct.agg(F.sum("fare_amount")),
        daily_count=daily.agg(F.sum("ride_count")),
        daily_fare=daily.agg(F.sum("total_fare")),
        monthly_count=monthly.agg(F.sum("ride_count")),
        monthly_fare=monthly.agg(F.sum("total_fare")),
    )
    rows = [
        F.struct(
            F.lit(measure).alias("measure"),
            *[F.col(f"{side}_{suffix}").cast(dec).alias(f"{side}_value") for side in ("fact", "mart", "daily", "monthly")],
        )
        for measure, suffix in (("ride_count", "count"), ("total_fare", "fare"))
    ]
    return values.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
