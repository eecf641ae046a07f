"""Reports for running the day: hub summary, gates, late aircraft, customs lag, accuracy of the boards.

They use the feeds that are polled through the day. Times are compared on
the hub's own clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyboard.functions import derive, nested
from skyboard.functions.times import feed_time, first_non_blank, non_blank, seconds_between
from skyboard.operators.feed import distinct_rows
from skyboard.plans.history import DIRECTIONS, deduplicated, feed_with_snapshots, flight_state
from skyboard.plans.live import current_feed
from skyboard.sources import tables


def _is(column: str, *values: str) -> Column:
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def _flight() -> Column:
    return F.concat("IATA", F.lit(" "), "flightnumber")


def _tail() -> Column:
    return nested.aircraft("aircraftInfo")["tail_number"].alias("tail_number")


def hub_day_summary(spark: SparkSession, tables_dir: str, late_after: int = 15) -> DataFrame:
    """Flights listed, cancelled and over ``late_after`` minutes late, with their median delay, per hub and day.

    A flight counts once, by its latest state, on the day of its published time.
    """
    published, actual = feed_time("publishedTime"), feed_time("actualtime")
    delay = F.when(~_is("status", "Cancelled"), seconds_between(published, actual) / 60.0)
    parts = [
        flight_state(spark, tables_dir, d, "hub", "status", "publishedTime", "actualtime", feed="poll")
        .select("hub", F.to_date(published).alias("day"), F.lit(d).alias("direction"), _is("status", "Cancelled").alias("cancelled"), delay.alias("delay"))
        for d in DIRECTIONS
    ]
    figures = []
    for d in DIRECTIONS:
        here = F.col("direction") == d
        figures += [
            F.count_if(here).alias(f"{d}s"),
            F.count_if(here & F.col("cancelled")).alias(f"{d}s_cancelled"),
            F.count_if(here & (F.col("delay") > late_after)).alias(f"{d}s_delayed"),
            F.median(F.when(here, F.col("delay"))).alias(f"{d}s_median_delay"),
        ]
    return parts[0].union(parts[1]).filter("day is not null").groupBy("hub", "day").agg(*figures)


def customs_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from arrival to customs per hub, hall and hour of arrival, from each flight's latest state."""
    iab = derive.iab_flag(derive.precleared_international())
    halls = F.array_compact(F.array(F.when(iab, F.lit("iab")), F.when(derive.fis_flag(iab), F.lit("fis"))))
    actual = feed_time("actualtime")
    lag = seconds_between(actual, feed_time("customsAt")) / 60.0
    state = flight_state(
        spark, tables_dir, "arrival", "hub", halls.alias("halls"), F.hour(actual).alias("hour"), lag.alias("lag"), feed="poll"
    )
    per_hall = state.filter("lag >= 0").select("hub", F.explode("halls").alias("hall"), "hour", "lag")
    return per_hall.groupBy("hub", "hall", "hour").agg(
        F.count("lag").alias("flights"), F.median("lag").alias("median_lag"), F.max("lag").alias("longest_lag")
    )


def gate_uses(spark: SparkSession, tables_dir: str, hold: int) -> DataFrame:
    """When each flight of the current feeds holds its gate: ``hold`` minutes from arrival, or until departure."""
    length = F.make_dt_interval(mins=F.lit(hold))
    parts = []
    for d in DIRECTIONS:
        t = feed_time(first_non_blank("actualtime", "publishedTime"))
        rows = deduplicated(current_feed(spark, tables_dir, d, feed="poll")).filter(~_is("status", "Cancelled"))
        parts.append(rows.select(
            "hub", F.lit(d).alias("direction"), "seq", first_non_blank("mod_gate", "gate").alias("gate"), _flight().alias("flight"),
            _tail(), (t if d == "arrival" else t - length).alias("start"), (t + length if d == "arrival" else t).alias("end"),
        ))
    return parts[0].union(parts[1]).filter(non_blank("gate") & F.col("start").isNotNull())


def gate_conflicts(spark: SparkSession, tables_dir: str, hold: int = 45) -> DataFrame:
    """Pairs of flights that hold one gate at the same time, unless one aircraft flies both.

    All uses last equally long. Time is cut into slots of that length, so a
    use that starts later meets an earlier one in that one's first or second
    slot, and only flights of neighbouring slots are compared.
    """
    if hold <= 0:
        raise ValueError("hold must be at least one minute")
    uses = gate_uses(spark, tables_dir, hold).withColumn("slot", F.floor(F.unix_seconds(F.col("start").cast("timestamp")) / (hold * 60)))
    flight = F.struct("start", "direction", "seq", "end", "tail_number", "flight")
    early = uses.select("hub", "gate", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"), flight.alias("a"))
    pairs = early.join(uses.select("hub", "gate", "slot", flight.alias("b")), ["hub", "gate", "slot"]).filter(
        (F.struct("a.start", "a.direction", "a.seq") < F.struct("b.start", "b.direction", "b.seq")) & (F.col("b.start") < F.col("a.end"))
    )
    same_aircraft = F.coalesce(non_blank("a.tail_number") & (F.col("a.tail_number") == F.col("b.tail_number")), F.lit(False))
    swap = F.struct("b.direction", "b.seq") < F.struct("a.direction", "a.seq")
    ordered = pairs.filter(~same_aircraft).select(
        "*", F.when(swap, F.col("b")).otherwise(F.col("a")).alias("first"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("second")
    )
    return ordered.select(
        "hub", F.col("first.direction").alias("first_direction"), F.col("first.seq").alias("first_seq"),
        F.col("second.direction").alias("second_direction"), F.col("second.seq").alias("second_seq"), "gate",
        F.col("first.flight").alias("first_flight"), F.col("second.flight").alias("second_flight"),
        F.col("b.start").alias("overlap_start"), F.col("a.end").alias("overlap_end"),
    )


def late_inbound_aircraft(spark: SparkSession, tables_dir: str, turnaround: int = 35) -> DataFrame:
    """Departures whose aircraft arrives too late to be ready ``turnaround`` minutes later.

    Arrivals and departures of an aircraft are put in order of their published
    times; each departure then takes the last arrival before it.
    """
    published = feed_time("publishedTime")

    def flights(direction: str, *left_out: str) -> DataFrame:
        rows = distinct_rows(current_feed(spark, tables_dir, direction, feed="poll"))
        return rows.select("*", _tail(), published.alias("published"), _flight().alias("flight")).filter(
            F.col("published").isNotNull() & non_blank("tail_number") & ~_is("status", *left_out)
        )

    inbound = F.struct(
        F.col("seq").alias("seq"), F.col("flight").alias("flight"), F.coalesce(feed_time("actualtime"), "published").alias("time")
    )
    columns = ["hub", "tail_number", "published", "seq", "flight", "publishedTime"]
    arrivals = flights("arrival", "Cancelled").select(*columns, F.lit(1).alias("kind"), inbound.alias("inbound"))
    departures = flights("departure", "OutGate", "InAir", "Cancelled").select(*columns, F.lit(0).alias("kind"))
    order = Window.partitionBy("hub", "tail_number").orderBy("published", "kind", "seq")
    both = arrivals.unionByName(departures, allowMissingColumns=True).withColumn("last", F.last("inbound", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ready = F.col("last.time") + F.make_dt_interval(mins=F.lit(turnaround))
    return both.filter((F.col("kind") == 0) & (ready > F.col("published"))).select(
        "hub", "seq", "flight", "publishedTime", "tail_number", F.col("last.seq").alias("inbound_seq"),
        F.col("last.flight").alias("inbound_flight"), F.col("last.time").alias("inbound_time"),
        F.floor(seconds_between(F.col("published"), ready) / 60).alias("late_minutes"),
    )


def _delays(turnaround: int):
    """Fold over an aircraft's flights of a day: when each one is expected, in seconds, and what that rests on."""
    state = "struct<late: bigint, ends: bigint, landed: boolean, source: bigint, out: array<struct<expected: bigint, source: bigint>>>"

    def step(before: Column, flight: Column) -> Column:
        ready = F.greatest(flight["published"], before["ends"] + turnaround * 60)
        planned = F.when(before["landed"] & (flight["leaves"] == 1), ready).otherwise(flight["published"] + before["late"])
        expected = F.coalesce(flight["actual"], planned)
        result = F.struct(expected.alias("expected"), before["source"].alias("source"))
        return F.struct(
            F.greatest(expected - flight["published"], F.lit(0)).alias("late"), expected.alias("ends"),
            (flight["leaves"] == 0).alias("landed"),
            F.when(flight["actual"].isNotNull(), flight["seq"]).otherwise(before["source"]).alias("source"),
            F.concat(before["out"], F.array(result)).alias("out"),
        ).cast(state)

    first = F.struct(F.lit(0), F.lit(None), F.lit(False), F.lit(None), F.array()).cast(state)
    return F.aggregate("flights", first, step, lambda end: end["out"])


def inbound_delay_chain(spark: SparkSession, tables_dir: str, turnaround: int = 35) -> DataFrame:
    """Departures that a late aircraft will delay, through all its flights of the day.

    An aircraft that lands late leaves ``turnaround`` minutes later at the
    earliest, and carries its delay on to its next flights until one is known
    to be on time. A day's flights of one aircraft are few, so they are
    folded in one row.
    """
    snapshots = tables.read_table(spark, tables_dir, "turn_snapshots").select("snapshot_id", "hub")
    listed = distinct_rows(tables.read_table(spark, tables_dir, "turn_flights"))
    last_seq = F.max("seq").over(Window.partitionBy("snapshot_id", "direction", "id"))
    published, actual = feed_time("publishedTime"), feed_time("actualtime")

    def seconds(t: Column) -> Column:
        return F.unix_seconds(t.cast("timestamp"))

    flight = F.struct(
        seconds(published).alias("published"), (F.col("direction") == "departure").cast("int").alias("leaves"), "seq",
        seconds(actual).alias("actual"), "status", _flight().alias("flight"), "publishedTime",
    )
    known = listed.withColumn("last", last_seq).filter(F.col("id").isNull() | (F.col("seq") == F.col("last")))
    usable = known.withColumn("tail_number", _tail()).filter(
        non_blank("tail_number") & published.isNotNull() & ~_is("status", "Cancelled")
    )
    days = usable.groupBy("snapshot_id", "tail_number").agg(F.sort_array(F.collect_list(flight)).alias("flights"))
    chained = days.withColumn("out", _delays(turnaround)).select("snapshot_id", "tail_number", F.explode(F.arrays_zip("flights", "out")).alias("f"))
    late = F.col("f.out.expected") - F.col("f.flights.published")
    open_departure = (F.col("f.flights.leaves") == 1) & F.col("f.flights.actual").isNull()
    delayed = chained.filter(open_departure & (late > 0)).select(
        "snapshot_id", "tail_number", "f.flights.*", late.alias("late"), F.col("f.out.source").alias("source_seq")
    ).filter(~_is("status", "OutGate", "InAir"))
    return delayed.join(snapshots, "snapshot_id").select(
        "snapshot_id", "seq", "hub", "tail_number", "flight", "publishedTime",
        (feed_time("publishedTime") + F.make_dt_interval(secs=F.col("late"))).alias("expected_time"),
        F.floor(F.col("late") / 60).alias("late_minutes"), "source_seq",
    )


def board_time_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the shown arrival time was from the true one, per hub and hours before arrival.

    A flight's polls of a day are few. They are brought together once, by its
    id, for all steps that need them.
    """
    rows = feed_with_snapshots(spark, tables_dir, "arrival", "poll").filter("id is not null")
    polls = rows.select("id", "snapshot_id", "seq", "hub", "snapshot_ts", "status", "actualtime", "publishedTime").repartition("id")
    flight, poll = Window.partitionBy("id"), Window.partitionBy("id", "snapshot_id").orderBy(F.desc("seq"))
    listings = polls.withColumn("place", F.row_number().over(poll)).filter("place = 1")
    last = F.max_by(F.struct("actualtime", "status", "snapshot_ts"), F.struct("snapshot_ts", "snapshot_id")).over(flight)
    ended = listings.withColumn("last", last).withColumn("arrival", feed_time("last.actualtime"))
    known = ended.filter(
        (F.col("arrival") <= F.col("last.snapshot_ts")) & ~F.coalesce(F.col("last.status") == "Cancelled", F.lit(False))
        & (F.col("snapshot_ts") < F.col("arrival"))
    )
    error = F.abs(seconds_between(feed_time(first_non_blank("actualtime", "publishedTime")), F.col("arrival"))) / 60
    ahead = F.floor(seconds_between(F.col("snapshot_ts"), F.col("arrival")) / 3600).cast("int")
    return known.select("hub", ahead.alias("hours_ahead"), error.alias("error")).filter("error is not null").groupBy("hub", "hours_ahead").agg(
        F.count("*").alias("listings"), F.avg("error").alias("mean_error"),
        F.avg((F.col("error") <= 15).cast("int")).alias("within_15"),
    )
