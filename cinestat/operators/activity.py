"""When users rate: sittings of a user, and days on which a movie's ratings surge.

Both look along a time line of one user or movie. Neither line is handled rating by
rating in one task, so a user or movie with a large share of all ratings is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A longer pause between two ratings of a user, in seconds, starts a new session.
SESSION_GAP = 1800
#: Time lines are first cut into slots of so many seconds.
SLOT_SECONDS = 86_400
#: Ratings that one task sorts and groups into sessions, about; it takes several hundred bytes of memory for each.
TASK_RATINGS = 400_000


def _follows(earlier: Column, later: Column, gap: int) -> Column:
    """Whether ``later`` still belongs to the session of ``earlier``; not beyond the range of 64 bits either."""
    return F.coalesce(F.try_subtract(later, earlier) <= gap, F.lit(False))


def _slot(time: Column) -> Column:
    return F.call_function("div", time, F.lit(SLOT_SECONDS).cast("bigint"))


def _over_midnight(sittings: DataFrame, gap: int, tasks: int) -> DataFrame:
    """One row per session and movie, from ratings with the ``start`` of their sitting in a day, where sittings may run on."""
    parts = (
        sittings.select("user_id", "start", "movie_id", "timestamp")
        .repartition(tasks, "user_id", "start")
        .groupBy("user_id", "start", "movie_id")
        .agg(F.max("timestamp").alias("last"), F.count("*").alias("n"))
    )
    by_user = Window.partitionBy("user_id").orderBy("start")
    runs_on = _follows(F.lag("last").over(by_user), F.col("start"), gap)
    # One row per sitting is enough to tell which ones run on, so a user's ratings needn't be in one task.
    heads = (
        parts.groupBy("user_id", "start").agg(F.max("last").alias("last"))
        .repartition(tasks, "user_id")
        .withColumn("head", F.when(~runs_on, F.col("start")))
        .select("user_id", "start", F.max("head").over(by_user).alias("session_start"))
    )
    return (
        # Every part has a head. A left join adds no test for nulls to one side, so both sides can share one shuffle.
        parts.join(heads, ["user_id", "start"], "left")
        .repartition(tasks, "user_id", "session_start", "movie_id")
        .groupBy("user_id", "session_start", "movie_id")
        .agg(F.max("last").alias("last"), F.sum("n").alias("n"))
        .select("user_id", _slot(F.col("session_start")).alias("slot"), "session_start", "last", "n", F.lit(1).alias("new_movie"))
        .repartition(tasks, "user_id", "slot")
    )


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per session: ``user_id, session_start, session_end, n_ratings, n_movies``.

    A rating more than ``gap`` seconds after the user's previous one starts a session. Ratings are first cut
    into sittings within each day. A sitting further than ``gap`` from the other days is a whole session and is
    counted where it is. Only the ratings of the others are shuffled again, to join sittings over midnight.
    Ratings without a user or time take no part.

    Tasks get a fixed number of ratings, about, so that more ratings make more tasks and not larger ones.
    ``ratings`` is counted for that before it is read, so it had better be a written table than a long plan.
    """
    tasks = ratings.count() // TASK_RATINGS + 1
    times = (
        ratings.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", "movie_id", "timestamp", _slot(F.col("timestamp")).alias("slot"))
        .repartition(tasks, "user_id", "slot")
    )
    in_slot = Window.partitionBy("user_id", "slot").orderBy("timestamp")
    so_far = in_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_slot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = F.when(~_follows(F.lag("timestamp").over(in_slot), F.col("timestamp"), gap), F.col("timestamp"))
    sittings = times.select("*", starts.alias("starts"), F.max("timestamp").over(whole).alias("slot_end")).select(
        "user_id", "movie_id", "timestamp", "slot", "slot_end",
        F.max("starts").over(so_far).alias("start"), F.max("starts").over(whole).alias("last_start"),
    )
    # Nothing of another day is near if the time a gap earlier or later is still of this day.
    after_other = _slot(F.try_subtract("start", F.lit(gap))) == F.col("slot")
    before_other = (F.col("start") < F.col("last_start")) | (_slot(F.try_add("slot_end", F.lit(gap))) == F.col("slot"))
    alone = F.coalesce(after_other & before_other, F.lit(False))
    of_movie = Window.partitionBy("user_id", "slot", "start", "movie_id").orderBy("timestamp")
    within = sittings.filter(alone).select(
        "user_id", "slot", F.col("start").alias("session_start"), F.col("timestamp").alias("last"), F.lit(1).alias("n"),
        (F.row_number().over(of_movie) == 1).cast("int").alias("new_movie"),
    )
    # Both are dealt by user and day, so that they are counted together without another shuffle.
    return (
        within.unionByName(_over_midnight(sittings.filter(~alone), gap, tasks))
        .groupBy("user_id", "slot", "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("n").alias("n_ratings"), F.sum("new_movie").alias("n_movies"))
        .drop("slot")
    )


def rating_bursts(ratings: DataFrame, least: int = 20) -> DataFrame:
    """Days on which a movie's ratings of one week reach three times the weekly average of four weeks before.

    One row ``movie_id, day, n_week, n_before`` per burst day. Ratings are counted by movie and day before
    anything else, so the trailing windows run over at most one row per calendar day of a movie.
    Times before 1970 or after the year 9999 take no part.
    """
    in_range = ratings.filter((F.col("timestamp") >= 0) & (F.col("timestamp") < F.lit(253402300800)))
    day = F.call_function("div", F.col("timestamp"), F.lit(86_400).cast("bigint")).cast("int")
    daily = in_range.groupBy("movie_id", day.alias("_day")).agg(F.count("*").alias("n"))
    days = Window.partitionBy("movie_id").orderBy("_day")
    counted = daily.select(
        "movie_id",
        "_day",
        F.sum("n").over(days.rangeBetween(-6, 0)).alias("n_week"),
        F.coalesce(F.sum("n").over(days.rangeBetween(-34, -7)), F.lit(0).cast("bigint")).alias("n_before"),
    )
    bursts = counted.filter((F.col("n_week") >= least) & (4 * F.col("n_week") >= 3 * F.col("n_before")))
    # Made into dates only here: before the windows, the dates would be shuffled along with the day numbers.
    return bursts.select("movie_id", F.date_from_unix_date("_day").alias("day"), "n_week", "n_before")
