"""Hourly call-volume forecasting per routing queue.

A seasonal-profile forecast: for every queue and hour of the week, the average number of
calls over the most recent ``recent_weeks`` weeks of history (hours without calls count
as zero), blended with the average over the whole history. Everything is a grouped
aggregation; the future hours are generated per queue from the horizon length, so the
output grows with queues × horizon, not with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.functions import epoch_micros, norm_code
from lakegraph.sources.store import materialize

HOURS_PER_WEEK = 168


def hour_number(ts) -> F.Column:
    """Whole hours from 1970-01-01 to a zone-less timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def extend_profile(hourly: DataFrame, queues: DataFrame, last: int, horizon_hours: int, recent_weeks: int = 8,
                   recent_weight: float = 0.7) -> DataFrame:
    """Forecast of each queue for the hours after ``last``: (queue, hour, forecast), 0 where a queue has no history.

    hourly: ``queue``, ``hour`` (number of the hour), ``n`` calls; hours after ``last`` are ignored.
    """
    known = hourly.where(F.col("hour") <= last)
    first = known.agg(F.min("hour")).first()[0]
    weeks = max(1.0, (last - (last if first is None else first) + 1) / HOURS_PER_WEEK)
    week_hour = F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("week_hour")
    recent = F.when(F.col("hour") > last - recent_weeks * HOURS_PER_WEEK, F.col("n")).otherwise(0)
    profile = known.groupBy("queue", week_hour).agg(
        (F.sum("n") * (1 - recent_weight) / weeks + F.sum(recent) * recent_weight / min(float(recent_weeks), weeks))
        .alias("forecast"))
    hours = F.explode(F.sequence(*[F.lit(h).cast("bigint") for h in (last + 1, last + horizon_hours)]))
    ahead = queues.select("queue", hours.alias("hour")).select("*", week_hour)
    return ahead.join(profile, ["queue", "week_hour"], "left").select(
        "queue", "hour", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))


def hourly_forecast(calls: DataFrame, horizon_hours: int = 336, recent_weeks: int = 8,
                    recent_weight: float = 0.7) -> DataFrame:
    """Forecast calls per (queue, hour) for ``horizon_hours`` after the last hour of history.

    Returns routing_queue_cd (trimmed, upper-cased), hour_start, forecast_calls.
    """
    c = (calls.where(F.col("route_call_sk").isNotNull() & F.col("call_start_dtm").isNotNull())
         .groupBy("route_call_sk").agg(F.min("call_start_dtm").alias("start"),
                                       F.min(norm_code("routing_queue_cd")).alias("queue"))
         .where(F.col("queue").isNotNull()))
    hourly = materialize(c.groupBy("queue", hour_number("start").alias("hour")).agg(F.count(F.lit(1)).alias("n")),
                         "hourly-calls")
    last = hourly.agg(F.max("hour")).first()[0]
    out = extend_profile(hourly, hourly.select("queue").distinct(), last or 0, horizon_hours, recent_weeks, recent_weight)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return out.select(F.col("queue").alias("routing_queue_cd"),
                      (epoch + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"),
                      F.col("forecast").alias("forecast_calls"))


def forecast_accuracy(calls: DataFrame, holdout_hours: int = 336) -> DataFrame:
    """Error per queue of the forecast for the last ``holdout_hours`` of calls, made from the calls before them.

    ``rmse`` compares the forecast with the hourly calls, hours without calls counting 0;
    ``naive_rmse`` does so for each hour's calls one holdout earlier. A call counts once, at its
    earliest start. Calls without key, start or queue are left out; no calls, no rows.
    """
    c = (calls.dropna(subset=["route_call_sk", "call_start_dtm", "routing_queue_cd"]).groupBy("route_call_sk")
         .agg(F.min(F.struct("call_start_dtm", "routing_queue_cd")).alias("call")))
    hourly = materialize(c.groupBy(F.col("call.routing_queue_cd").alias("queue"),
                                   hour_number(F.col("call.call_start_dtm")).alias("hour"))
                         .agg(F.count(F.lit(1)).alias("n")), "hourly-calls")
    last = (hourly.agg(F.max("hour")).first()[0] or 0) - holdout_hours
    ahead = extend_profile(hourly, hourly.select("queue").distinct(), last, holdout_hours)
    earlier = hourly.select("queue", (F.col("hour") + holdout_hours).alias("hour"), F.col("n").alias("naive"))
    both = ahead.join(hourly, ["queue", "hour"], "left").join(earlier, ["queue", "hour"], "left").fillna(0, ["n", "naive"])
    by_hour = F.array_sort(F.collect_list(F.struct("hour", "forecast")))  # one entry per hour of the holdout

    def rmse(forecast: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(forecast) - F.col("n"), F.lit(2.0))))

    return both.groupBy(F.col("queue").alias("routing_queue_cd")).agg(
        F.sum("n").alias("calls"), F.transform(by_hour, lambda x: x.forecast).alias("hourly_forecast"),
        rmse("forecast").alias("rmse"), rmse("naive").alias("naive_rmse"))
