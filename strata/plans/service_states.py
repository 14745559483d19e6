"""Outages and availability of monitored services, from their state history.

A service is up in a second if all of its entries there have state 0, else down, and stays
so until its next entry. Entries count at their own time, in whatever order they arrived,
and an entry that was logged twice changes nothing. Entries without a readable time are
left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.sequences import AFTER, BEFORE, nearest_marks
from strata.plans.capture import NOW, SERVER, state_instant
from strata.session import table

#: A null description stands for the check of the host itself.
SERVICE = (SERVER, "host_name", "service_description")
UP = "0"


def service_seconds(log: DataFrame) -> DataFrame:
    """``service, second, down, worst_state``: one row per service and second with entries."""
    return (log.select(F.struct(*SERVICE).alias("service"), "state",
                       F.unix_seconds(state_instant()).alias("second"))
            .where("second IS NOT NULL").groupBy("service", "second")
            .agg(F.max(F.col("state") != UP).alias("down"), F.max("state").alias("worst_state")))


def outages(log: DataFrame) -> DataFrame:
    """Every longest run of down seconds: service, started, ended (null if it lasts), worst state."""
    seconds = nearest_marks(service_seconds(log), "service", "second", {
        "last_up": (~F.col("down"), BEFORE), "next_up": (~F.col("down"), AFTER)})
    return (seconds.where("down").groupBy("service", "last_up")
            .agg(F.min("second").alias("started"), F.max("next_up").alias("ended"),
                 F.max("worst_state").alias("worst_state"))
            .select("service.*", F.timestamp_seconds("started").alias("started"),
                    F.timestamp_seconds("ended").alias("ended"), "worst_state"))


def availability(log: DataFrame, until: dt.datetime = NOW) -> DataFrame:
    """Observed and down seconds of each host's services per month, and the share they were up.

    A service is observed from its first entry to ``until``; entries from then on are
    ignored. A state that lasts over several months counts in each of them.
    """
    end = F.unix_seconds(F.lit(until).cast("timestamp"))
    seconds = nearest_marks(service_seconds(log).where(F.col("second") < end), "service", "second",
                            {"next": (F.lit(True), AFTER)})
    start, stop = F.timestamp_seconds("second"), F.timestamp_seconds(F.coalesce("next", end))
    months = F.sequence(F.date_trunc("month", start),
                        F.date_trunc("month", stop - F.expr("INTERVAL 1 SECOND")),
                        F.expr("INTERVAL 1 MONTH"))
    parts = seconds.select("service", "down", start.alias("start"), stop.alias("stop"),
                           F.explode(months).alias("month"))
    length = (F.unix_seconds(F.least("stop", F.col("month") + F.expr("INTERVAL 1 MONTH")))
              - F.unix_seconds(F.greatest("start", "month")))
    return (parts.groupBy(f"service.{SERVER}", "service.host_name",
                          F.date_format("month", "yyyy-MM").alias("month"))
            .agg(F.sum(length).alias("observed_seconds"),
                 F.sum(F.when(F.col("down"), length).otherwise(0)).alias("down_seconds"))
            .withColumn("availability", 1 - F.col("down_seconds") / F.col("observed_seconds")))


def outage_peaks(log: DataFrame, until: dt.datetime = NOW) -> DataFrame:
    """Per server and day, the most services that were down in one second, and the first such second.

    Days run from a server's first entry to the last one before ``until``; entries from then
    on are ignored. Changes are summed per second, then within each day, whose seconds are
    bounded; a day's start only adds the number that was down before, so servers with most
    of the entries need no window over all of them.
    """
    day = 86_400
    last_day = F.floor((F.unix_seconds(F.lit(until).cast("timestamp")) - 1) / day)
    used = log.where(state_instant() < F.lit(until).cast("timestamp"))
    first = F.floor(F.min(F.unix_seconds(state_instant())) / day)
    starts = used.groupBy(SERVER).agg(F.explode(F.sequence(first, last_day)).alias("day")).select(
        SERVER, (F.col("day") * day).alias("second"), F.lit(0).alias("change"))
    down = outages(used)
    changes = starts.union(down.select(SERVER, F.unix_seconds("started"), F.lit(1))).union(
        down.where("ended IS NOT NULL").select(SERVER, F.unix_seconds("ended"), F.lit(-1)))
    seconds = changes.groupBy(SERVER, "second").agg(F.sum("change").alias("change")).withColumn(
        "day", F.floor(F.col("second") / day))
    within = Window.partitionBy(SERVER, "day").orderBy("second")
    days = (seconds.withColumn("down", F.sum("change").over(within))
            .groupBy(SERVER, "day").agg(
                F.max(F.struct("down", (-F.col("second")).alias("before"))).alias("peak"),
                F.sum("change").alias("change")))
    earlier = Window.partitionBy(SERVER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return days.select(
        SERVER, F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (F.col("peak.down") + carried).alias("peak_down"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"))


def state_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of every service in ``state_log``."""
    return outages(table(spark, tables_dir, "state_log"))


def state_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly availability of every host in ``state_log``."""
    return availability(table(spark, tables_dir, "state_log"))


def state_outage_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily peaks of services that were down at once, for every server in ``state_log``."""
    return outage_peaks(table(spark, tables_dir, "state_log"))


# Reference SQL (DuckDB): the same reports with whole-service windows -------------------

_SECONDS_SQL = """
SELECT nagios_server, host_name, service_description,
       try_strptime(state_time, '%Y-%m-%d %H:%M:%S') AS t,
       bool_or(state <> '0') AS down, max(state) AS worst
FROM state_log WHERE try_strptime(state_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

OUTAGES_SQL = f"""
WITH s AS ({_SECONDS_SQL}),
g AS (SELECT *, count(*) FILTER (NOT down) OVER w AS island,
             min(t) FILTER (NOT down) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up
      FROM s WINDOW w AS (PARTITION BY nagios_server, host_name, service_description ORDER BY t))
SELECT nagios_server, host_name, service_description, min(t) AS started, max(up) AS ended,
       max(worst) AS worst_state
FROM g WHERE down GROUP BY nagios_server, host_name, service_description, island
"""

AVAILABILITY_SQL = f"""
WITH s AS (SELECT * FROM ({_SECONDS_SQL}) x WHERE t < TIMESTAMP '2024-07-01'),
n AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY nagios_server, host_name, service_description
                                       ORDER BY t), TIMESTAMP '2024-07-01') AS until FROM s),
m AS (SELECT *, unnest(generate_series(date_trunc('month', t), until - INTERVAL 1 SECOND,
                                       INTERVAL 1 MONTH)) AS month FROM n),
p AS (SELECT *, date_diff('second', greatest(t, month), least(until, month + INTERVAL 1 MONTH)) AS len
      FROM m)
SELECT nagios_server, host_name, strftime(month, '%Y-%m') AS month,
       CAST(sum(len) AS BIGINT) AS observed_seconds,
       CAST(coalesce(sum(len) FILTER (down), 0) AS BIGINT) AS down_seconds,
       1 - coalesce(sum(len) FILTER (down), 0) / sum(len) AS availability
FROM p GROUP BY nagios_server, host_name, strftime(month, '%Y-%m')
"""

# Counts the services that are down at each second in which one changes, and at each midnight.
OUTAGE_PEAKS_SQL = f"""
WITH s AS (SELECT * FROM ({_SECONDS_SQL}) x WHERE t < TIMESTAMP '2024-07-01'),
n AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY nagios_server, host_name, service_description
                                       ORDER BY t), TIMESTAMP '2024-07-01') AS until FROM s),
days AS (SELECT nagios_server, unnest(generate_series(date_trunc('day', min(t)),
                TIMESTAMP '2024-06-30', INTERVAL 1 DAY)) AS t FROM s GROUP BY nagios_server),
p AS (SELECT nagios_server, t FROM days UNION SELECT nagios_server, t FROM s),
c AS (SELECT p.nagios_server, p.t, count(n.t) AS down
      FROM p LEFT JOIN n ON n.down AND n.nagios_server IS NOT DISTINCT FROM p.nagios_server
                        AND n.t <= p.t AND p.t < n.until GROUP BY ALL)
SELECT nagios_server, CAST(t AS DATE) AS day, max(down) AS peak_down,
       arg_max(t, (down, -epoch(t))) AS peak_at
FROM c GROUP BY ALL
"""
