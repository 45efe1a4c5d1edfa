"""Runs of activity in time: user sessions and service incidents.

Both first reduce events to short time slots. The windows that join slots
then hold rows by the length of the history, whatever the traffic of one
user or service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import DEDUPLICATED_CTE
from tidemark.operators.metrics import is_error, with_service
from tidemark.operators.validate import PARSED_FEED_SQL

SESSION_GAP = dt.timedelta(minutes=30)
PURCHASE_STEPS = ("search", "catalog", "checkout", "payments")


def _numbered_runs(slots: DataFrame, key: str, start: str, end: str, gap: dt.timedelta) -> DataFrame:
    """``slots`` with ``run``, which counts up per ``key`` wherever a slot
    starts more than ``gap`` after the end of the slot before it."""
    in_order = Window.partitionBy(key).orderBy(start)
    apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(in_order)) > gap // dt.timedelta(microseconds=1)
    opened = slots.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
    return opened.withColumn("run", F.sum("opens").over(in_order))


def _slot(gap: dt.timedelta) -> Column:
    """The start of an event's time slot. Events in one slot as long as the gap
    between sessions always share a session."""
    width = F.lit(max(1, gap // dt.timedelta(microseconds=1)))
    return F.unix_micros("event_ts") - F.pmod(F.unix_micros("event_ts"), width)


def user_sessions(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each user's events split wherever more than ``gap`` passes without one.

    A user is first reduced to slots. Users are compared exactly.
    """
    slots = events.groupBy("user_id", _slot(gap).alias("slot")).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.sum(is_error(F.col("status_code"))).alias("errors"),
        F.collect_set("service").alias("services"),
    )
    return (
        _numbered_runs(slots, "user_id", "first", "last", gap)
        .groupBy("user_id", "run")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            F.size(F.array_distinct(F.flatten(F.collect_list("services")))).cast("long").alias("services"),
        )
        .drop("run")
    )


def purchase_funnel(
    events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS, gap: dt.timedelta = SESSION_GAP
) -> DataFrame:
    """How many sessions attempt and pass each step, per UTC date of their start.

    ``steps`` names the services in order. A session attempts a step with any
    event of its service from the time on that it passed the step before, and
    passes it with the first of them that isn't an error.

    Each step's events meet the session's progress by user and slot, where
    they are reduced to one row. So the windows over a session hold rows by its
    length in time, and a user with very many events is spread over tasks.
    """
    slots = events.groupBy("user_id", _slot(gap).alias("slot")).agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    session = Window.partitionBy("user_id", "run")
    progress = _numbered_runs(slots, "user_id", "first", "last", gap).select(
        "user_id",
        "slot",
        "run",
        F.to_date(F.min("first").over(session)).alias("session_date"),
        F.min("first").over(session).alias("passed_at"),
        F.lit(0).alias("attempted"),
        F.lit(0).alias("passed"),
    )
    for service in steps:
        requests = events.filter(F.col("service") == service).select(
            F.col("user_id").alias("user"), _slot(gap).alias("user_slot"), "event_ts", (is_error(F.col("status_code")) == 0).alias("fine")
        )
        same = F.col("user_id").eqNullSafe(F.col("user")) & (F.col("slot") == F.col("user_slot"))
        in_time = F.col("event_ts") >= F.col("passed_at")
        reached = progress.join(requests, same, "left").groupBy(*progress.columns).agg(
            F.max(in_time).alias("tried"), F.min(F.when(in_time & F.col("fine"), F.col("event_ts"))).alias("through")
        )
        through = F.min("through").over(session)
        progress = reached.select(
            "user_id",
            "slot",
            "run",
            "session_date",
            through.alias("passed_at"),
            (F.col("attempted") + F.coalesce(F.max("tried").over(session), F.lit(False)).cast("int")).alias("attempted"),
            (F.col("passed") + through.isNotNull().cast("int")).alias("passed"),
        )
    sessions = progress.groupBy("user_id", "run", "session_date").agg(F.max("attempted").alias("attempted"), F.max("passed").alias("passed"))
    numbered = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(service).alias("service")) for i, service in enumerate(steps, 1)])
    return (
        sessions.groupBy("session_date", "attempted", "passed")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .select("*", F.inline(numbered))
        .groupBy("session_date", "step", "service")
        .agg(
            F.sum(F.when(F.col("attempted") >= F.col("step"), F.col("sessions")).otherwise(0)).alias("attempted"),
            F.sum(F.when(F.col("passed") >= F.col("step"), F.col("sessions")).otherwise(0)).alias("passed"),
        )
    )


def error_incidents(
    events: DataFrame, theta: float = 0.4, n: int = 5, gap: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """A service's bad minutes joined into incidents.

    A minute is bad with at least ``n`` requests and an error rate over
    ``theta``. Bad minutes whose starts lie at most ``gap`` apart share an
    incident. Its requests, errors and affected users (those with an error)
    include the minutes in between. ``events`` holds one row per event id and
    is read twice, so pass a stored table.
    """
    located = with_service(events).select(
        "service", F.date_trunc("minute", "event_ts").alias("minute"), "user_id", is_error(F.col("status_code")).alias("error")
    )
    minutes = located.groupBy("service", "minute").agg(F.count(F.lit(1)).alias("requests"), F.sum("error").alias("errors"))
    rate = F.col("errors") / F.col("requests")
    bad = minutes.filter((F.col("requests") >= n) & (rate > theta)).select("service", "minute", rate.alias("rate"))
    incidents = (
        _numbered_runs(bad, "service", "minute", "minute", gap)
        .groupBy("service", "run")
        .agg(
            F.min("minute").alias("incident_start"),
            F.max("minute").alias("last_minute"),
            F.count(F.lit(1)).alias("bad_minutes"),
            F.max("rate").alias("peak_error_rate"),
        )
    )
    one_minute = F.expr("INTERVAL 1 MINUTE")
    # Spelling out the minutes makes this a join on equal keys, not on ranges.
    covered = incidents.withColumn("minute", F.explode(F.sequence("incident_start", "last_minute", one_minute)))
    per_user = located.groupBy("service", "minute", "user_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("error").alias("errors")
    )
    return (
        covered.join(per_user, ["service", "minute"])
        .groupBy(
            "service",
            "incident_start",
            (F.col("last_minute") + one_minute).alias("incident_end"),
            "bad_minutes",
            "peak_error_rate",
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.count_distinct(F.when(F.col("errors") > 0, F.col("user_id"))).alias("users_affected"),
        )
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

_ERROR = "CASE WHEN status_code NOT BETWEEN 200 AND 299 THEN 1 ELSE 0 END"

_NUMBERED_SESSIONS = """WITH marked AS (
  SELECT *, timezone('UTC', event_ts) AS utc, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM event_store WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS run FROM marked
)"""

USER_SESSIONS_SQL = f"""{_NUMBERED_SESSIONS}
SELECT user_id, min(utc) AS session_start, max(utc) AS session_end, count(*) AS events,
       CAST(sum({_ERROR}) AS BIGINT) AS errors, count(DISTINCT service) AS services
FROM numbered GROUP BY user_id, run"""

_STEP_SQL = """, step{n} AS (
  SELECT p.user_id, p.run, count(*) AS requests, min(e.utc) FILTER (WHERE e.status_code IS NULL OR e.status_code BETWEEN 200 AND 299) AS passed_at
  FROM step{before} p JOIN numbered e ON e.user_id IS NOT DISTINCT FROM p.user_id AND e.run = p.run
  WHERE e.service = '{service}' AND e.utc >= p.passed_at GROUP BY ALL
)"""

PURCHASE_FUNNEL_SQL = (
    _NUMBERED_SESSIONS
    + ", step0 AS (SELECT user_id, run, min(utc) AS passed_at FROM numbered GROUP BY ALL)"
    + "".join(_STEP_SQL.format(n=i, before=i - 1, service=service) for i, service in enumerate(PURCHASE_STEPS, 1))
    + " UNION ALL ".join(
        f"""{"" if i > 1 else " "}SELECT CAST(s.passed_at AS DATE) AS session_date, {i} AS step, '{service}' AS service, count(t.run) AS attempted, count(t.passed_at) AS passed
FROM step0 s LEFT JOIN step{i} t ON t.user_id IS NOT DISTINCT FROM s.user_id AND t.run = s.run GROUP BY ALL"""
        for i, service in enumerate(PURCHASE_STEPS, 1)
    )
)

ERROR_INCIDENTS_SQL = (
    PARSED_FEED_SQL
    + DEDUPLICATED_CTE
    + f""", minutes AS (
  SELECT service, date_trunc('minute', event_ts) AS minute, count(*) AS requests, sum({_ERROR}) / count(*) AS rate
  FROM deduplicated WHERE service IS NOT NULL GROUP BY ALL
), bad AS (
  SELECT *, CASE WHEN minute - lag(minute) OVER (PARTITION BY service ORDER BY minute) <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
  FROM minutes WHERE requests >= 5 AND rate > 0.4
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY service ORDER BY minute) AS run FROM bad
), incidents AS (
  SELECT service, min(minute) AS incident_start, max(minute) + INTERVAL 1 MINUTE AS incident_end,
         count(*) AS bad_minutes, max(rate) AS peak_error_rate
  FROM numbered GROUP BY service, run
)
SELECT i.*, count(*) AS requests, CAST(sum({_ERROR}) AS BIGINT) AS errors,
       count(DISTINCT CASE WHEN {_ERROR} = 1 THEN user_id END) AS users_affected
FROM incidents i JOIN deduplicated d
  ON d.service = i.service AND d.event_ts >= i.incident_start AND d.event_ts < i.incident_end
GROUP BY ALL"""
)
