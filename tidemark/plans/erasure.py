"""Erasing the stored data of given users, as privacy requests ask for."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import STATUS_OBJECT, json_type
from tidemark.operators.validate import PARSED_FEED_SQL, decode_lines
from tidemark.session import configure
from tidemark.sources import versions

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint"


def _is_one_of(user_id: Column, users: Sequence[str]) -> Column:
    return F.coalesce(user_id.isin(list(users)), F.lit(False))


def events_of_others(events: DataFrame, users: Sequence[str]) -> DataFrame:
    """``events`` without those of ``users``, compared exactly. Events without
    a user stay."""
    return events.filter(~_is_one_of(F.col("user_id"), users))


def lines_of_others(lines: DataFrame, users: Sequence[str]) -> DataFrame:
    """Raw ``lines`` without those of ``users``, valid or not.

    A line that is a JSON object belongs to the user it names. The owner of any
    other line can't be read, so it goes if one of the ids is anywhere in it.
    """
    named = _is_one_of(F.when(json_type(F.col("_v_user_id")) == "STRING", F.col("_s_user_id")), users)
    mentioned = F.lit(False)
    for user in users:
        mentioned = mentioned | F.coalesce(F.contains("raw", F.lit(user)), F.lit(False))
    theirs = F.when(F.col("decode_status") == STATUS_OBJECT, named).otherwise(mentioned)
    return decode_lines(lines).filter(~theirs).select(*lines.columns)


def erase_users(spark: SparkSession, root: str, first: Mapping[str, DataFrame], users: Sequence[str]) -> DataFrame:
    """Replace each stored table by its rows of other users; report the numbers.

    ``first`` has the tables to start from by name: raw lines, if it has a
    column ``raw``, else events. Where ``root`` holds tables that an earlier
    run left, those are read instead. All tables change at once when the last
    is written, so a run that stops before can simply be repeated. Folders of
    older versions, and the tables in ``first``, still hold the erased rows:
    remove them when nobody reads them any more.
    """
    configure(spark)
    if not all(users):
        raise ValueError("a user id is empty")
    before = versions.current(spark, root)
    parts, facts = {}, {}
    for name, table in first.items():
        if before:
            table = versions.read_parts(spark, root, name, before.tables[name], table.schema)
        part = versions.new_part(name)
        remaining = lines_of_others if "raw" in table.columns else events_of_others
        remaining(table, users).write.parquet(f"{root}/{part}")
        parts[name] = [part]
        facts[f"{name}_before"] = table.count()
        facts[f"{name}_left"] = versions.read_parts(spark, root, name, [part], table.schema).count()
    versions.publish(spark, root, before, "erase", parts, facts)
    counts = [(name, facts[f"{name}_before"], facts[f"{name}_left"]) for name in first]
    return spark.createDataFrame([(name, old, old - left, left) for name, old, left in counts], REPORT_SCHEMA)


# Reference SQL (DuckDB) --------------------------------------------------------------

ERASED_PROBE_SQL = (
    PARSED_FEED_SQL
    + """, marked AS (
  SELECT 'feed_lines' AS table_name, CASE WHEN d.status = 'object' THEN m.line_id IS NOT NULL
                                          ELSE contains(d.raw, 'synthetic-probe') END AS theirs
  FROM decoded d LEFT JOIN members m
    ON m.line_id = d.line_id AND m.key = 'user_id' AND m.type = 'VARCHAR' AND m.value ->> '$' = 'synthetic-probe'
  UNION ALL SELECT 'event_store', user_id = 'synthetic-probe' FROM event_store
  UNION ALL SELECT 'events_v2', user_id = 'synthetic-probe' FROM events_v2
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE theirs) AS rows_erased,
       count(*) FILTER (WHERE theirs IS NOT TRUE) AS rows_left
FROM marked GROUP BY table_name"""
)
