"""Product event analytics: property flattening, daily pivots, sessions, funnels, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.json import is_json_object, object_entries
from quarry.functions.time import week_start
from quarry.operators.compare import same_rows
from quarry.operators.joins import salted_join
from quarry.operators.sessions import assign_sessions
from quarry.session import prepare
from quarry.sources.tables import read_table

# Event types reported in their own column, in column order.
EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]
SESSION_GAP_SECONDS = 30 * 60

# ---------------------------------------------------------------- flatten_nested


def flatten_props_df(events: DataFrame) -> DataFrame:
    """One row per event and top-level key of its JSON ``props``; events whose props is
    null or not a JSON object give one row with null key and value and parsed false."""
    e = events.distinct().select("event_id", "ts", "event_type", "props")
    e = e.select("event_id", "ts", "event_type",
                 F.coalesce(is_json_object(F.col("props")), F.lit(False)).alias("parsed"),
                 object_entries(F.col("props")).alias("_kv"))
    e = e.select("event_id", "ts", "event_type", "parsed", F.explode_outer("_kv").alias("_e"))
    return e.select("event_id", "ts", "event_type", F.col("_e.key").alias("prop_key"),
                    F.col("_e.value").alias("prop_value"), "parsed")


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return flatten_props_df(read_table(spark, tables_dir, "events"))


# ---------------------------------------------------------------- reshape

RESHAPE_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'click') AS n_click,
       count(*) FILTER (WHERE event_type = 'error') AS n_error,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchase,
       count(*) FILTER (WHERE event_type = 'signup') AS n_signup,
       count(*) FILTER (WHERE event_type = 'view') AS n_view,
       count(*) FILTER (WHERE event_type IS NULL
                        OR event_type NOT IN ('click','error','purchase','signup','view')) AS n_other
FROM events GROUP BY ALL
"""


def daily_type_counts_long(events: DataFrame) -> DataFrame:
    """Long form: (user_id, day, event_type, n) for the named event types."""
    return events.where(F.col("event_type").isin(*EVENT_TYPES)).groupBy(
        "user_id", F.to_date("ts").alias("day"), "event_type").agg(F.count("*").alias("n"))


def daily_type_counts_wide(events: DataFrame) -> DataFrame:
    """Wide form: one row per (user_id, day), one count column per event type plus
    n_other, via a pivot with explicit values (a single aggregation pass)."""
    t = F.when(F.col("event_type").isin(*EVENT_TYPES), F.col("event_type")).otherwise("other")
    wide = events.select("user_id", F.to_date("ts").alias("day"), t.alias("_t")).groupBy(
        "user_id", "day").pivot("_t", EVENT_TYPES + ["other"]).count()
    return wide.select("user_id", "day", *[
        F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(f"n_{v}") for v in EVENT_TYPES + ["other"]
    ])


def unpivot_counts(wide: DataFrame) -> DataFrame:
    """Back from wide to long, dropping zero counts."""
    long = wide.unpivot(["user_id", "day"], [f"n_{v}" for v in EVENT_TYPES], "event_type", "n")
    return long.where(F.col("n") > 0).select(
        "user_id", "day", F.regexp_replace("event_type", "^n_", "").alias("event_type"), "n")


def reshape_events(events: DataFrame) -> DataFrame:
    """Wide daily counts, after checking that unpivoting them gives the long counts."""
    wide = daily_type_counts_wide(events)
    if not same_rows(unpivot_counts(wide), daily_type_counts_long(events)):
        raise ValueError("unpivoted counts differ from the direct long counts")
    return wide


def reshape(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return reshape_events(read_table(spark, tables_dir, "events"))


# ---------------------------------------------------------------- event_sessions


def user_sessions_df(events: DataFrame) -> DataFrame:
    """Sessions of each user: runs of events with no gap over thirty minutes."""
    e = events.distinct().where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    s = assign_sessions(e, "user_id", "ts", SESSION_GAP_SECONDS)
    is_purchase = F.col("event_type") == "purchase"
    return s.groupBy("user_id", F.col("session_start").cast("timestamp_ntz").alias("session_start")).agg(
        F.max("ts").alias("session_end"),
        F.count("*").alias("n_events"),
        F.count_if(is_purchase).alias("n_purchases"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("value"))), F.lit(0.0)).alias("purchase_value"),
    )


def event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return user_sessions_df(read_table(spark, tables_dir, "events"))


# ---------------------------------------------------------------- event_funnel

FUNNEL_STEPS = ["view", "signup", "purchase"]


def funnel_df(events: DataFrame) -> DataFrame:
    """Users reaching view, then signup at or after the first view, then purchase at or
    after the first such signup. Each step is an aggregation to one row per user and a
    salted join with the next step's events, so even a user with a large share of the
    events is joined by several tasks and then reduced map-side."""
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                     & F.col("event_type").isNotNull())
    reached = e.where(F.col("event_type") == FUNNEL_STEPS[0]).groupBy("user_id").agg(
        F.min("ts").alias("_at"))
    counts = [reached.agg(F.count("*").alias("n"))]
    for step in FUNNEL_STEPS[1:]:
        nxt = e.where(F.col("event_type") == step).select("user_id", "ts")
        reached = salted_join(nxt, reached, "user_id").where(F.col("ts") >= F.col("_at")).groupBy(
            "user_id").agg(F.min("ts").alias("_at"))
        counts.append(reached.agg(F.count("*").alias("n")))
    rows = None
    for i, (name, c) in enumerate(zip(FUNNEL_STEPS, counts), start=1):
        r = c.select(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                     F.col("n").cast("bigint").alias("n_users"))
        rows = r if rows is None else rows.unionByName(r)
    prev = F.lag("n_users").over(Window.orderBy("step"))
    return rows.select("step", "step_name", "n_users", F.when(
        prev > 0, 100.0 * F.col("n_users") / prev).alias("pct_of_previous"))


def event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return funnel_df(read_table(spark, tables_dir, "events"))


EVENT_FUNNEL_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
v AS (SELECT user_id, min(ts) AS at FROM e WHERE event_type = 'view' GROUP BY user_id),
s AS (SELECT e.user_id, min(e.ts) AS at FROM e JOIN v USING (user_id)
      WHERE e.event_type = 'signup' AND e.ts >= v.at GROUP BY e.user_id),
p AS (SELECT e.user_id FROM e JOIN s USING (user_id)
      WHERE e.event_type = 'purchase' AND e.ts >= s.at GROUP BY e.user_id),
c AS (SELECT 1 AS step, 'view' AS step_name, (SELECT count(*) FROM v) AS n_users
      UNION ALL SELECT 2, 'signup', (SELECT count(*) FROM s)
      UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM p))
SELECT step, step_name, n_users,
       CASE WHEN lag(n_users) OVER (ORDER BY step) > 0
            THEN 100.0 * n_users / lag(n_users) OVER (ORDER BY step) END AS pct_of_previous
FROM c
"""

# ---------------------------------------------------------------- event_cohort_retention


def cohort_retention_df(events: DataFrame) -> DataFrame:
    """Weekly retention per cohort of users sharing the week of their first event."""
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    active = e.select("user_id", week_start(F.to_date("ts")).alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    j = active.join(cohorts, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    n = j.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("n_active"))
    out = n.join(sizes, "cohort_week")
    return out.select("cohort_week", "week_offset", F.col("cohort_size").cast("bigint"),
                      F.col("n_active").cast("bigint"),
                      (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def event_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return cohort_retention_df(read_table(spark, tables_dir, "events"))


EVENT_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) / 7 AS INT) AS week_offset,
       s.cohort_size, count(*) AS n_active, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM n GROUP BY user_id, sn
"""


FLATTEN_NESTED_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM events),
o AS (SELECT *, CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS ok FROM e),
k AS (SELECT event_id, ts, event_type, props, unnest(json_keys(props)) AS prop_key FROM o
      WHERE ok AND json_array_length(json_keys(props)) > 0)
SELECT event_id, ts, event_type, prop_key,
       CASE WHEN json_type(props, '$."' || prop_key || '"') = 'NULL' THEN NULL
            ELSE json_extract_string(props, '$."' || prop_key || '"') END AS prop_value, true AS parsed
FROM k
UNION ALL
SELECT event_id, ts, event_type, NULL, NULL, ok FROM o WHERE NOT ok OR json_array_length(json_keys(props)) = 0
"""
