"""Reference SQL (DuckDB dialect) for the jobs in ``runs``, with the same parameters.

Each statement reads the tables job_status_log, archived_jobs and production_tasks and
states what the matching job returns in the most direct way, without any of the
distributed plans.  Tests compare every job with its statement.
"""

from __future__ import annotations

from jobtrail.operators import audit, competition, critical_chain, errors, failure_patterns, ordering, retries, sites, stays, tasks, timeline
from jobtrail.plans.runs import LARGE_TASK_ID, PAGE, SITE_SPAN, STALLED_AT

TL = timeline.over_timeline

LOAD_STATUS_LOG_SQL = "SELECT * FROM job_status_log WHERE status_ts IS NOT NULL AND status IS NOT NULL"
LOAD_ARCHIVED_JOBS_SQL = "SELECT * FROM archived_jobs"
LOAD_PRODUCTION_TASKS_SQL = "SELECT * FROM production_tasks"

TASK_JOBS_SQL = f"""
SELECT * FROM archived_jobs
WHERE final_status = 'failed'
  AND task_id IN ({LARGE_TASK_ID},
                  (SELECT min(task_id) FROM archived_jobs WHERE task_id <> {LARGE_TASK_ID}))
"""

_SCOUT_SQL = "CASE WHEN instr(lower(special_handling), 'sj') > 0 THEN 'SCOUT' ELSE 'NOT_SCOUT' END"

FLAG_SCOUTS_SQL = f"SELECT job_id, special_handling, {_SCOUT_SQL} AS is_scout FROM archived_jobs"

_SIGNATURE_SQL = """concat_ws(',',
    CASE WHEN exe_error_code <> 0 THEN 'EXE:' || CAST(exe_error_code AS VARCHAR) END,
    CASE WHEN sup_error_code <> 0 THEN 'SUP:' || CAST(sup_error_code AS VARCHAR) END,
    CASE WHEN pilot_error_code <> 0 THEN 'PILOT:' || CAST(pilot_error_code AS VARCHAR) END,
    CASE WHEN ddm_error_code <> 0 THEN 'DDM:' || CAST(ddm_error_code AS VARCHAR) END,
    CASE WHEN taskbuffer_error_code <> 0 THEN 'TASKBUFFER:' || CAST(taskbuffer_error_code AS VARCHAR) END)"""

ERROR_SIGNATURE_SQL = (
    f"SELECT job_id, task_id, final_status, {_SIGNATURE_SQL} AS error_signature FROM archived_jobs"
)

ERROR_SIGNATURE_COUNTS_SQL = f"""
SELECT task_id, final_status, error_signature, count(*) AS jobs
FROM ({ERROR_SIGNATURE_SQL}) GROUP BY ALL
"""

FAILED_JOB_HISTORY_SQL = """
SELECT l.job_id, l.status_ts, l.status, l.site, l.host, j.task_id, j.attempt, j.final_status
FROM job_status_log l JOIN archived_jobs j USING (job_id)
WHERE l.status_ts IS NOT NULL AND l.status IS NOT NULL AND j.final_status = 'failed'
"""

JOB_HISTORY_SQL = f"""
SELECT l.job_id, j.task_id, l.status_ts, CAST(l.status_ts AS DATE) AS status_date, l.status,
       l.site, l.host, j.attempt, j.final_status,
       j.exe_error_code, j.sup_error_code, j.pilot_error_code, j.ddm_error_code,
       j.taskbuffer_error_code, j.exe_error_diag, j.sup_error_diag, j.pilot_error_diag,
       j.ddm_error_diag, j.taskbuffer_error_diag, {_SCOUT_SQL} AS is_scout
FROM job_status_log l JOIN archived_jobs j USING (job_id)
WHERE l.status_ts IS NOT NULL AND l.status IS NOT NULL
"""

SORTED_PAGE_SQL = ordering.sorted_page_sql(timeline.JOB_TIMELINE_SQL, page=PAGE)

SLOWEST_TASKS_FAILURE_DRILLDOWN_SQL = f"""
WITH top AS ({tasks.SLOWEST_USER_TASKS_SQL}),
pre AS ({timeline.LAST_STATUS_BEFORE_FAILURE_SQL})
SELECT top.rank, pre.task_id, top.duration_days, pre.job_id, pre.pre_failed, pre.status_ts,
       pre.site, pre.duration_hours
FROM pre JOIN top USING (task_id)
"""

SLOWEST_TASKS_TIME_IN_STATUS_SQL = f"""
WITH top AS ({tasks.SLOWEST_USER_TASKS_SQL}),
per_status AS ({timeline.TIME_IN_STATUS_BY_TASK_SQL})
SELECT top.rank, p.task_id, top.duration_days, p.status, p.rows, p.jobs, p.total_hours,
       p.mean_hours, p.max_hours
FROM per_status p JOIN top USING (task_id)
"""

SITE_JOBS_IN_TASK_WINDOW_SQL = f"""
WITH listed AS (
    SELECT {LARGE_TASK_ID} AS task_id
    UNION ALL
    SELECT task_id FROM (SELECT DISTINCT task_id FROM archived_jobs
                         WHERE task_id <> {LARGE_TASK_ID} ORDER BY task_id LIMIT 2)
),
{sites.window_jobs_sql("task_id IN (SELECT task_id FROM listed)")}
SELECT task_id, job_id, job_task_id, site, final_status, state_change_time FROM wj
"""

TIMELINE_WITH_SITE_EFFICIENCY_SQL = f"""
WITH timeline AS ({timeline.JOB_TIMELINE_SQL}),
eff AS ({sites.SITE_EFFICIENCY_SQL})
SELECT t.*, e.jobs_finished, e.jobs_failed, e.site_efficiency
FROM timeline t LEFT JOIN eff e
  ON t.task_id = e.task_id AND t.site = e.site AND t.status_date = e.status_date
"""

_EXPLORATION_BODY = f"""
annotated AS ({TIMELINE_WITH_SITE_EFFICIENCY_SQL}),
with_cohort AS (
    SELECT CASE WHEN is_scout = 'SCOUT' THEN 'scouts'
                WHEN final_status = 'finished' THEN 'finished'
                WHEN final_status = 'failed' THEN 'failed' END AS cohort, *
    FROM annotated
),
kept AS (SELECT * FROM with_cohort WHERE cohort IS NOT NULL),
failed_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY status_ts DESC NULLS LAST,
           status DESC NULLS LAST, host DESC NULLS LAST, site DESC NULLS LAST, end_ts DESC) AS pos
    FROM kept WHERE cohort = 'failed'
),
exploration AS (
    SELECT * FROM kept
    UNION ALL
    SELECT * EXCLUDE (pos) REPLACE ('pre_failed' AS cohort) FROM failed_ranked WHERE pos = 2
)
"""

TASK_EXPLORATION_SQL = f"WITH {_EXPLORATION_BODY.strip()}\nSELECT * FROM exploration"


ASSIGN_COHORTS_SQL = TL(
    """
SELECT * FROM (
    SELECT CASE WHEN is_scout = 'SCOUT' THEN 'scouts'
                WHEN final_status = 'finished' THEN 'finished'
                WHEN final_status = 'failed' THEN 'failed' END AS cohort, *
    FROM timeline
) WHERE cohort IS NOT NULL
"""
)

SEQUENCE_FILES_EXPORT_SQL = f"""
SELECT task_id, sequence, count(DISTINCT job_id) AS jobs, count(*) AS rows
FROM ({timeline.FAILED_TIMELINE_SQL}) GROUP BY task_id, sequence
"""

TIMELINE_RECORDS_EXPORT_SQL = f"""
SELECT job_id, status_ts, status, site, host, attempt, final_status, start_ts, end_ts,
       duration_hours, status_level, sequence
FROM ({timeline.FAILED_TIMELINE_SQL})
"""

SELECT_FEATURES_SQL = TL(
    "SELECT job_id, task_id, site, host, attempt, is_scout, error_signature, start_ts, end_ts, "
    "duration_hours, sequence FROM timeline"
)

_RANGE_SQL = (
    "duration_hours BETWEEN 1 AND 24 AND status_ts BETWEEN TIMESTAMP '2026-04-01 00:00:00' "
    "AND TIMESTAMP '2026-04-30 23:59:59.999999'"
)
_SEARCH_SQL = "regexp_matches(site, 'userq', 'i') AND regexp_matches(status, '^(failed|holding)$', 'i')"

RANGE_FILTER_SQL = TL(f"SELECT * FROM timeline WHERE {_RANGE_SQL}")
SEARCH_COLUMNS_SQL = TL(f"SELECT * FROM timeline WHERE {_SEARCH_SQL}")
INTERSECT_SELECTIONS_SQL = TL(f"SELECT * FROM timeline WHERE {_RANGE_SQL} AND {_SEARCH_SQL}")

_TEXT_COLUMNS = ["status", "site", "host", "final_status", "is_scout", "error_signature", "sequence"]


def _term_sql(term: str) -> str:
    return "(" + " OR ".join(f"coalesce(contains(lower({c}), '{term}'), false)" for c in _TEXT_COLUMNS) + ")"


SEARCH_ROWS_SQL = TL(
    f"SELECT * FROM timeline WHERE {_term_sql('northbridge')} AND {_term_sql('failed')}"
)


_DOMAIN_SQL = """
firsts AS (
    SELECT '{f}' AS feature, {f} AS value,
           min(row(job_id, status_ts IS NOT NULL, status_ts, status IS NOT NULL, status,
                   host IS NOT NULL, host, site IS NOT NULL, site, end_ts)) AS k
    FROM timeline WHERE {f} IS NOT NULL GROUP BY {f}
)
SELECT feature, value, CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) AS ordinal FROM firsts
"""


def _domain_sql(feature: str) -> str:
    return _DOMAIN_SQL.format(f=feature)


CATEGORY_DOMAIN_SQL = TL(
    "\nUNION ALL\n".join(
        f"SELECT * FROM (WITH {_domain_sql(f).strip()})" for f in ["status", "site", "final_status"]
    )
)

CATEGORY_RANGE_FILTER_SQL = TL(
    f"""
SELECT t.* FROM timeline t
WHERE t.site IN (SELECT value FROM (WITH {_domain_sql("site").strip()})
                 WHERE ordinal BETWEEN {SITE_SPAN[0]} AND {SITE_SPAN[1]})
"""
)

SCALE_FEATURES_SQL = TL(
    f"""
, b AS (
    SELECT min(duration_hours) AS d0, max(duration_hours) AS d1,
           min(epoch_us(status_ts)) AS t0, max(epoch_us(status_ts)) AS t1,
           min(status_level) AS l0, max(status_level) AS l1
    FROM timeline
),
dom AS (SELECT * FROM (WITH {_domain_sql("site").strip()})),
n AS (SELECT count(*) AS n FROM dom)
SELECT t.job_id, t.status_ts, t.status, t.host, t.site,
       CASE WHEN t.duration_hours IS NULL THEN NULL WHEN d1 = d0 THEN 0.5
            ELSE (t.duration_hours - d0) / (d1 - d0) END AS duration_hours_scaled,
       CASE WHEN t.status_ts IS NULL THEN NULL WHEN t1 = t0 THEN 0.5
            ELSE CAST(epoch_us(t.status_ts) - t0 AS DOUBLE) / CAST(t1 - t0 AS DOUBLE) END AS status_ts_scaled,
       CASE WHEN t.status_level IS NULL THEN NULL WHEN l1 = l0 THEN 0.5
            ELSE CAST(t.status_level - l0 AS DOUBLE) / CAST(l1 - l0 AS DOUBLE) END AS status_level_scaled,
       CASE WHEN dom.ordinal IS NULL THEN NULL WHEN n.n = 1 THEN 0.5
            ELSE CAST(dom.ordinal AS DOUBLE) / CAST(n.n - 1 AS DOUBLE) END AS site_scaled
FROM timeline t CROSS JOIN b CROSS JOIN n LEFT JOIN dom ON t.site = dom.value
"""
).replace(")\n, b AS", "), b AS", 1)

GROUP_SIZES_SQL = TL(
    """
, c AS (SELECT status, count(*) AS rows FROM timeline GROUP BY status)
SELECT status, rows, CAST(row_number() OVER (ORDER BY rows DESC, status) AS INTEGER) AS rank,
       min(rows) OVER () AS min_rows, max(rows) OVER () AS max_rows
FROM c
"""
).replace(")\n, c AS", "), c AS", 1)


def _numeric_stats_sql(source: str, group: str, features: list[str]) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT {group}, '{f}' AS feature, coalesce(CAST({f} AS DOUBLE), 0.0) AS value FROM {source}"
        for f in features
    )
    return f"""
, long AS ({parts})
SELECT {group}, feature, count(*) AS rows, min(value) AS min_value, avg(value) AS mean_value,
       max(value) AS max_value, median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM long GROUP BY {group}, feature
"""


GROUP_NUMERIC_STATS_SQL = TL(
    _numeric_stats_sql("timeline", "status", ["duration_hours", "status_level", "attempt"])
).replace(")\n\n, long AS", "), long AS", 1)

_VALUE_FEATURES = ["site", "host", "final_status", "is_scout", "sequence", "error_signature"]

GROUP_VALUE_COUNTS_SQL = TL(
    "\n, long AS ("
    + "\nUNION ALL\n".join(f"SELECT status, '{f}' AS feature, {f} AS value FROM timeline" for f in _VALUE_FEATURES)
    + """),
c AS (SELECT status, feature, value, count(*) AS rows FROM long GROUP BY ALL)
SELECT status, feature, value, rows,
       CAST(row_number() OVER (PARTITION BY status, feature ORDER BY rows DESC, value ASC NULLS LAST)
            AS INTEGER) AS rank
FROM c
"""
).replace(")\n\n, long AS", "), long AS", 1)

_CARD_FEATURES = ["status", "site", "host", "final_status", "is_scout", "sequence", "error_signature"]

COLUMN_CARDINALITY_SQL = TL(
    "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, count(DISTINCT {f}) AS distinct_values, "
        f"count(DISTINCT {f}) >= 26 AS crowded FROM timeline"
        for f in _CARD_FEATURES
    )
)

COLUMN_RANGES_SQL = TL(
    """
SELECT min(status_ts) AS status_ts_min, max(status_ts) AS status_ts_max,
       min(duration_hours) AS duration_hours_min, max(duration_hours) AS duration_hours_max,
       min(status_level) AS status_level_min, max(status_level) AS status_level_max,
       min(attempt) AS attempt_min, max(attempt) AS attempt_max
FROM timeline
"""
)

COHORT_NUMERIC_PROFILE_SQL = (
    f"WITH {_EXPLORATION_BODY.strip()}"
    + _numeric_stats_sql(
        "exploration", "cohort", ["duration_hours", "status_level", "attempt", "site_efficiency"]
    ).replace("\n, long AS", ", long AS", 1)
)

COHORT_GROUP_SIZES_SQL = f"""
WITH {_EXPLORATION_BODY.strip()},
c AS (SELECT cohort, status, count(*) AS rows FROM exploration GROUP BY cohort, status)
SELECT cohort, status, rows,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY rows DESC, status) AS INTEGER) AS rank,
       min(rows) OVER (PARTITION BY cohort) AS min_rows, max(rows) OVER (PARTITION BY cohort) AS max_rows
FROM c
"""

_JOB_TEXT = {
    "job_id": "CAST(job_id AS VARCHAR)",
    "task_id": "CAST(task_id AS VARCHAR)",
    "attempt": "CAST(attempt AS VARCHAR)",
    "start_time": "strftime(start_time, '%Y-%m-%d %H:%M:%S.%f')",
    "end_time": "strftime(end_time, '%Y-%m-%d %H:%M:%S.%f')",
    "state_change_time": "strftime(state_change_time, '%Y-%m-%d %H:%M:%S.%f')",
}
_JOB_COLUMNS = [
    "job_id", "task_id", "final_status", "site", "attempt", "special_handling", "start_time",
    "end_time", "state_change_time", "exe_error_code", "sup_error_code", "pilot_error_code",
    "ddm_error_code", "taskbuffer_error_code", "exe_error_diag", "sup_error_diag",
    "pilot_error_diag", "ddm_error_diag", "taskbuffer_error_diag",
]
_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?$"


def _kind_sql(column: str) -> str:
    text = _JOB_TEXT.get(column, f"CAST({column} AS VARCHAR)")
    return f"""
SELECT '{column}' AS column_name,
       CASE WHEN count({text}) > 0 AND count({text}) = count(*) FILTER (WHERE regexp_matches({text}, '{_NUMBER_RE}')) THEN 'number'
            WHEN count({text}) > 0 AND count({text}) = count(*) FILTER (WHERE regexp_matches({text}, '{_DATE_RE}')) THEN 'date'
            ELSE 'string' END AS kind
FROM archived_jobs"""


INFER_COLUMN_KINDS_SQL = "\nUNION ALL\n".join(_kind_sql(c) for c in _JOB_COLUMNS)

# Incremental jobs end equal to their batch counterparts.
STREAM_STATUS_DURATIONS_SQL = timeline.STATUS_DURATIONS_SQL
STREAM_LAST_STATUS_BEFORE_FAILURE_SQL = timeline.LAST_STATUS_BEFORE_FAILURE_SQL
STREAM_SITE_DAILY_OUTCOMES_SQL = sites.SITE_DAILY_OUTCOMES_GLOBAL_SQL
TIMELINE_UPSERT_SQL = timeline.JOB_TIMELINE_SQL


ATTEMPT_CHAINS_SQL = retries.ATTEMPT_CHAINS_SQL
FAILURE_COST_BY_ERROR_SQL = retries.failure_cost_sql(f"SELECT job_id, {_SIGNATURE_SQL} AS error_signature FROM archived_jobs")
ERROR_MESSAGE_GROUPS_SQL = errors.ERROR_MESSAGE_GROUPS_SQL
SITE_FAILURE_STREAKS_SQL = errors.failure_streaks_sql(f"SELECT job_id, {_SIGNATURE_SQL} AS error_signature FROM archived_jobs")
STALLED_JOBS_SQL = stays.stalled_jobs_sql(STALLED_AT, timeline.TIMELINE_ORDER_SQL)
SITE_RUNNING_LOAD_SQL = stays.running_load_sql(timeline.JOB_TIMELINE_SQL)
TASK_CRITICAL_CHAIN_SQL = critical_chain.critical_chain_sql(timeline.JOB_TIMELINE_SQL)
QUEUE_SLOT_HOLDERS_SQL = competition.slot_holders_sql(timeline.JOB_TIMELINE_SQL, tasks.SLOWEST_USER_TASKS_SQL)
FAILURE_PATTERNS_SQL = failure_patterns.failure_patterns_sql(timeline.TIMELINE_ORDER_SQL)
JOB_RECORD_AUDIT_SQL = audit.job_record_audit_sql(ERROR_SIGNATURE_SQL, timeline.TIMELINE_ORDER_SQL)


def _pattern_sql(pattern: str) -> str:
    return "(" + " OR ".join(f"coalesce(regexp_matches({c}, '{pattern}', 'i'), false)" for c in _TEXT_COLUMNS) + ")"


PATTERN_ROW_SEARCH_SQL = (
    f"WITH {_EXPLORATION_BODY.strip()}\nSELECT * FROM exploration WHERE {_pattern_sql('north.*ge')} AND {_pattern_sql('exe:(65|68)')}"
)

SLOW_TASK_DIAGNOSIS_SQL = f"""
WITH timeline AS ({timeline.JOB_TIMELINE_SQL}),
top AS ({tasks.SLOWEST_USER_TASKS_SQL}),
rows AS (SELECT * FROM timeline WHERE task_id IN (SELECT task_id FROM ({tasks.COMPLETED_USER_TASKS_SQL}))),
own AS (
    SELECT task_id, status, sum(epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000.0 AS hours,
           (SELECT count(DISTINCT job_id) FROM rows j WHERE j.task_id = rows.task_id) AS jobs
    FROM rows GROUP BY task_id, status
),
compared AS (
    SELECT t.rank, t.task_id, t.duration_days, o.status, o.jobs, o.hours / o.jobs AS hours_per_job,
           (SELECT coalesce(sum(epoch_us(end_ts) - epoch_us(start_ts)) FILTER (r.status = o.status), 0) / 3600000000.0
                   / nullif(count(DISTINCT job_id), 0)
            FROM rows r WHERE r.task_id <> o.task_id) AS peer_hours_per_job
    FROM top t JOIN own o USING (task_id)
)
SELECT *, hours_per_job - peer_hours_per_job AS excess_hours FROM compared
"""

LAST_PAGE_SQL = f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY duration_hours DESC NULLS LAST, {ordering.ORDER_SQL}) AS position, *
    FROM ({timeline.JOB_TIMELINE_SQL})
)
SELECT * FROM numbered WHERE position > (SELECT (count(*) - 1) // 50 * 50 FROM numbered)
"""
