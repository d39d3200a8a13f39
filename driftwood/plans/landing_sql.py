"""Reference SQL (DuckDB dialect) for the listing, ledger, stored-table and scheduler jobs.

Each constant states what a job returns, over the feed's tables registered as
views under their own names. The tests run both and compare.
"""

_BASE = r"regexp_extract(path, '[^/]*$')"
_IS_DATA = rf"regexp_matches({_BASE}, '^.*_employees_details\.json$')"
_DATE = (rf"CASE WHEN regexp_matches({_BASE}, '^[0-9]{{8}}_') "
         rf"THEN CAST(try_strptime(substr({_BASE}, 1, 8), '%Y%m%d') AS DATE) END")
_PENDING = f"""
    SELECT f.* FROM hr_landing f
    WHERE {_IS_DATA}
      AND NOT EXISTS (SELECT 1 FROM hr_ledger l
                      WHERE l.path = f.path AND l.modification_time = f.modification_time)
"""

LANDING_MANIFEST_SQL = f"""
SELECT path, {_BASE} AS file_name, {_DATE} AS file_date, modification_time, length
FROM hr_landing WHERE {_IS_DATA}
"""

PENDING_FILES_SQL = f"""
SELECT path, modification_time,
       row_number() OVER (ORDER BY coalesce({_DATE}, DATE '9999-12-31'), path, modification_time) AS file_seq
FROM ({_PENDING})
"""

PICK_NEXT_FILE_SQL = f"""
SELECT path, modification_time FROM ({_PENDING})
ORDER BY coalesce({_DATE}, DATE '9999-12-31'), path, modification_time
LIMIT 1
"""

STRAY_LANDING_FILES_SQL = f"""
SELECT path, modification_time, length,
       CASE WHEN contains({_BASE}, '.') THEN regexp_extract({_BASE}, '[^.]*$') END AS extension
FROM hr_landing WHERE NOT {_IS_DATA}
"""

REDELIVERED_FILES_SQL = f"""
SELECT path, count(*) AS copies, min(modification_time) AS first_modification_time,
       max(modification_time) AS last_modification_time,
       count(DISTINCT content) > 1 AS content_changed
FROM hr_landing WHERE {_IS_DATA}
GROUP BY path HAVING count(*) >= 2
"""

LANDING_BACKLOG_BY_UNIT_SQL = f"""
SELECT nullif(regexp_extract(path, '/landing/hr/new/([^/]*)/', 1), '') AS unit, {_DATE} AS file_date,
       count(*) AS files, sum(length) AS bytes
FROM ({_PENDING}) GROUP BY ALL
"""

LEDGER_COMPACTION_SQL = """
WITH firsts AS (
    SELECT path, modification_time, min(processed_at) AS processed_at, count(*) AS records
    FROM hr_ledger GROUP BY path, modification_time)
SELECT f.path, f.modification_time,
       (SELECT min(l.length) FROM hr_ledger l
        WHERE l.path = f.path AND l.modification_time = f.modification_time
          AND l.processed_at = f.processed_at) AS length,
       f.processed_at, f.records
FROM firsts f
"""

STORED_TABLE_PROFILE_SQL = """
WITH per AS (
    SELECT file_name, count(*) AS rows, count(DISTINCT id) AS keys,
           count(*) FILTER (WHERE id IS NULL) AS null_id_rows, max(load_timestamp) AS load_timestamp
    FROM hr_employees GROUP BY file_name),
dist AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM hr_employees) GROUP BY file_name)
SELECT per.file_name, rows, keys, null_id_rows, rows - dist.n AS duplicate_rows, load_timestamp
FROM per JOIN dist USING (file_name)
"""

LATEST_SCHEMA_VERSION_SQL = """
SELECT id, version, file_name, load_timestamp FROM hr_schema_log ORDER BY id DESC LIMIT 1
"""

SCHEMA_LOG_INTEGRITY_SQL = """
SELECT id,
       sha256(array_to_string(list_sort(string_split(replace(schema, ' ', ''), '')), '')) AS recomputed,
       sha256(array_to_string(list_sort(string_split(replace(schema, ' ', ''), '')), '')) = version
           AS fingerprint_ok,
       id = row_number() OVER (ORDER BY id) AS id_ok,
       coalesce(version IS DISTINCT FROM lag(version) OVER (ORDER BY id)
                OR lag(id) OVER (ORDER BY id) IS NULL, true) AS changed_ok,
       contains(schema, '_corrupt_record') AS corrupt
FROM hr_schema_log
"""

_TASK = "split_part(task_key, '__', 2)"
_LOCAL = "strftime(strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S'), '%m-%d-%Y %H:%M:%S')"

RUN_STATUS_MESSAGES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM hr_task_runs)
SELECT run_id, split_part(task_key, '__', 1) AS dag_name, {_TASK} AS task_id, 'Fail' AS status,
       {_LOCAL} AS event_time, nullif(regexp_extract(file_path, '[^/]*$'), '') AS file_name,
       'Task ' || {_TASK} || ' failed.' AS message
FROM r WHERE state = 'failed'
UNION ALL
SELECT run_id, split_part(arg_min(task_key, ts), '__', 1), NULL, 'Success',
       strftime(strptime(substr(min(ts), 1, 19), '%Y-%m-%dT%H:%M:%S'), '%m-%d-%Y %H:%M:%S'),
       NULL, 'Pipeline processed with success'
FROM r WHERE {_TASK} = 'archive_file' AND state = 'success' GROUP BY run_id
"""

FAILED_RUN_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT *, {_TASK} AS task_id,
                  coalesce(list_position(['wait_for_file', 'pick_file', 'schema_version',
                                          'persist_data', 'archive_file'], {_TASK}), 6) AS rnk
           FROM hr_task_runs),
first_fail AS (SELECT run_id, arg_min(task_id, rnk) AS failed_task FROM r WHERE state = 'failed' GROUP BY run_id)
SELECT f.run_id, f.failed_task,
       (SELECT count(*) FROM r WHERE r.run_id = f.run_id AND r.task_id = f.failed_task) AS attempts,
       (SELECT count(*) > 0 FROM r WHERE r.run_id = f.run_id AND r.task_id = f.failed_task
                                     AND r.state = 'success') AS recovered,
       (SELECT max(nullif(regexp_extract(file_path, '[^/]*$'), '')) FROM r WHERE r.run_id = f.run_id) AS file_name,
       (SELECT count(*) FROM r WHERE r.run_id = f.run_id AND r.state = 'upstream_failed') AS downstream_blocked
FROM first_fail f
"""

RUN_TIMELINE_SQL = f"""
WITH r AS (SELECT DISTINCT *, CAST(ts AS TIMESTAMPTZ) AS instant FROM hr_task_runs)
SELECT run_id, min(instant) AS started_at, max(instant) AS ended_at,
       (epoch_us(max(instant)) - epoch_us(min(instant))) / 1e6 AS seconds,
       CASE WHEN bool_or({_TASK} = 'archive_file' AND state = 'success') THEN 'success'
            WHEN count(*) FILTER (WHERE {_TASK} = 'archive_file') > 0
             AND count(*) FILTER (WHERE {_TASK} = 'archive_file')
                 = count(*) FILTER (WHERE {_TASK} = 'archive_file' AND state = 'skipped') THEN 'skipped'
            ELSE 'failed' END AS final_state
FROM r GROUP BY run_id
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "landing_manifest": LANDING_MANIFEST_SQL,
    "pending_files": PENDING_FILES_SQL,
    "pick_next_file": PICK_NEXT_FILE_SQL,
    "stray_landing_files": STRAY_LANDING_FILES_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "landing_backlog_by_unit": LANDING_BACKLOG_BY_UNIT_SQL,
    "ledger_compaction": LEDGER_COMPACTION_SQL,
    "stored_table_profile": STORED_TABLE_PROFILE_SQL,
    "latest_schema_version": LATEST_SCHEMA_VERSION_SQL,
    "schema_log_integrity": SCHEMA_LOG_INTEGRITY_SQL,
    "run_status_messages": RUN_STATUS_MESSAGES_SQL,
    "failed_run_summary": FAILED_RUN_SUMMARY_SQL,
    "run_timeline": RUN_TIMELINE_SQL,
}
