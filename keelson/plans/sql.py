"""SQL statements of the listing, cursor and record jobs.

Each constant states, in plain SQL over the feed's tables (registered as
views under their names), what the job of the same name returns. Tests run
it on DuckDB and compare. Jobs that decode MessagePack have no SQL form.
"""

# list_files: every listed file with its rank in path order.
LIST_FILES = """
SELECT path, mtime, CAST(row_number() OVER (ORDER BY path) - 1 AS INTEGER) AS file_idx
FROM feed_files
"""

# format_path: output names from the rank of each path.
FORMAT_PATH = """
SELECT path, CAST(r AS INTEGER) AS idx, 'out/ais-' || CAST(r AS VARCHAR) || '.msgpack' AS out_path
FROM (SELECT path, row_number() OVER (ORDER BY path) - 1 AS r FROM feed_files)
"""

# newest_file: largest mtime, ties to the smallest path.
NEWEST_FILE = """
SELECT path, mtime FROM feed_files ORDER BY mtime DESC, path LIMIT 1
"""

# current_cursor: the row with the largest run_no; null and 0.0 when empty.
CURRENT_CURSOR = """
SELECT (SELECT path FROM draught_cursor ORDER BY run_no DESC LIMIT 1) AS path,
       COALESCE((SELECT mtime FROM draught_cursor ORDER BY run_no DESC LIMIT 1), 0.0) AS mtime
"""

_CURSOR = "COALESCE((SELECT mtime FROM draught_cursor ORDER BY run_no DESC LIMIT 1), 0.0)"
_NEWEST = "(SELECT max(mtime) FROM feed_files)"

# select_new_files: cursor <= mtime < newest.
SELECT_NEW_FILES = f"""
SELECT path, mtime FROM feed_files WHERE mtime >= {_CURSOR} AND mtime < {_NEWEST}
"""

# select_new_files_strict: cursor < mtime < newest.
SELECT_NEW_FILES_STRICT = f"""
SELECT path, mtime FROM feed_files WHERE mtime > {_CURSOR} AND mtime < {_NEWEST}
"""

# select_new_files_drain: mtime >= cursor, next cursor just past the newest.
SELECT_NEW_FILES_DRAIN = f"""
SELECT path, mtime, {_NEWEST} + 0.001 AS next_cursor FROM feed_files WHERE mtime >= {_CURSOR}
"""

# advance_cursor: the history plus the newest file as the next row.
ADVANCE_CURSOR = """
SELECT run_no, path, mtime FROM draught_cursor
UNION ALL
SELECT COALESCE((SELECT max(run_no) FROM draught_cursor), 0) + 1, path, mtime
FROM (SELECT path, mtime FROM feed_files ORDER BY mtime DESC, path LIMIT 1)
"""

# sort_global: stable sort by value, ties by rec_id.
SORT_GLOBAL = """
SELECT row_number() OVER (ORDER BY value, rec_id) - 1 AS pos, rec_id, value FROM hex_records
"""

# sort_within_partitions: each part sorted on its own.
SORT_WITHIN_PARTITIONS = """
SELECT part, row_number() OVER (PARTITION BY part ORDER BY value, rec_id) - 1 AS pos_in_part,
       rec_id, value
FROM hex_records
"""

# from_records: contiguous parts of size ceil(n / 4) in rec_id order.
FROM_RECORDS = """
SELECT rec_id, value,
       CAST((row_number() OVER (ORDER BY rec_id) - 1)
            // greatest(1, CAST(ceil((SELECT count(*) FROM hex_records) / 4.0) AS BIGINT)) AS INTEGER)
           AS part
FROM hex_records
"""

# write_messages_rolling: files of 2,000 records in rec_id order.
WRITE_MESSAGES_ROLLING = """
SELECT CAST(pos // 2000 AS INTEGER) AS file_no, count(*) AS n_records,
       min(rec_id) AS first_rec_id, max(rec_id) AS last_rec_id
FROM (SELECT rec_id, row_number() OVER (ORDER BY rec_id) - 1 AS pos FROM hex_records)
GROUP BY 1
"""

# merge_sort_job: the sorted records with their file numbers.
MERGE_SORT_JOB = """
SELECT pos, rec_id, value, CAST(pos // 2000 AS INTEGER) AS file_no
FROM (SELECT rec_id, value, row_number() OVER (ORDER BY value, rec_id) - 1 AS pos FROM hex_records)
"""

# hub_windows: consecutive window starts per hub folder, from the file names.
HUB_WINDOWS = r"""
WITH w AS (
  SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS hub,
         regexp_extract(path, '-([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)-[^/]*$', 1)
           AS window_start
  FROM feed_files
), t AS (
  SELECT hub, window_start, CAST(window_start AS TIMESTAMPTZ) AS ts FROM w WHERE window_start <> ''
)
SELECT hub, window_start,
       lead(window_start) OVER (PARTITION BY hub ORDER BY ts, window_start) AS next_window_start,
       CAST(epoch(lead(ts) OVER (PARTITION BY hub ORDER BY ts, window_start)) - epoch(ts) AS DOUBLE)
         AS gap_seconds
FROM t
"""
