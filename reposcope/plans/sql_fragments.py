"""Pieces of the DuckDB SQL that states what each query returns.

Each query's DuckDB SQL states what the query returns over the raw
tables (registered as views under their names); tests run it in DuckDB and
compare with the Spark result.  DuckDB has no full case folding, so
lower() stands in for it; the two agree on the tables these tests use.
"""


def path_key_sql(col: str) -> str:
    """Path key: '\\' as '/', leading './' removed, trailing white space trimmed, NFC, folded."""
    return (f"lower(nfc_normalize(regexp_replace(regexp_replace(replace({col}, '\\', '/'), "
            f"'^(\\./)+', ''), '\\s+$', '')))")


MIRROR_KEY_SQL = "regexp_replace(lower(mirror), '\\.+$', '')"

CLEAN_COMMIT_SQL = ("CASE WHEN committed_at = TIMESTAMP '1970-01-01 00:00:00' "
                    "THEN NULL ELSE committed_at END")

# The clean change log as CTEs named keyed and changes.
CHANGES_CTE = f"""
keyed AS (
  SELECT version_id, repo_id, commit_id, {path_key_sql('path')} AS path, change,
         CASE WHEN change = 'R' THEN {path_key_sql('old_path')} END AS old_path,
         content_sha256, size_bytes, author, message,
         {CLEAN_COMMIT_SQL} AS committed_at, observed_at, {MIRROR_KEY_SQL} AS mirror
  FROM file_versions
  WHERE repo_id IS NOT NULL AND commit_id IS NOT NULL AND path IS NOT NULL
    AND change IN ('A', 'M', 'D', 'R')
),
first_report AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY repo_id, commit_id, path, change
                             ORDER BY observed_at, version_id) = 1
),
report_counts AS (
  SELECT repo_id, commit_id, path, change,
         count(DISTINCT version_id) AS n_reports, count(DISTINCT mirror) AS n_mirrors
  FROM keyed GROUP BY repo_id, commit_id, path, change
),
changes AS (
  SELECT f.version_id, f.repo_id, f.commit_id, f.path, f.change, f.old_path,
         f.content_sha256, f.size_bytes, f.author, f.message, f.committed_at,
         f.observed_at AS first_observed_at, c.n_reports, c.n_mirrors
  FROM first_report f JOIN report_counts c
    ON f.repo_id = c.repo_id AND f.commit_id = c.commit_id AND f.path = c.path AND f.change = c.change
)"""

# Commit table over the changes CTE, as a CTE named commits.
COMMITS_CTE = """
commits AS (
  SELECT repo_id, commit_id,
         arg_min_null(committed_at, (first_observed_at, version_id)) AS committed_at,
         arg_min_null(author, (first_observed_at, version_id)) AS author,
         arg_min_null(message, (first_observed_at, version_id)) AS message,
         count(DISTINCT path) AS n_files,
         count(*) FILTER (WHERE change = 'A') AS n_added,
         count(*) FILTER (WHERE change = 'M') AS n_modified,
         count(*) FILTER (WHERE change = 'D') AS n_deleted,
         count(*) FILTER (WHERE change = 'R') AS n_renamed,
         CAST(sum(size_bytes) FILTER (WHERE change IN ('A', 'M', 'R')) AS BIGINT) AS bytes_added,
         min(first_observed_at) AS first_observed_at
  FROM changes GROUP BY repo_id, commit_id
)"""

# File events of the changes CTE in their order, as a CTE named events:
# A, M, R set the file at path; D, and R at its old path, remove it.
EVENTS_CTE = """
events AS (
  SELECT repo_id, path AS file_path, path, change, commit_id, committed_at, first_observed_at,
         version_id, 1 AS sets, content_sha256, size_bytes, old_path
  FROM changes WHERE change IN ('A', 'M', 'R')
  UNION ALL
  SELECT repo_id, path AS file_path, path, change, commit_id, committed_at, first_observed_at,
         version_id, 0 AS sets, NULL, NULL, old_path
  FROM changes WHERE change = 'D'
  UNION ALL
  SELECT repo_id, old_path AS file_path, path, change, commit_id, committed_at, first_observed_at,
         version_id, 0 AS sets, NULL, NULL, old_path
  FROM changes WHERE change = 'R' AND old_path IS NOT NULL
)"""

EVENT_ORDER_SQL = "committed_at ASC NULLS FIRST, first_observed_at, version_id, sets"
EVENT_ORDER_DESC_SQL = ("committed_at DESC NULLS LAST, first_observed_at DESC, "
                        "version_id DESC, sets DESC")

SNAPSHOT_CTE = f"""
snapshot AS (
  SELECT repo_id, file_path AS path, content_sha256, size_bytes, commit_id, committed_at AS changed_at
  FROM events
  QUALIFY row_number() OVER (PARTITION BY repo_id, file_path ORDER BY {EVENT_ORDER_DESC_SQL}) = 1
    AND sets = 1
)"""
