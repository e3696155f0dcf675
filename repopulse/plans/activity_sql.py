"""DuckDB statements of the jobs on reviews, contributors and pull requests
through time, as independent checks; the view ``review_feed`` joins the
landed tables of :mod:`repopulse.plans.duckdb_sql`."""

from __future__ import annotations

from repopulse.plans.duckdb_sql import FLAT_CTES, MART_CTES, SNAPSHOT_CTES, STAGING_CTES

_REVIEWS = """,
raw_reviews AS (
  SELECT repo, TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) AS review_id,
    TRY_CAST(regexp_extract(json_extract_string(payload, '$.pull_request_url'), '([0-9]+)$', 1) AS BIGINT) AS pr_number,
    json_extract_string(payload, '$.user.login') AS reviewer_login,
    json_extract_string(payload, '$.state') AS state,
    json_extract_string(payload, '$.submitted_at') AS submitted_at,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
  FROM review_feed
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    AND json_extract_string(payload, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo, review_id ORDER BY fetched_at DESC, payload DESC) = 1
)"""

RAW_REVIEWS_SQL = FLAT_CTES + _REVIEWS + "\nSELECT * FROM raw_reviews"

_REVIEW_TIMES = _REVIEWS + """,
counted AS (
  SELECT p.repo, p.pr_number, r.review_id, r.reviewer_login, r.state,
    try_strptime(r.submitted_at, '%Y-%m-%dT%H:%M:%SZ') AS ts
  FROM stg_pull_requests p JOIN raw_reviews r ON p.repo = r.repo AND p.pr_number = r.pr_number
  WHERE r.submitted_at IS NOT NULL AND r.reviewer_login IS DISTINCT FROM coalesce(p.author_login, chr(0))
    AND coalesce(lower(r.reviewer_login) NOT LIKE '%[bot]', true)
),
firsts AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY repo, pr_number ORDER BY ts, review_id) = 1
),
approvals AS (
  SELECT * FROM counted WHERE state = 'APPROVED'
  QUALIFY row_number() OVER (PARTITION BY repo, pr_number ORDER BY ts, review_id) = 1
),
review_times AS (
  SELECT p.repo, p.pr_number, p.merged_at, f.ts AS first_review_at, f.reviewer_login AS first_reviewer,
    a.ts AS approved_at, a.reviewer_login AS approver,
    (epoch(f.ts) - epoch(p.created_at)) / 3600.0 AS hours_to_first_review,
    (epoch(p.merged_at) - epoch(f.ts)) / 3600.0 AS hours_review_to_merge
  FROM stg_pull_requests p
  LEFT JOIN firsts f ON p.repo = f.repo AND p.pr_number = f.pr_number
  LEFT JOIN approvals a ON p.repo = a.repo AND p.pr_number = a.pr_number
)"""

REVIEW_TIMES_SQL = STAGING_CTES + _REVIEW_TIMES + "\nSELECT * FROM review_times"

REVIEW_TURNAROUND_SQL = STAGING_CTES + _REVIEW_TIMES + """
SELECT repo, count(*), count(first_review_at), count(approved_at),
  count(*) FILTER (WHERE merged_at IS NOT NULL AND (first_review_at IS NULL OR first_review_at > merged_at)),
  avg(hours_to_first_review), median(hours_to_first_review),
  avg(hours_review_to_merge) FILTER (WHERE hours_review_to_merge >= 0)
FROM review_times GROUP BY repo"""

CONTRIBUTORS_SQL = STAGING_CTES + _REVIEWS + """,
acts AS (
  SELECT 'c' AS kind, repo, author_login, committed_at AS ts, false AS merged FROM stg_commits
  UNION ALL SELECT 'p', repo, author_login, created_at, is_merged FROM stg_pull_requests
  UNION ALL SELECT 'i', repo, author_login, created_at, false FROM stg_issues
  UNION ALL SELECT 'r', repo, reviewer_login, try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ'), false
    FROM raw_reviews WHERE submitted_at IS NOT NULL
)
SELECT repo, author_login, count(*) FILTER (WHERE kind = 'c'), count(*) FILTER (WHERE kind = 'p'),
  count(*) FILTER (WHERE merged), count(*) FILTER (WHERE kind = 'i'), count(*) FILTER (WHERE kind = 'r'),
  min(ts), max(ts)
FROM acts WHERE author_login IS NOT NULL GROUP BY repo, author_login"""

CONTRIBUTOR_RETENTION_SQL = STAGING_CTES + """,
active AS (
  SELECT DISTINCT repo, author_login, date_trunc('month', ts)::DATE AS month FROM (
    SELECT repo, author_login, committed_at AS ts FROM stg_commits
    UNION ALL SELECT repo, author_login, created_at FROM stg_pull_requests
    UNION ALL SELECT repo, author_login, created_at FROM stg_issues)
  WHERE author_login IS NOT NULL AND ts IS NOT NULL
)
SELECT a.repo, a.month, count(*), count(b.month)
FROM active a LEFT JOIN active b
  ON a.repo = b.repo AND a.author_login = b.author_login AND b.month = a.month - INTERVAL 1 MONTH
GROUP BY a.repo, a.month"""

REPO_MONTHLY_FLOW_SQL = STAGING_CTES + """,
items AS (
  SELECT 'p' AS kind, repo, created_at, coalesce(merged_at, closed_at) AS ended_at, is_merged FROM stg_pull_requests
  UNION ALL SELECT 'i', repo, created_at, closed_at, false FROM stg_issues
),
known AS (
  SELECT kind, repo, created_at, is_merged,
    CASE WHEN ended_at < TIMESTAMP '2024-04-01' THEN ended_at END AS ended_at
  FROM items WHERE created_at < TIMESTAMP '2024-04-01'
),
months AS (
  SELECT repo, unnest(generate_series(date_trunc('month', min(created_at))::TIMESTAMP, TIMESTAMP '2024-03-01',
    INTERVAL 1 MONTH)) AS m
  FROM known GROUP BY repo
)
SELECT repo, m::DATE AS month,
  count(*) FILTER (WHERE kind = 'p' AND opened), count(*) FILTER (WHERE kind = 'p' AND done AND is_merged),
  count(*) FILTER (WHERE kind = 'p' AND done AND NOT is_merged), count(*) FILTER (WHERE kind = 'p' AND waiting),
  count(*) FILTER (WHERE kind = 'i' AND opened), count(*) FILTER (WHERE kind = 'i' AND done),
  count(*) FILTER (WHERE kind = 'i' AND waiting)
FROM (
  SELECT months.repo, m, kind, is_merged,
    date_trunc('month', created_at) = m AS opened,
    coalesce(date_trunc('month', ended_at) = m, false) AS done,
    created_at < m + INTERVAL 1 MONTH AND (ended_at IS NULL OR ended_at >= m + INTERVAL 1 MONTH) AS waiting
  FROM months JOIN known ON months.repo = known.repo)
GROUP BY repo, m"""

PULL_REQUEST_HISTORY_SQL = FLAT_CTES + """,
versions AS (
  SELECT * FROM flat_pulls WHERE pr_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo, pr_number, _updated_ts ORDER BY _fetched_at DESC, _payload DESC) = 1
)
SELECT repo, pr_number, row_number() OVER v AS version, state, title, author_login, merged_at IS NOT NULL AS is_merged,
  _updated_ts AS valid_from, lead(_updated_ts) OVER v AS valid_to,
  row_number() OVER v = count(*) OVER (PARTITION BY repo, pr_number) AS is_current
FROM versions WINDOW v AS (PARTITION BY repo, pr_number ORDER BY _updated_ts NULLS FIRST)"""

PR_AUTHOR_HISTORY_SQL = STAGING_CTES + """,
sums AS (
  SELECT p.repo, p.pr_number, p.author_login, p.created_at, p.is_merged,
    count(h.pr_number) AS total,
    count(*) FILTER (WHERE h.merged_at < p.created_at) AS merged,
    sum(round(h.cycle_time_hours * 100)::BIGINT) FILTER (WHERE h.merged_at < p.created_at) AS ct_s,
    count(h.cycle_time_hours) FILTER (WHERE h.merged_at < p.created_at) AS ct_n,
    sum(h.review_comments * 100) FILTER (WHERE coalesce(h.merged_at, h.closed_at) < p.created_at) AS rc_s,
    count(h.review_comments) FILTER (WHERE coalesce(h.merged_at, h.closed_at) < p.created_at) AS rc_n
  FROM stg_pull_requests p LEFT JOIN stg_pull_requests h
    ON p.repo = h.repo AND p.author_login = h.author_login AND h.created_at < p.created_at
  WHERE p.author_login IS NOT NULL AND p.created_at IS NOT NULL
  GROUP BY ALL
)
SELECT repo, pr_number, author_login, created_at, is_merged,
  CASE WHEN ct_n > 0 THEN sign(ct_s) * ((2 * abs(ct_s) + ct_n) // (2 * ct_n)) / 100.0 ELSE 0.0 END::DOUBLE,
  CASE WHEN total > 0 THEN merged::DOUBLE / total ELSE 0.0 END,
  CASE WHEN rc_n > 0 THEN ((2 * rc_s + rc_n) // (2 * rc_n)) / 100.0 ELSE 0.0 END::DOUBLE,
  total
FROM sums"""

CONFIGURED_ITEMS_SQL = SNAPSHOT_CTES + """
SELECT kind, repo, item_key, author_login, extracted_at FROM (
  SELECT 'commit' AS kind, repo, sha AS item_key, author_login, extracted_at FROM snap_commits
  WHERE try_strptime(_commit_date_text, '%Y-%m-%dT%H:%M:%SZ') >= TIMESTAMP '2024-04-01' - INTERVAL 90 DAY
  UNION ALL SELECT 'pull_request', repo, pr_number::VARCHAR, author_login, extracted_at
  FROM snap_pulls WHERE state = 'closed'
  UNION ALL SELECT 'issue', repo, issue_number::VARCHAR, author_login, extracted_at
  FROM snap_issues WHERE state = 'closed')
WHERE repo IN (SELECT repo FROM repo_catalog WHERE tracked)"""

DASHBOARD_PANELS_SQL = MART_CTES + """
SELECT 'weekly_deploys', row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo), repo, NULL, avg_weekly_deploys
FROM repo_health_metrics
UNION ALL SELECT 'merge_rate', row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo), repo, NULL,
  merged_prs::DOUBLE / total_prs FROM repo_health_metrics
UNION ALL SELECT 'cycle_time', row_number() OVER (ORDER BY avg_pr_cycle_time_hours NULLS LAST, repo), repo, NULL,
  avg_pr_cycle_time_hours FROM repo_health_metrics
UNION ALL SELECT 'resolution_time', row_number() OVER (ORDER BY avg_resolution_hours DESC, repo), repo, NULL,
  avg_resolution_hours FROM repo_health_metrics
UNION ALL (SELECT 'top_contributors', row_number() OVER (ORDER BY merge_rate DESC, total_prs DESC, repo, author_login) AS r,
  repo, author_login, merge_rate FROM developer_metrics WHERE total_prs >= 5 ORDER BY r LIMIT 20)"""

KEY_CONTRIBUTORS_SQL = STAGING_CTES + """,
counts AS (
  SELECT repo, author_login, count(*) AS commits FROM stg_commits
  WHERE author_login IS NOT NULL AND lower(author_login) NOT LIKE '%[bot]' GROUP BY ALL),
running AS (
  SELECT *, row_number() OVER w AS position, CAST(sum(commits) OVER w AS BIGINT) AS so_far,
    CAST(sum(commits) OVER (PARTITION BY repo) AS BIGINT) AS all_commits
  FROM counts WINDOW w AS (PARTITION BY repo ORDER BY commits DESC, author_login))
SELECT repo, position, author_login, commits, so_far / all_commits AS cumulative_share
FROM running WHERE 2 * (so_far - commits) < all_commits"""

ATTRIBUTED_COMMITS_SQL = STAGING_CTES + """,
named AS (SELECT *, nullif(lower(regexp_replace(author_name, '^\\s+|\\s+$', '', 'g')), '') AS name FROM stg_commits),
logins AS (
  SELECT c.repo, c.sha, c.author_name,
    (SELECT list(DISTINCT n.author_login) FROM named n WHERE n.name = c.name AND n.repo = c.repo AND n.author_login IS NOT NULL) AS here,
    (SELECT list(DISTINCT n.author_login) FROM named n WHERE n.name = c.name AND n.author_login IS NOT NULL) AS anywhere
  FROM named c WHERE c.author_login IS NULL)
SELECT repo, sha, author_name,
  CASE WHEN len(here) = 1 THEN here[1] WHEN here IS NULL AND len(anywhere) = 1 THEN anywhere[1] END AS resolved_login,
  CASE WHEN len(here) = 1 THEN 'repository' WHEN len(here) > 1 THEN 'ambiguous' WHEN len(anywhere) = 1 THEN 'everywhere'
    WHEN len(anywhere) > 1 THEN 'ambiguous' ELSE 'unknown' END AS basis
FROM logins"""

# Query name -> DuckDB statement of its result.
BY_QUERY = {
    "ingest_reviews": RAW_REVIEWS_SQL,
    "pull_request_review_times": REVIEW_TIMES_SQL,
    "review_turnaround": REVIEW_TURNAROUND_SQL,
    "build_contributors": CONTRIBUTORS_SQL,
    "contributor_retention": CONTRIBUTOR_RETENTION_SQL,
    "repo_monthly_flow": REPO_MONTHLY_FLOW_SQL,
    "pull_request_history": PULL_REQUEST_HISTORY_SQL,
    "pr_author_history": PR_AUTHOR_HISTORY_SQL,
    "extract_configured_repositories": CONFIGURED_ITEMS_SQL,
    "key_contributors": KEY_CONTRIBUTORS_SQL,
    "attribute_unlinked_commits": ATTRIBUTED_COMMITS_SQL,
    "refresh_dashboard": DASHBOARD_PANELS_SQL,
}
