"""DuckDB statements of what the jobs compute, used as independent checks.

Each constant is one DuckDB query over views named after the landed tables
(``commit_feed``, ``pull_feed``, ``issue_feed``, ``repo_catalog``).  They
restate the flattening, snapshot, staging and mart rules in plain SQL so the
tests can compare every Spark job with a second implementation.  The shared
layers are common table expressions; each query appends its final SELECT.
"""

from __future__ import annotations

# Rounded hours of an elapsed number of whole seconds ``s``: the quotient
# s / 3600 rounded to 2 places on its exact binary value, halves to even.
# ``{s}`` is substituted with the seconds expression.
_ROUND_HOURS = """(CASE WHEN {s} IS NULL THEN NULL ELSE
  sign({s}) * ((abs({s}) // 36) + (CASE
    WHEN abs({s}) % 36 > 18 THEN 1
    WHEN abs({s}) % 36 < 18 THEN 0
    ELSE (CASE
      WHEN ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - abs({s})::DOUBLE / 3600.0)) * 3600.0 - abs({s})::DOUBLE
           + (abs({s})::DOUBLE / 3600.0 - ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - abs({s})::DOUBLE / 3600.0))) * 3600.0 > 0 THEN 1
      WHEN ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - abs({s})::DOUBLE / 3600.0)) * 3600.0 - abs({s})::DOUBLE
           + (abs({s})::DOUBLE / 3600.0 - ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - ((abs({s})::DOUBLE / 3600.0) * 134217729.0 - abs({s})::DOUBLE / 3600.0))) * 3600.0 < 0 THEN 0
      ELSE (abs({s}) // 36) % 2 END) END))::DOUBLE / 100.0 END)"""


def _hours(start: str, end: str) -> str:
    ts = "epoch(try_strptime(nullif({0}, ''), '%Y-%m-%dT%H:%M:%SZ'))::BIGINT"
    s = f"({ts.format(end)} - {ts.format(start)})"
    return _ROUND_HOURS.format(s=s)


def _ts(text: str) -> str:
    return f"try_strptime(nullif({text}, ''), '%Y-%m-%dT%H:%M:%SZ')"


def _counter(key: str) -> str:
    return (
        f"CASE WHEN list_contains(k, '{key}') "
        f"THEN TRY_CAST(json_extract_string(payload, '$.{key}') AS BIGINT) ELSE 0 END"
    )


def _rounded_mean(s: str, n: str) -> str:
    return (
        f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n}))::DOUBLE / 100.0 END"
    )


_OBJECTS = """
{name}_obj AS (
  SELECT repo, fetched_at, payload, json_keys(payload) AS k
  FROM {name}
  WHERE {landed} AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
)"""


def _objects(landed: str) -> str:
    return "WITH " + ",\n".join(
        _OBJECTS.format(name=n, landed=landed).strip() for n in ("commit_feed", "pull_feed", "issue_feed")
    )


_FLAT_BODY = f""",
flat_commits AS (
  SELECT repo,
    json_extract_string(payload, '$.sha') AS sha,
    json_extract_string(payload, '$.author.login') AS author_login,
    json_extract_string(payload, '$.commit.author.name') AS author_name,
    substring(coalesce(json_extract_string(payload, '$.commit.message'), ''), 1, 500) AS message,
    json_extract_string(payload, '$.commit.author.date') AS committed_at,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at,
    fetched_at AS _fetched_at, payload AS _payload,
    coalesce(json_extract_string(payload, '$.commit.committer.date'),
             json_extract_string(payload, '$.commit.author.date')) AS _commit_date_text
  FROM commit_feed_obj
),
flat_pulls AS (
  SELECT repo,
    TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT) AS pr_number,
    substring(coalesce(json_extract_string(payload, '$.title'), ''), 1, 300) AS title,
    json_extract_string(payload, '$.state') AS state,
    json_extract_string(payload, '$.user.login') AS author_login,
    json_extract_string(payload, '$.created_at') AS created_at,
    json_extract_string(payload, '$.merged_at') AS merged_at,
    json_extract_string(payload, '$.closed_at') AS closed_at,
    json_extract_string(payload, '$.updated_at') AS updated_at,
    {_hours("json_extract_string(payload, '$.created_at')", "json_extract_string(payload, '$.merged_at')")} AS cycle_time_hours,
    {_counter('review_comments')} AS review_comments,
    {_counter('commits')} AS commits,
    {_counter('additions')} AS additions,
    {_counter('deletions')} AS deletions,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at,
    fetched_at AS _fetched_at, payload AS _payload,
    {_ts("json_extract_string(payload, '$.updated_at')")} AS _updated_ts
  FROM pull_feed_obj
),
flat_issues AS (
  SELECT repo,
    TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT) AS issue_number,
    substring(coalesce(json_extract_string(payload, '$.title'), ''), 1, 300) AS title,
    json_extract_string(payload, '$.state') AS state,
    json_extract_string(payload, '$.user.login') AS author_login,
    coalesce(array_to_string(list_filter(json_extract_string(payload, '$.labels[*].name'), lambda x: x IS NOT NULL), ', '), '') AS labels,
    json_extract_string(payload, '$.created_at') AS created_at,
    json_extract_string(payload, '$.closed_at') AS closed_at,
    json_extract_string(payload, '$.updated_at') AS updated_at,
    {_hours("json_extract_string(payload, '$.created_at')", "json_extract_string(payload, '$.closed_at')")} AS resolution_hours,
    {_counter('comments')} AS comments,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at,
    fetched_at AS _fetched_at, payload AS _payload,
    {_ts("json_extract_string(payload, '$.updated_at')")} AS _updated_ts
  FROM issue_feed_obj
  WHERE NOT list_contains(k, 'pull_request')
)"""

_SNAPSHOT_BODY = """,
snap_commits AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, sha ORDER BY _fetched_at DESC, _payload DESC) AS rn
    FROM flat_commits WHERE sha IS NOT NULL) WHERE rn = 1
),
snap_pulls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, pr_number
      ORDER BY _updated_ts DESC NULLS LAST, _fetched_at DESC, _payload DESC) AS rn
    FROM flat_pulls WHERE pr_number IS NOT NULL) WHERE rn = 1
),
snap_issues AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, issue_number
      ORDER BY _updated_ts DESC NULLS LAST, _fetched_at DESC, _payload DESC) AS rn
    FROM flat_issues WHERE issue_number IS NOT NULL) WHERE rn = 1
)"""

_STAGING_BODY = f""",
stg_commits AS (
  SELECT sha, repo, author_login, author_name, message,
    {_ts('committed_at')} AS committed_at,
    CAST({_ts('committed_at')} AS DATE) AS commit_date,
    CAST(strftime({_ts('committed_at')}, '%U') AS BIGINT) AS commit_week,
    CAST(year({_ts('committed_at')}) AS BIGINT) AS commit_year
  FROM snap_commits
),
stg_pull_requests AS (
  SELECT pr_number, repo, title, state, author_login,
    {_ts('created_at')} AS created_at, {_ts('merged_at')} AS merged_at, {_ts('closed_at')} AS closed_at,
    cycle_time_hours, review_comments, commits, additions, deletions,
    {_ts('merged_at')} IS NOT NULL AS is_merged
  FROM snap_pulls
),
stg_issues AS (
  SELECT issue_number, repo, title, state, author_login, labels,
    {_ts('created_at')} AS created_at, {_ts('closed_at')} AS closed_at,
    resolution_hours, comments
  FROM snap_issues
)"""

_MART_BODY = f""",
pr_author AS (
  SELECT repo, author_login, count(*) AS total_prs,
    count(*) FILTER (WHERE is_merged) AS merged_prs,
    sum(round(cycle_time_hours * 100)::BIGINT) AS ct_s, count(cycle_time_hours) AS ct_n,
    sum(review_comments * 100) AS rc_s, count(review_comments) AS rc_n
  FROM stg_pull_requests WHERE author_login IS NOT NULL GROUP BY repo, author_login
),
issue_author AS (
  SELECT repo, author_login, count(*) AS total_issues_opened,
    sum(round(resolution_hours * 100)::BIGINT) AS rh_s, count(resolution_hours) AS rh_n
  FROM stg_issues WHERE author_login IS NOT NULL GROUP BY repo, author_login
),
developer_metrics AS (
  SELECT p.repo, p.author_login, p.total_prs, p.merged_prs,
    {_rounded_mean('p.ct_s', 'p.ct_n')} AS avg_cycle_time_hours,
    {_rounded_mean('p.rc_s', 'p.rc_n')} AS avg_review_comments,
    p.merged_prs::DOUBLE / p.total_prs AS merge_rate,
    coalesce(i.total_issues_opened, 0) AS total_issues_opened,
    coalesce({_rounded_mean('i.rh_s', 'i.rh_n')}, 0.0) AS avg_issue_resolution_hours
  FROM pr_author p LEFT JOIN issue_author i ON p.repo = i.repo AND p.author_login = i.author_login
),
pr_repo AS (
  SELECT repo, count(*) AS total_prs, count(*) FILTER (WHERE is_merged) AS merged_prs,
    sum(round(cycle_time_hours * 100)::BIGINT) AS ct_s, count(cycle_time_hours) AS ct_n,
    count(*) FILTER (WHERE is_merged AND trunc((epoch(merged_at) - epoch(created_at)) / 3600.0) <= 24)
      AS prs_merged_within_24h
  FROM stg_pull_requests GROUP BY repo
),
issue_repo AS (
  SELECT repo, count(*) AS total_issues,
    sum(round(resolution_hours * 100)::BIGINT) AS rh_s, count(resolution_hours) AS rh_n,
    count(*) FILTER (WHERE resolution_hours <= 48) AS issues_resolved_within_48h
  FROM stg_issues GROUP BY repo
),
repo_health_metrics AS (
  SELECT p.repo, p.total_prs, p.merged_prs,
    {_rounded_mean('p.ct_s', 'p.ct_n')} AS avg_pr_cycle_time_hours,
    p.prs_merged_within_24h,
    coalesce(i.total_issues, 0) AS total_issues,
    coalesce({_rounded_mean('i.rh_s', 'i.rh_n')}, 0.0) AS avg_resolution_hours,
    coalesce(i.issues_resolved_within_48h, 0) AS issues_resolved_within_48h,
    p.merged_prs AS total_merges_to_main,
    ((2 * p.merged_prs * 100 + 12) // 24)::DOUBLE / 100.0 AS avg_weekly_deploys
  FROM pr_repo p LEFT JOIN issue_repo i ON p.repo = i.repo
)"""


def layers(as_of: str | None = None, upto: str = "mart") -> str:
    """The common table expressions up to ``upto`` ('flat', 'snapshot',
    'staging' or 'mart') over the rows landed by ``as_of`` (all when
    None)."""
    landed = "true" if as_of is None else f"fetched_at <= TIMESTAMPTZ '{as_of}'"
    parts = [_objects(landed), _FLAT_BODY, _SNAPSHOT_BODY, _STAGING_BODY, _MART_BODY]
    depth = {"flat": 2, "snapshot": 3, "staging": 4, "mart": 5}[upto]
    return "".join(parts[:depth])


FLAT_CTES = layers(upto="flat")
SNAPSHOT_CTES = layers(upto="snapshot")
STAGING_CTES = layers(upto="staging")
MART_CTES = layers(upto="mart")

FLATTEN_COMMITS_SQL = FLAT_CTES + """
SELECT repo, sha, author_login, author_name, message, committed_at, extracted_at FROM flat_commits"""

FLATTEN_PULL_REQUESTS_SQL = FLAT_CTES + """
SELECT repo, pr_number, title, state, author_login, created_at, merged_at, closed_at, updated_at,
  cycle_time_hours, review_comments, commits, additions, deletions, extracted_at FROM flat_pulls"""

FLATTEN_ISSUES_SQL = FLAT_CTES + """
SELECT repo, issue_number, title, state, author_login, labels, created_at, closed_at, updated_at,
  resolution_hours, comments, extracted_at FROM flat_issues"""

RAW_COMMITS_SQL = SNAPSHOT_CTES + """
SELECT repo, sha, author_login, author_name, message, committed_at, extracted_at FROM snap_commits"""

RAW_PULL_REQUESTS_SQL = SNAPSHOT_CTES + """
SELECT repo, pr_number, title, state, author_login, created_at, merged_at, closed_at,
  cycle_time_hours, review_comments, commits, additions, deletions, extracted_at FROM snap_pulls"""

RAW_ISSUES_SQL = SNAPSHOT_CTES + """
SELECT repo, issue_number, title, state, author_login, labels, created_at, closed_at,
  resolution_hours, comments, extracted_at FROM snap_issues"""

CLOSED_PULL_REQUESTS_SQL = SNAPSHOT_CTES + """
SELECT repo, pr_number, title, state, author_login, created_at, merged_at, closed_at,
  cycle_time_hours, review_comments, commits, additions, deletions, extracted_at
FROM snap_pulls WHERE state = 'closed'"""

COMMITS_IN_LOOKBACK_SQL = SNAPSHOT_CTES + """
SELECT repo, sha, author_login, author_name, message, committed_at, extracted_at FROM snap_commits
WHERE try_strptime(_commit_date_text, '%Y-%m-%dT%H:%M:%SZ') >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 90 DAY"""

RECENT_PULL_REQUESTS_SQL = SNAPSHOT_CTES + """
SELECT * FROM (
  SELECT repo, pr_number, _updated_ts AS updated_at, state,
    CAST(row_number() OVER (PARTITION BY repo ORDER BY _updated_ts DESC NULLS LAST, pr_number DESC) AS INTEGER) AS rank
  FROM snap_pulls) WHERE rank <= 500"""

STG_COMMITS_SQL = STAGING_CTES + "\nSELECT * FROM stg_commits"
STG_PULL_REQUESTS_SQL = STAGING_CTES + "\nSELECT * FROM stg_pull_requests"
STG_ISSUES_SQL = STAGING_CTES + "\nSELECT * FROM stg_issues"

AUTHOR_WEEKLY_COMMITS_SQL = STAGING_CTES + """
SELECT repo, author_login, commit_year, commit_week, count(*) AS weekly_commits
FROM stg_commits WHERE author_login IS NOT NULL GROUP BY ALL"""

REPO_WEEKLY_ACTIVITY_SQL = STAGING_CTES + """
SELECT repo, commit_year, commit_week, count(*) AS weekly_commit_count,
  count(DISTINCT author_login) AS active_contributors
FROM stg_commits GROUP BY ALL"""

AUTHOR_PR_STATS_SQL = MART_CTES + """
SELECT repo, author_login, total_prs, merged_prs, avg_cycle_time_hours, avg_review_comments, merge_rate
FROM developer_metrics"""

AUTHOR_ISSUE_STATS_SQL = MART_CTES + f"""
SELECT repo, author_login, total_issues_opened, {_rounded_mean('rh_s', 'rh_n')} AS avg_issue_resolution_hours
FROM issue_author"""

REPO_PR_STATS_SQL = MART_CTES + f"""
SELECT repo, total_prs, merged_prs, {_rounded_mean('ct_s', 'ct_n')} AS avg_pr_cycle_time_hours,
  prs_merged_within_24h FROM pr_repo"""

REPO_ISSUE_STATS_SQL = MART_CTES + f"""
SELECT repo, total_issues, {_rounded_mean('rh_s', 'rh_n')} AS avg_resolution_hours,
  issues_resolved_within_48h FROM issue_repo"""

DEPLOY_FREQUENCY_SQL = MART_CTES + """
SELECT repo, merged_prs AS total_merges_to_main, avg_weekly_deploys
FROM repo_health_metrics WHERE merged_prs > 0"""

ISSUE_RESOLUTION_BY_LABEL_SQL = STAGING_CTES + f"""
, parts AS (
  SELECT DISTINCT repo, issue_number, resolution_hours, unnest(string_split(labels, ', ')) AS label
  FROM stg_issues
)
SELECT repo, label, count(*) AS issues,
  {_rounded_mean('sum(round(resolution_hours * 100)::BIGINT)', 'count(resolution_hours)')} AS avg_resolution_hours
FROM parts WHERE label <> '' GROUP BY repo, label"""

WEEKLY_MERGES_SQL = STAGING_CTES + """
SELECT repo, CAST(year(merged_at) AS BIGINT) AS merge_year,
  CAST(strftime(merged_at, '%U') AS BIGINT) AS merge_week, count(*) AS merges
FROM stg_pull_requests WHERE is_merged GROUP BY ALL"""

DEVELOPER_METRICS_SQL = MART_CTES + "\nSELECT * FROM developer_metrics"
REPO_HEALTH_METRICS_SQL = MART_CTES + "\nSELECT * FROM repo_health_metrics"

REPOS_BY_CYCLE_TIME_SQL = MART_CTES + """
SELECT repo, total_prs, merged_prs, avg_pr_cycle_time_hours, avg_resolution_hours, avg_weekly_deploys,
  total_issues, CAST(row_number() OVER (ORDER BY avg_pr_cycle_time_hours ASC NULLS FIRST, repo) AS INTEGER) AS rank
FROM repo_health_metrics"""

REPOS_BY_DEPLOYS_SQL = MART_CTES + """
SELECT repo, total_prs, merged_prs, avg_pr_cycle_time_hours, avg_resolution_hours, avg_weekly_deploys,
  total_issues, CAST(row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo) AS INTEGER) AS rank
FROM repo_health_metrics"""

REPOS_BY_RESOLUTION_TIME_SQL = MART_CTES + """
SELECT repo, avg_resolution_hours, total_issues,
  CAST(row_number() OVER (ORDER BY avg_resolution_hours DESC, repo) AS INTEGER) AS rank
FROM repo_health_metrics"""

TOP_CONTRIBUTORS_SQL = MART_CTES + """
SELECT * FROM (
  SELECT author_login, repo, total_prs, merged_prs, avg_cycle_time_hours, merge_rate, avg_review_comments,
    CAST(row_number() OVER (ORDER BY merge_rate DESC, total_prs DESC, repo, author_login) AS INTEGER) AS rank
  FROM developer_metrics WHERE total_prs >= 5) WHERE rank <= 10"""

CONTRIBUTOR_LEADERBOARD_SQL = MART_CTES + """
SELECT contributor, repo, total_prs, merge_rate_pct, avg_cycle_time_hrs, rank FROM (
  SELECT author_login AS contributor, repo, total_prs,
    round_even(merge_rate * 100.0 * 10.0, 0) / 10.0 AS merge_rate_pct,
    round_even(avg_cycle_time_hours * 10.0, 0) / 10.0 AS avg_cycle_time_hrs,
    CAST(row_number() OVER (ORDER BY merge_rate DESC, total_prs DESC, repo, author_login) AS INTEGER) AS rank
  FROM developer_metrics WHERE total_prs >= 5) WHERE rank <= 20"""

REPO_KPI_CARDS_SQL = MART_CTES + """
SELECT repo, substring(repo, instr(repo, '/') + 1) AS repo_short,
  printf('%.1f deploys/wk', round_even(avg_weekly_deploys * 10.0, 0) / 10.0) AS deploys_text,
  CAST(merged_prs AS VARCHAR) || ' PRs merged' AS merged_text,
  CAST(row_number() OVER (ORDER BY avg_weekly_deploys DESC, repo) AS INTEGER) AS rank
FROM repo_health_metrics"""

MERGE_RATE_VS_DEPLOYS_SQL = MART_CTES + """
SELECT repo, avg_weekly_deploys, merged_prs::DOUBLE / total_prs AS merge_rate, total_prs
FROM repo_health_metrics"""

AS_OF = "2024-01-01 00:00:00+00"

PULL_REQUEST_SNAPSHOT_AS_OF_SQL = layers(AS_OF, "snapshot") + """
SELECT repo, pr_number, title, state, author_login, created_at, merged_at, closed_at,
  cycle_time_hours, review_comments, commits, additions, deletions, extracted_at FROM snap_pulls"""

REPO_HEALTH_AS_OF_SQL = layers(AS_OF, "mart") + f"""
SELECT timezone('UTC', TIMESTAMPTZ '{AS_OF}') AS as_of, * FROM repo_health_metrics"""

STAGING_SCHEMA_TESTS_SQL = STAGING_CTES + """,
tests AS (
  SELECT 'stg_commits' AS table_name, 1 AS rule_no, 'sha not null' AS rule, 'error' AS severity,
    (SELECT count(*) FROM stg_commits WHERE sha IS NULL) AS failures
  UNION ALL SELECT 'stg_commits', 2, 'sha unique', 'error',
    (SELECT count(*) FROM (SELECT sha FROM stg_commits WHERE sha IS NOT NULL GROUP BY sha HAVING count(*) > 1))
  UNION ALL SELECT 'stg_commits', 3, 'repo not null', 'error', (SELECT count(*) FROM stg_commits WHERE repo IS NULL)
  UNION ALL SELECT 'stg_commits', 4, 'committed_at not null', 'error',
    (SELECT count(*) FROM stg_commits WHERE committed_at IS NULL)
  UNION ALL SELECT 'stg_pull_requests', 1, 'pr_number not null', 'error',
    (SELECT count(*) FROM stg_pull_requests WHERE pr_number IS NULL)
  UNION ALL SELECT 'stg_pull_requests', 2, 'repo not null', 'error',
    (SELECT count(*) FROM stg_pull_requests WHERE repo IS NULL)
  UNION ALL SELECT 'stg_pull_requests', 3, 'cycle_time_hours not null', 'warn',
    (SELECT count(*) FROM stg_pull_requests WHERE cycle_time_hours IS NULL)
  UNION ALL SELECT 'stg_issues', 1, 'issue_number not null', 'error',
    (SELECT count(*) FROM stg_issues WHERE issue_number IS NULL)
  UNION ALL SELECT 'stg_issues', 2, 'repo not null', 'error', (SELECT count(*) FROM stg_issues WHERE repo IS NULL)
)
SELECT table_name, CAST(rule_no AS INTEGER) AS rule_no, rule, severity, CAST(failures AS BIGINT) AS failures,
  failures = 0 AS passed FROM tests"""

EXPECTATION_SUITE_SQL = STAGING_CTES + """,
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE sha IS NULL) AS sha_null, count(DISTINCT sha) AS sha_distinct,
    count(*) FILTER (WHERE repo IS NULL) AS repo_null, count(*) FILTER (WHERE committed_at IS NULL) AS ts_null,
    count(author_login) AS authors,
    count(*) FILTER (WHERE repo IS NULL
      OR repo NOT IN (SELECT repo FROM repo_catalog WHERE tracked AND repo IS NOT NULL)) AS untracked
  FROM stg_commits
),
p AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE pr_number IS NULL) AS num_null,
    count(*) FILTER (WHERE repo IS NULL) AS repo_null,
    count(*) FILTER (WHERE state IS NULL OR state NOT IN ('open', 'closed')) AS bad_state,
    count(*) FILTER (WHERE cycle_time_hours < 0) AS neg_cycle, count(*) FILTER (WHERE review_comments < 0) AS neg_rc,
    count(*) FILTER (WHERE commits < 0) AS neg_commits, count(author_login) AS authors,
    count(*) FILTER (WHERE is_merged AND merged_at IS NULL) AS merged_without_time
  FROM stg_pull_requests
),
i AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE issue_number IS NULL) AS num_null,
    count(*) FILTER (WHERE repo IS NULL) AS repo_null, count(*) FILTER (WHERE resolution_hours < 0) AS neg_res,
    count(*) FILTER (WHERE comments < 0) AS neg_comments,
    count(*) FILTER (WHERE state IS NULL OR state <> 'closed') AS not_closed
  FROM stg_issues
),
suite AS (
  SELECT 'stg_commits' AS table_name, 1 AS rule_no, 'sha not null' AS rule, sha_null = 0 AS passed FROM c
  UNION ALL SELECT 'stg_commits', 2, 'sha unique', sha_distinct = n FROM c
  UNION ALL SELECT 'stg_commits', 3, 'repo not null', repo_null = 0 FROM c
  UNION ALL SELECT 'stg_commits', 4, 'committed_at not null', ts_null = 0 FROM c
  UNION ALL SELECT 'stg_commits', 5, 'every repo is a tracked repo_catalog repo', untracked = 0 FROM c
  UNION ALL SELECT 'stg_commits', 6, 'author_login share >= 0.8', coalesce(authors / nullif(n, 0) >= 0.8, false) FROM c
  UNION ALL SELECT 'stg_commits', 7, 'rows >= 2000', n >= 2000 FROM c
  UNION ALL SELECT 'stg_pull_requests', 1, 'pr_number not null', num_null = 0 FROM p
  UNION ALL SELECT 'stg_pull_requests', 2, 'repo not null', repo_null = 0 FROM p
  UNION ALL SELECT 'stg_pull_requests', 3, 'every state is ''open'' or ''closed''', bad_state = 0 FROM p
  UNION ALL SELECT 'stg_pull_requests', 4, 'no cycle_time_hours < 0', neg_cycle = 0 FROM p
  UNION ALL SELECT 'stg_pull_requests', 5, 'no review_comments < 0', neg_rc = 0 FROM p
  UNION ALL SELECT 'stg_pull_requests', 6, 'no commits < 0', neg_commits = 0 FROM p
  UNION ALL SELECT 'stg_pull_requests', 7, 'rows from 2000 to 3000', n BETWEEN 2000 AND 3000 FROM p
  UNION ALL SELECT 'stg_pull_requests', 8, 'author_login share >= 0.9',
    coalesce(authors / nullif(n, 0) >= 0.9, false) FROM p
  UNION ALL SELECT 'stg_pull_requests', 9, 'every is_merged row has merged_at', merged_without_time = 0 FROM p
  UNION ALL SELECT 'stg_issues', 1, 'issue_number not null', num_null = 0 FROM i
  UNION ALL SELECT 'stg_issues', 2, 'repo not null', repo_null = 0 FROM i
  UNION ALL SELECT 'stg_issues', 3, 'no resolution_hours < 0', neg_res = 0 FROM i
  UNION ALL SELECT 'stg_issues', 4, 'no comments < 0', neg_comments = 0 FROM i
  UNION ALL SELECT 'stg_issues', 5, 'rows >= 500', n >= 500 FROM i
  UNION ALL SELECT 'stg_issues', 6, 'every state is ''closed''', not_closed = 0 FROM i
)"""

STAGING_EXPECTATION_SUITE_SQL = EXPECTATION_SUITE_SQL + """
SELECT table_name, CAST(rule_no AS INTEGER) AS rule_no, rule, passed FROM suite"""

QUALITY_SUMMARY_SQL = EXPECTATION_SUITE_SQL + """
SELECT count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed, count(*) AS total
FROM suite"""

REFERENTIAL_INTEGRITY_SQL = SNAPSHOT_CTES + """,
checks AS (
  SELECT 'commit_repo_in_catalog' AS check_name,
    (SELECT count(*) FROM commit_feed_obj WHERE repo NOT IN (SELECT repo FROM repo_catalog)) AS orphan_rows
  UNION ALL SELECT 'pull_repo_in_catalog',
    (SELECT count(*) FROM pull_feed_obj WHERE repo NOT IN (SELECT repo FROM repo_catalog))
  UNION ALL SELECT 'issue_repo_in_catalog',
    (SELECT count(*) FROM issue_feed_obj WHERE repo NOT IN (SELECT repo FROM repo_catalog))
  UNION ALL SELECT 'issue_pull_request_in_pulls',
    (SELECT count(*) FROM issue_feed_obj o
     WHERE list_contains(k, 'pull_request')
       AND TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT) IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM snap_pulls s WHERE s.repo = o.repo
                       AND s.pr_number = TRY_CAST(json_extract_string(o.payload, '$.number') AS BIGINT)))
)
SELECT check_name, CAST(orphan_rows AS BIGINT) AS orphan_rows, orphan_rows = 0 AS passed FROM checks"""


def _quarantine(feed: str, key: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{feed}' AS feed, repo, timezone('UTC', fetched_at) AS fetched_at, payload,
    CASE
      WHEN NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) THEN 'invalid_json'
      WHEN {key} IS NULL THEN 'missing_key'
    END AS reason
  FROM {feed}) WHERE reason IS NOT NULL"""


QUARANTINE_SQL = " UNION ALL ".join([
    _quarantine("commit_feed", "json_extract_string(payload, '$.sha')"),
    _quarantine("pull_feed", "TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT)"),
    _quarantine("issue_feed", "TRY_CAST(json_extract_string(payload, '$.number') AS BIGINT)"),
])

# The eight model features, in model order.
_FEATURES = ["review_comments", "commits", "additions", "deletions", "author_avg_cycle_time",
             "author_merge_rate", "author_avg_review_comments", "author_total_prs"]

TRAINING_CTES = MART_CTES + """,
features AS (
  SELECT p.repo, p.pr_number, p.author_login, p.cycle_time_hours, p.review_comments, p.commits,
    p.additions, p.deletions, p.is_merged,
    coalesce(d.avg_cycle_time_hours, 0.0) AS author_avg_cycle_time,
    coalesce(d.merge_rate, 0.0) AS author_merge_rate,
    coalesce(d.avg_review_comments, 0.0) AS author_avg_review_comments,
    coalesce(d.total_prs, 0) AS author_total_prs
  FROM stg_pull_requests p LEFT JOIN developer_metrics d ON p.repo = d.repo AND p.author_login = d.author_login
  WHERE p.author_login IS NOT NULL
),
medians AS (
  SELECT """ + ", ".join(
    f"median({f})::DOUBLE AS m_{f}, count(*) FILTER (WHERE {f} IS NULL) AS n_{f}" for f in _FEATURES
) + """
  FROM features
),
matrix AS (
  SELECT repo, pr_number, """ + ", ".join(
    f"coalesce({f}::DOUBLE, (SELECT m_{f} FROM medians)) AS {f}" for f in _FEATURES
) + """,
    CASE WHEN is_merged THEN 1.0 ELSE 0.0 END AS label
  FROM features
)"""

PR_AUTHOR_FEATURES_SQL = TRAINING_CTES + "\nSELECT * FROM features"

CLASS_DISTRIBUTION_SQL = TRAINING_CTES + """
SELECT CAST(is_merged AS INTEGER) AS label, count(*) AS prs FROM features GROUP BY 1"""

FEATURE_MEDIANS_SQL = TRAINING_CTES + "\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({i + 1} AS INTEGER) AS position, m_{f} AS median, n_{f} AS nulls FROM medians"
    for i, f in enumerate(_FEATURES)
)

FEATURE_MATRIX_SQL = TRAINING_CTES + "\nSELECT * FROM matrix"

STRATIFIED_SPLIT_SQL = TRAINING_CTES + """,
class_n AS (SELECT label, count(*) AS n FROM matrix GROUP BY label),
total AS (SELECT sum(n) AS n, (sum(n) + 4) // 5 AS t FROM class_n),
base AS (
  SELECT label, n, ((SELECT t FROM total) * n) // (SELECT n FROM total) AS q,
    (SELECT t FROM total) * n - (((SELECT t FROM total) * n) // (SELECT n FROM total)) * (SELECT n FROM total) AS frac
  FROM class_n
),
quota AS (
  SELECT label, q + CASE WHEN row_number() OVER (ORDER BY frac DESC, n DESC, label DESC)
      <= (SELECT t FROM total) - (SELECT sum(q) FROM base) THEN 1 ELSE 0 END AS quota
  FROM base
),
ranked AS (
  SELECT m.repo, m.pr_number, m.label,
    row_number() OVER (PARTITION BY m.label ORDER BY md5('42|' || m.repo || '|' || CAST(m.pr_number AS VARCHAR)),
                       m.repo, m.pr_number) AS r
  FROM matrix m
)
SELECT r.repo, r.pr_number, r.label, CASE WHEN r.r <= q.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q ON r.label = q.label"""

CLASSIFICATION_METRICS_SQL = TRAINING_CTES + """,
conf AS (
  SELECT count(*) FILTER (WHERE is_merged AND author_merge_rate > 0.5) AS tp,
    count(*) FILTER (WHERE NOT is_merged AND author_merge_rate > 0.5) AS fp,
    count(*) FILTER (WHERE NOT is_merged AND NOT author_merge_rate > 0.5) AS tn,
    count(*) FILTER (WHERE is_merged AND NOT author_merge_rate > 0.5) AS fn
  FROM features
)
SELECT tp, fp, tn, fn,
  coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM conf"""

ROC_AUC_SQL = TRAINING_CTES + """,
by_score AS (
  SELECT author_merge_rate AS score, count(*) AS c, count(*) FILTER (WHERE is_merged) AS pos
  FROM features GROUP BY 1
),
ranks AS (
  SELECT pos, coalesce(sum(c) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    + (c + 1) / 2.0 AS avg_rank
  FROM by_score
),
tot AS (SELECT count(*) FILTER (WHERE is_merged) AS p, count(*) FILTER (WHERE NOT is_merged) AS n FROM features)
SELECT CASE WHEN p > 0 AND n > 0 THEN
    ((SELECT sum(pos * avg_rank) FROM ranks) - p * (p + 1) / 2.0) / (p * n) END AS auc,
  p AS positives, n AS negatives
FROM tot"""

# Query name -> DuckDB statement of its result.
def _changed_rows(mart: str, author: str, since: str) -> str:
    keys = "a.repo = b.repo" + (" AND a.author_login = b.author_login" if author else "")
    return f"""
SELECT '{mart}' AS mart, coalesce(a.repo, b.repo) AS repo,
  {"coalesce(a.author_login, b.author_login)" if author else "NULL::VARCHAR"} AS author_login,
  CASE WHEN b.repo IS NULL THEN 'added' WHEN a.repo IS NULL THEN 'removed' ELSE 'updated' END AS change,
  a.total_prs, a.merged_prs
FROM ({layers()} SELECT * FROM {mart}) a FULL JOIN ({layers(since)} SELECT * FROM {mart}) b ON {keys}
WHERE a IS DISTINCT FROM b"""


MART_CHANGES_SQL = " UNION ALL ".join(
    _changed_rows(mart, author, "2024-03-25T00:00:00Z")
    for mart, author in (("developer_metrics", "author_login"), ("repo_health_metrics", "")))

BY_QUERY = {
    "refresh_changed_marts": MART_CHANGES_SQL,
    "flatten_commits": FLATTEN_COMMITS_SQL,
    "flatten_pull_requests": FLATTEN_PULL_REQUESTS_SQL,
    "flatten_issues": FLATTEN_ISSUES_SQL,
    "ingest_commits": RAW_COMMITS_SQL,
    "ingest_pull_requests": RAW_PULL_REQUESTS_SQL,
    "ingest_issues": RAW_ISSUES_SQL,
    "state_filter": CLOSED_PULL_REQUESTS_SQL,
    "commit_lookback": COMMITS_IN_LOOKBACK_SQL,
    "recent_items_per_repo": RECENT_PULL_REQUESTS_SQL,
    "stage_commits": STG_COMMITS_SQL,
    "stage_pull_requests": STG_PULL_REQUESTS_SQL,
    "stage_issues": STG_ISSUES_SQL,
    "author_weekly_commits": AUTHOR_WEEKLY_COMMITS_SQL,
    "repo_weekly_activity": REPO_WEEKLY_ACTIVITY_SQL,
    "author_pr_stats": AUTHOR_PR_STATS_SQL,
    "author_issue_stats": AUTHOR_ISSUE_STATS_SQL,
    "repo_pr_stats": REPO_PR_STATS_SQL,
    "repo_issue_stats": REPO_ISSUE_STATS_SQL,
    "deploy_frequency": DEPLOY_FREQUENCY_SQL,
    "issue_resolution_by_label": ISSUE_RESOLUTION_BY_LABEL_SQL,
    "weekly_merges": WEEKLY_MERGES_SQL,
    "build_developer_metrics": DEVELOPER_METRICS_SQL,
    "build_repo_health_metrics": REPO_HEALTH_METRICS_SQL,
    "partitioned_marts": DEVELOPER_METRICS_SQL,
    "repos_by_cycle_time": REPOS_BY_CYCLE_TIME_SQL,
    "repos_by_deploys": REPOS_BY_DEPLOYS_SQL,
    "repos_by_resolution_time": REPOS_BY_RESOLUTION_TIME_SQL,
    "top_contributors": TOP_CONTRIBUTORS_SQL,
    "contributor_leaderboard": CONTRIBUTOR_LEADERBOARD_SQL,
    "repo_kpi_cards": REPO_KPI_CARDS_SQL,
    "merge_rate_vs_deploys": MERGE_RATE_VS_DEPLOYS_SQL,
    "pull_request_snapshot_as_of": PULL_REQUEST_SNAPSHOT_AS_OF_SQL,
    "repo_health_as_of": REPO_HEALTH_AS_OF_SQL,
    "staging_schema_tests": STAGING_SCHEMA_TESTS_SQL,
    "staging_expectation_suite": STAGING_EXPECTATION_SUITE_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "check_referential_integrity": REFERENTIAL_INTEGRITY_SQL,
    "quarantine_bad_payloads": QUARANTINE_SQL,
    "pr_author_features": PR_AUTHOR_FEATURES_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "feature_medians": FEATURE_MEDIANS_SQL,
    "feature_matrix": FEATURE_MATRIX_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "roc_auc": ROC_AUC_SQL,
}
