"""Reference SQL for the report jobs, written for DuckDB over the landed
tables registered as views under their own names.

These statements restate what each job returns in plain SQL (window
functions and joins over the whole tables, no Spark involved), so a test can
compare a job's result with an independent formulation.  They are tests of
the jobs, not part of the jobs.
"""

from __future__ import annotations

# Strict API time: exactly yyyy-MM-ddTHH:mm:ssZ naming a real instant.
_STRICT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
)


def strict(c: str) -> str:
    return _STRICT.format(c=c)


RAW_PR_FEED_SQL = """
SELECT p.seq AS _seq, p.run_id, p.id AS pr_id, p.owner || '/' || p.repo AS repo_full_name,
       p.number AS pr_number, p.title, p.state, coalesce(p.draft, false) AS draft,
       p."user".login AS author_login, p."user".id AS author_id,
       p.base.ref AS base_branch, p.head.ref AS head_branch, d.merge_commit_sha,
       p.created_at, p.updated_at, p.merged_at, p.closed_at,
       d.additions AS lines_added, d.deletions AS lines_deleted, d.changed_files,
       p.commits, p.comments, p.review_comments
FROM pr_records p
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY owner, repo, number ORDER BY fetched_at DESC) AS rn
    FROM pr_details
) d ON d.rn = 1 AND d.owner = p.owner AND d.repo = p.repo AND d.number = p.number
"""

RAW_REVIEW_FEED_SQL = """
SELECT seq AS _seq, run_id, id AS review_id, pr_number, owner || '/' || repo AS repo_full_name,
       "user".login AS reviewer_login, "user".id AS reviewer_id, state, submitted_at,
       commit_id, html_url, coalesce(length(body), 0)::BIGINT AS body_length
FROM review_records
"""

_PR_BASE = f"""
SELECT _seq, pr_id, repo_full_name, pr_number, title, state, author_login, author_id,
       {strict('created_at')} AS created_at, {strict('merged_at')} AS merged_at,
       {strict('closed_at')} AS closed_at, lines_added, lines_deleted, changed_files AS files_changed,
       commits AS commits_count, comments AS comments_count, review_comments AS review_comments_count
FROM (SELECT *, row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY _seq) AS rn
      FROM ({RAW_PR_FEED_SQL})) WHERE rn = 1
"""

_REVIEWED_KEYS = f"""
SELECT DISTINCT repo_full_name, pr_number FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _seq) AS rn FROM ({RAW_REVIEW_FEED_SQL})
) WHERE rn = 1 AND pr_number IS NOT NULL
"""

CLEAN_PULL_REQUESTS_SQL = f"""
SELECT b._seq, b.pr_id, b.repo_full_name, b.pr_number, b.title, b.state, b.author_login, b.author_id,
       b.created_at, b.merged_at, b.closed_at, b.lines_added, b.lines_deleted, b.files_changed,
       b.commits_count, b.comments_count, b.review_comments_count,
       date_diff('second', b.created_at, b.merged_at) / 3600.0 AS cycle_time_hours,
       k.repo_full_name IS NOT NULL AS is_reviewed,
       strftime(b.created_at, '%Y%m%d')::INT AS date_key
FROM ({_PR_BASE}) b
LEFT JOIN ({_REVIEWED_KEYS}) k ON k.repo_full_name = b.repo_full_name AND k.pr_number = b.pr_number
"""

CLEAN_REVIEWS_SQL = f"""
WITH feed AS (
    SELECT *, {strict('submitted_at')} AS ts FROM ({RAW_REVIEW_FEED_SQL})
), ranked AS (
    SELECT *, CASE WHEN ts IS NULL THEN NULL ELSE
           row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY ts ASC NULLS LAST, _seq) = 1
           END AS is_first_review
    FROM feed
), joined AS (
    SELECT r.*, date_diff('second', p.created_at, r.ts) / 3600.0 AS response_time_hours
    FROM ranked r LEFT JOIN ({_PR_BASE}) p
      ON p.repo_full_name = r.repo_full_name AND p.pr_number = r.pr_number
)
SELECT _seq, review_id, pr_number, repo_full_name, reviewer_login, reviewer_id, state AS review_state,
       ts AS submitted_at, response_time_hours,
       CASE WHEN body_length > 0 THEN 1 ELSE 0 END::BIGINT AS comments_count, is_first_review,
       strftime(ts, '%Y%m%d')::INT AS date_key
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _seq) AS rn FROM joined)
WHERE rn = 1
"""

WEEKLY_MERGE_COUNTS_SQL = f"""
SELECT repo_full_name, year(merged_at)::VARCHAR || '-W' || lpad(weekofyear(merged_at)::VARCHAR, 2, '0') AS week_str,
       count(*) AS merge_count
FROM ({CLEAN_PULL_REQUESTS_SQL}) WHERE merged_at IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_MERGE_COUNTS_ISO_SQL = f"""
SELECT repo_full_name, isoyear(merged_at)::VARCHAR || '-W' || lpad(weekofyear(merged_at)::VARCHAR, 2, '0') AS week_str,
       count(*) AS merge_count
FROM ({CLEAN_PULL_REQUESTS_SQL}) WHERE merged_at IS NOT NULL GROUP BY 1, 2
"""

OVERALL_KPIS_SQL = f"""
WITH p AS (
    SELECT count(*) AS total_prs, count(*) FILTER (WHERE merged_at IS NOT NULL) AS merged_prs,
           avg(cycle_time_hours) FILTER (WHERE merged_at IS NOT NULL) AS avg_cycle_hours,
           count(*) FILTER (WHERE is_reviewed) AS reviewed_prs
    FROM ({CLEAN_PULL_REQUESTS_SQL})
), r AS (
    SELECT count(*) FILTER (WHERE is_first_review) AS first_review_count,
           avg(response_time_hours) FILTER (WHERE is_first_review) AS avg_first_response_hours
    FROM ({CLEAN_REVIEWS_SQL})
)
SELECT total_prs, merged_prs, avg_cycle_hours, reviewed_prs,
       CASE WHEN total_prs > 0 THEN reviewed_prs / total_prs END AS reviewed_share,
       first_review_count, avg_first_response_hours
FROM p, r
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_login, count(*) AS reviews,
       count(DISTINCT (repo_full_name, pr_number)) AS prs_reviewed,
       count(*) FILTER (WHERE review_state = 'APPROVED') AS approved,
       count(*) FILTER (WHERE review_state = 'CHANGES_REQUESTED') AS changes_requested,
       count(*) FILTER (WHERE review_state = 'COMMENTED') AS commented,
       count(*) FILTER (WHERE review_state = 'DISMISSED') AS dismissed,
       count(*) FILTER (WHERE review_state = 'PENDING') AS pending,
       avg(response_time_hours) AS avg_response_hours
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY reviewer_login
"""

AUTHOR_ACTIVITY_SQL = f"""
SELECT author_login, count(*) AS prs_opened, count(*) FILTER (WHERE merged_at IS NOT NULL) AS prs_merged,
       count(DISTINCT repo_full_name) AS repos,
       avg(cycle_time_hours) FILTER (WHERE merged_at IS NOT NULL) AS avg_cycle_hours
FROM ({CLEAN_PULL_REQUESTS_SQL}) GROUP BY author_login
"""

AUTHOR_REVIEWER_PAIRS_SQL = f"""
SELECT p.author_login, r.reviewer_login, count(*) AS reviews,
       count(DISTINCT (r.repo_full_name, r.pr_number)) AS prs
FROM ({CLEAN_REVIEWS_SQL}) r JOIN ({CLEAN_PULL_REQUESTS_SQL}) p
  ON p.repo_full_name = r.repo_full_name AND p.pr_number = r.pr_number
WHERE p.author_login IS NOT NULL AND r.reviewer_login IS NOT NULL
GROUP BY 1, 2
"""

TIME_TO_FIRST_REVIEW_SQL = f"""
SELECT p.repo_full_name, p.pr_number, p.pr_id, min(r.response_time_hours) AS first_review_hours,
       count(r.review_id) AS review_count
FROM ({CLEAN_PULL_REQUESTS_SQL}) p LEFT JOIN ({CLEAN_REVIEWS_SQL}) r
  ON p.repo_full_name = r.repo_full_name AND p.pr_number = r.pr_number
GROUP BY 1, 2, 3
"""

MERGED_REVIEW_COVERAGE_SQL = f"""
WITH first AS (
    SELECT repo_full_name, pr_number, min(submitted_at) AS first_at FROM ({CLEAN_REVIEWS_SQL}) GROUP BY 1, 2
)
SELECT p.repo_full_name, count(*) AS merged_prs, count(*) FILTER (WHERE p.is_reviewed) AS reviewed_merged_prs,
       count(*) FILTER (WHERE f.first_at <= p.merged_at) AS reviewed_before_merge,
       count(*) FILTER (WHERE p.is_reviewed) / count(*) AS coverage_share
FROM ({CLEAN_PULL_REQUESTS_SQL}) p LEFT JOIN first f
  ON f.repo_full_name = p.repo_full_name AND f.pr_number = p.pr_number
WHERE p.merged_at IS NOT NULL GROUP BY 1
"""

WEEKLY_REVIEW_COVERAGE_SQL = f"""
SELECT repo_full_name, date_trunc('week', created_at)::DATE AS week_start, count(*) AS prs_created,
       count(*) FILTER (WHERE is_reviewed) AS prs_reviewed,
       count(*) FILTER (WHERE is_reviewed) / count(*) AS coverage_share
FROM ({CLEAN_PULL_REQUESTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

TOP_REVIEWERS_PER_REPO_SQL = f"""
SELECT repo_full_name, rank::INT AS rank, reviewer_login, review_count FROM (
    SELECT repo_full_name, reviewer_login, count(*) AS review_count,
           row_number() OVER (PARTITION BY repo_full_name ORDER BY count(*) DESC, reviewer_login) AS rank
    FROM ({CLEAN_REVIEWS_SQL}) WHERE reviewer_login IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5
"""

FIRST_REVIEW_DEDUP_FIRST_SQL = f"""
SELECT repo_full_name, pr_number, review_id, reviewer_login, submitted_at, response_time_hours FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY submitted_at, _seq) AS rn
    FROM ({CLEAN_REVIEWS_SQL}) WHERE submitted_at IS NOT NULL
) WHERE rn = 1
"""

DAILY_REPO_METRICS_CURRENT_SQL = f"""
WITH latest AS (
    SELECT repo_full_name, strftime({strict('created_at')}, '%Y%m%d')::INT AS date_key,
           {strict('merged_at')} AS merged_at, {strict('closed_at')} AS closed_at, commits, author_login
    FROM (SELECT *, row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY _seq DESC) AS rn
          FROM ({RAW_PR_FEED_SQL})) WHERE rn = 1
)
SELECT repo_full_name, date_key,
       count(*) FILTER (WHERE merged_at IS NULL AND closed_at IS NULL) AS open_prs,
       count(*) FILTER (WHERE merged_at IS NOT NULL) AS merged_prs,
       coalesce(sum(commits), 0)::BIGINT AS total_commits,
       count(DISTINCT author_login) + max(CASE WHEN author_login IS NULL THEN 1 ELSE 0 END) AS active_contributors
FROM latest WHERE date_key BETWEEN 20200101 AND 20301231 GROUP BY 1, 2
"""

STALE_OPEN_PRS_SQL = f"""
SELECT pr_id, repo_full_name, pr_number, author_login, created AS created_at,
       floor(date_diff('second', created, TIMESTAMP '2026-01-01 00:00:00') / 86400)::INT AS age_days
FROM (SELECT *, {strict('created_at')} AS created,
             row_number() OVER (PARTITION BY pr_id ORDER BY _seq DESC) AS rn FROM ({RAW_PR_FEED_SQL}))
WHERE rn = 1 AND merged_at IS NULL AND closed_at IS NULL AND created IS NOT NULL
  AND floor(date_diff('second', created, TIMESTAMP '2026-01-01 00:00:00') / 86400) >= 30
"""

FILTER_STATE_SQL = f"""
SELECT _seq, pr_id, repo_full_name, pr_number, state, merged_at, closed_at
FROM ({RAW_PR_FEED_SQL}) WHERE state = 'closed'
"""

FILTER_TRACKED_SQL = f"""
SELECT _seq, pr_id, repo_full_name, pr_number, created_at FROM ({RAW_PR_FEED_SQL})
WHERE repo_full_name IN (SELECT full_name FROM repo_metadata)
  AND {strict('created_at')} >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY
"""

NEWEST_FIRST_SQL = f"""
SELECT repo_full_name,
       row_number() OVER (PARTITION BY repo_full_name ORDER BY created_ts DESC NULLS LAST, _seq) AS position,
       _seq, pr_id, pr_number, created_ts
FROM (SELECT *, {strict('created_at')} AS created_ts FROM ({RAW_PR_FEED_SQL}))
"""

REVIEWS_FOR_PRS_SQL = f"""
SELECT _seq, review_id, repo_full_name, pr_number, state, submitted_at FROM ({RAW_REVIEW_FEED_SQL}) r
WHERE EXISTS (SELECT 1 FROM ({RAW_PR_FEED_SQL}) p
              WHERE p.repo_full_name = r.repo_full_name AND p.pr_number = r.pr_number)
"""

PREVIEW_RECORDS_SQL = """
SELECT seq, run_id, owner, repo, id, number, state FROM pr_records ORDER BY seq LIMIT 3
"""

HUMAN_REVIEW_COVERAGE_SQL = f"""
WITH r AS (
    SELECT c.repo_full_name, c.pr_number,
           count(*) FILTER (WHERE a.login IS NULL) AS human, count(*) FILTER (WHERE a.login IS NOT NULL) AS bot
    FROM ({CLEAN_REVIEWS_SQL}) c LEFT JOIN accounts a ON a.login = c.reviewer_login AND a.type = 'Bot'
    GROUP BY 1, 2
)
SELECT p.repo_full_name, count(*) AS total_prs, count(*) FILTER (WHERE p.is_reviewed) AS reviewed_prs,
       count(*) FILTER (WHERE r.human > 0) AS human_reviewed_prs,
       count(*) FILTER (WHERE r.bot > 0 AND r.human = 0) AS bot_only_prs,
       count(*) FILTER (WHERE r.human > 0) / count(*) AS human_coverage_share
FROM ({CLEAN_PULL_REQUESTS_SQL}) p LEFT JOIN r ON r.repo_full_name = p.repo_full_name AND r.pr_number = p.pr_number
GROUP BY 1
"""

VALIDATE_RAW_PRS_SQL = f"""
SELECT _seq, rule, pr_id, repo_full_name, pr_number FROM (
    SELECT _seq, pr_id, repo_full_name, pr_number, 'pr_number_null' AS rule FROM ({RAW_PR_FEED_SQL}) WHERE pr_number IS NULL
    UNION ALL
    SELECT _seq, pr_id, repo_full_name, pr_number, 'pr_number_not_positive' FROM ({RAW_PR_FEED_SQL}) WHERE pr_number <= 0
    UNION ALL
    SELECT _seq, pr_id, repo_full_name, pr_number, 'created_at_unreadable' FROM ({RAW_PR_FEED_SQL})
    WHERE {strict('created_at')} IS NULL
)
"""

VALIDATE_RAW_REVIEWS_SQL = f"""
SELECT _seq, rule, review_id, repo_full_name, pr_number FROM (
    SELECT *, 'review_id_null' AS rule FROM ({RAW_REVIEW_FEED_SQL}) WHERE review_id IS NULL
    UNION ALL
    SELECT *, 'pr_number_not_positive' FROM ({RAW_REVIEW_FEED_SQL}) WHERE pr_number IS NULL OR pr_number <= 0
    UNION ALL
    SELECT *, 'submitted_at_unreadable' FROM ({RAW_REVIEW_FEED_SQL}) WHERE {strict('submitted_at')} IS NULL
)
"""

REVIEWER_WEEKLY_LOAD_SQL = f"""
SELECT reviewer_login, date_trunc('week', submitted_at)::DATE AS week_start, count(*) AS reviews,
       count(DISTINCT (repo_full_name, pr_number)) AS prs_reviewed,
       count(*) FILTER (WHERE is_first_review) AS first_reviews,
       count(*) FILTER (WHERE is_first_review) / count(*) AS first_review_share
FROM ({CLEAN_REVIEWS_SQL}) WHERE reviewer_login IS NOT NULL AND submitted_at IS NOT NULL GROUP BY 1, 2
"""

# PR fact rows by natural key: clean PRs that pass the fact's rules, one row
# per PR id with the last landing's values (seconds kept whole).
_PR_FACT_LAST = f"""
WITH s AS (
    SELECT *, CASE WHEN merged_at IS NOT NULL THEN 'merged' ELSE state END AS fact_state,
           date_diff('second', created_at, merged_at) AS secs
    FROM ({CLEAN_PULL_REQUESTS_SQL})
), valid AS (
    SELECT * FROM s
    WHERE created_at IS NOT NULL AND date_key BETWEEN 20200101 AND 20301231
      AND pr_number IS NOT NULL AND pr_number BETWEEN -2147483648 AND 2147483647
      AND coalesce(fact_state IN ('open', 'closed', 'merged'), false)
      AND comments_count IS NOT NULL AND review_comments_count IS NOT NULL
      AND coalesce(secs >= 0, true) AND coalesce(length(title) <= 1024, true)
)
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY _seq DESC) AS last_rank,
           first_value(pr_number) OVER (PARTITION BY pr_id ORDER BY _seq) AS first_number
    FROM valid
) WHERE last_rank = 1
"""

# Stored hours in hundredths, (s + 18) // 36, and means of them rounded half
# up with integer arithmetic only.
WEEKLY_CYCLE_TIME_SQL = f"""
WITH merged AS (
    SELECT repo_full_name, date_trunc('week', merged_at)::DATE AS week_start, (secs + 18) // 36 AS h
    FROM ({_PR_FACT_LAST}) WHERE merged_at IS NOT NULL AND fact_state = 'merged'
)
SELECT repo_full_name, week_start,
       year(week_start)::VARCHAR || '-W' || lpad(weekofyear(week_start)::VARCHAR, 2, '0') AS week,
       count(*) AS pr_count,
       ((2 * sum(h) + count(h)) // nullif(2 * count(h), 0)) / 100.0 AS avg_cycle_hours,
       ((2 * sum(h) + 24 * count(h)) // nullif(48 * count(h), 0)) / 100.0 AS avg_cycle_days
FROM merged GROUP BY 1, 2
"""

# Reviews count toward a loaded PR of equal repository and number when they
# pass the review fact's rules; each PR weighs max(1, its reviews).
_REPO_SUMMARY = f"""
WITH prs AS (
    SELECT repo_full_name, first_number AS pr_number, (secs + 18) // 36 AS h, is_reviewed
    FROM ({_PR_FACT_LAST})
), rv AS (
    SELECT repo_full_name, pr_number, count(*) AS n FROM ({CLEAN_REVIEWS_SQL})
    WHERE submitted_at IS NOT NULL AND date_key BETWEEN 20200101 AND 20301231
      AND coalesce(review_state IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED', 'PENDING'), false)
      AND coalesce(response_time_hours >= 0, true)
    GROUP BY 1, 2
), j AS (
    SELECT p.*, coalesce(r.n, 0) AS n, {{weight}} AS w
    FROM prs p LEFT JOIN rv r ON r.repo_full_name = p.repo_full_name AND r.pr_number = p.pr_number
), per AS (
    SELECT repo_full_name, count(*) AS pr_count, sum(n) AS review_count, sum(h * w) AS hs,
           sum(CASE WHEN h IS NOT NULL THEN w END) AS hn, count(*) FILTER (WHERE is_reviewed) AS reviewed
    FROM j GROUP BY 1
), repos AS (
    SELECT DISTINCT owner || '/' || repo AS full_name FROM pr_records
)
SELECT repos.full_name AS repo, coalesce(pr_count, 0) AS pr_count, coalesce(review_count, 0) AS review_count,
       ((2 * hs + hn * 10) // nullif(2 * hn * 10, 0)) / 10.0 AS avg_cycle_hours,
       CASE WHEN pr_count > 0 THEN ((2000 * reviewed + pr_count) // (2 * pr_count)) / 10.0 END AS review_coverage_pct
FROM repos LEFT JOIN per ON per.repo_full_name = repos.full_name
"""
REPO_SUMMARY_SQL = _REPO_SUMMARY.replace("{weight}", "greatest(coalesce(r.n, 0), 1)")
REPO_SUMMARY_PR_WEIGHTED_SQL = _REPO_SUMMARY.replace("{weight}", "1")

REVIEW_RESPONSIVENESS_SQL = f"""
WITH prs AS (
    SELECT DISTINCT repo_full_name, first_number AS pr_number FROM ({_PR_FACT_LAST})
), fr AS (
    SELECT c.repo_full_name, (round(c.response_time_hours * 3600)::BIGINT + 18) // 36 AS h
    FROM ({CLEAN_REVIEWS_SQL}) c
    WHERE c.is_first_review AND c.submitted_at IS NOT NULL AND c.date_key BETWEEN 20200101 AND 20301231
      AND coalesce(c.review_state IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED', 'PENDING'), false)
      AND coalesce(c.response_time_hours >= 0, true)
      AND EXISTS (SELECT 1 FROM prs p WHERE p.repo_full_name = c.repo_full_name AND p.pr_number = c.pr_number)
), per AS (
    SELECT repo_full_name, sum(h) AS hs, count(h) AS hn, min(h) AS hmin, max(h) AS hmax, count(*) AS n
    FROM fr GROUP BY 1
), repos AS (
    SELECT DISTINCT owner || '/' || repo AS full_name FROM pr_records
)
SELECT repos.full_name AS repo_full_name, ((2 * hs + hn) // nullif(2 * hn, 0)) / 100.0 AS avg_response_hours,
       hmin / 100.0 AS min_response_hours, hmax / 100.0 AS max_response_hours,
       coalesce(n, 0) AS first_review_count
FROM repos LEFT JOIN per ON per.repo_full_name = repos.full_name
"""

ROLLING_CYCLE_TIME_SQL = f"""
WITH merged AS (
    SELECT repo_full_name, date_trunc('week', merged_at)::DATE AS week_start, (secs + 18) // 36 AS h
    FROM ({_PR_FACT_LAST}) WHERE merged_at IS NOT NULL AND fact_state = 'merged'
), weekly AS (
    SELECT repo_full_name, week_start, count(*) AS merged_prs, sum(h) AS hs, count(h) AS hn FROM merged GROUP BY 1, 2
), weeks AS (
    SELECT repo_full_name, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly GROUP BY 1
), filled AS (
    SELECT w.repo_full_name, w.week_start, coalesce(k.merged_prs, 0) AS merged_prs, k.hs, k.hn
    FROM weeks w LEFT JOIN weekly k ON k.repo_full_name = w.repo_full_name AND k.week_start = w.week_start
)
SELECT repo_full_name, week_start, merged_prs, ((2 * s + n) // nullif(2 * n, 0)) / 100.0 AS rolling_avg_hours
FROM (
    SELECT *, sum(hs) OVER w AS s, sum(hn) OVER w AS n FROM filled
    WINDOW w AS (PARTITION BY repo_full_name ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
"""

MONTHLY_REPO_METRICS_SQL = f"""
WITH daily AS (
    SELECT repo_full_name, date_key,
           count(*) FILTER (WHERE merged_at IS NULL AND closed_at IS NULL) AS open_prs,
           count(*) FILTER (WHERE merged_at IS NOT NULL) AS merged_prs,
           coalesce(sum(commits_count), 0) AS total_commits
    FROM ({CLEAN_PULL_REQUESTS_SQL}) GROUP BY 1, 2
)
SELECT repo_full_name, date_trunc('month', strptime(date_key::VARCHAR, '%Y%m%d'))::DATE AS month,
       sum(open_prs) AS open_prs, sum(merged_prs) AS merged_prs, sum(total_commits) AS total_commits,
       count(*) AS active_days
FROM daily WHERE date_key BETWEEN 20200101 AND 20301231 GROUP BY 1, 2
"""

# Globs become regexes: escape, then '**/' any folders, '*' within a name,
# '?' one character; a glob without '/' matches the base name.
TEST_FILE_SNAPSHOT_SQL = """
WITH rx AS (
    SELECT repo_full_name,
           CASE WHEN contains(pattern, '/') THEN '^' ELSE '(^|/)' END ||
           replace(replace(replace(replace(replace(replace(
               regexp_replace(pattern, '([.+^$|(){}\\[\\]\\\\])', '\\\\\\1', 'g'),
               '**/', chr(1)), '**', chr(2)), '*', '[^/]*'), '?', '[^/]'), chr(1), '(?:[^/]*/)*'), chr(2), '.*')
           || '$' AS r
    FROM test_globs
), names AS (
    SELECT DISTINCT owner || '/' || repo AS full_name FROM pr_records
), branches AS (
    SELECT n.full_name, coalesce(m.default_branch, 'main') AS default_branch
    FROM names n LEFT JOIN repo_metadata m ON m.full_name = n.full_name
), files AS (
    SELECT DISTINCT f.repo_full_name, f.snapshot_date, f.path
    FROM repo_files f LEFT JOIN branches b ON b.full_name = f.repo_full_name
    WHERE f.branch = coalesce(b.default_branch, 'main')
), own AS (
    SELECT DISTINCT repo_full_name FROM rx WHERE repo_full_name IS NOT NULL
), matched AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM rx WHERE regexp_matches(f.path, rx.r) AND (
            rx.repo_full_name = f.repo_full_name
            OR (rx.repo_full_name IS NULL AND f.repo_full_name NOT IN (SELECT repo_full_name FROM own)))
    ) AS is_test
    FROM files f
)
SELECT repo_full_name, snapshot_date, count(*) FILTER (WHERE is_test)::INT AS test_file_count,
       count(*) FILTER (WHERE NOT is_test)::INT AS production_file_count,
       ((20000 * count(*) FILTER (WHERE is_test) + count(*)) // (2 * count(*))) / 10000.0 AS test_coverage_ratio
FROM matched GROUP BY 1, 2
"""

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?'"

FILTER_SINCE_SQL = f"""
SELECT _seq, pr_id, repo_full_name, pr_number, state, created_at, merged_at, closed_at
FROM ({RAW_PR_FEED_SQL})
WHERE created_at IS NULL OR NOT regexp_full_match(created_at, {_ISO})
   OR try_cast(created_at AS TIMESTAMPTZ) IS NULL
   OR try_cast(created_at AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

REPLAY_RUNS_IN_ORDER_SQL = f"""
WITH f AS (
    SELECT *, {strict('created_at')} AS c, {strict('merged_at')} AS m, {strict('closed_at')} AS cl
    FROM ({RAW_PR_FEED_SQL})
), g AS (
    SELECT *, CASE WHEN m IS NOT NULL THEN 'merged' ELSE state END AS fs, date_diff('second', c, m) AS secs,
           strftime(c, '%Y%m%d')::INT AS dk
    FROM f
), v AS (
    SELECT * FROM g
    WHERE c IS NOT NULL AND dk BETWEEN 20200101 AND 20301231 AND pr_number IS NOT NULL
      AND pr_number BETWEEN -2147483648 AND 2147483647 AND coalesce(fs IN ('open', 'closed', 'merged'), false)
      AND comments IS NOT NULL AND review_comments IS NOT NULL AND coalesce(secs >= 0, true)
      AND coalesce(length(title) <= 1024, true)
), per_run AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pr_id, run_id ORDER BY _seq) AS k FROM v) WHERE k = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY run_id DESC) AS latest,
           row_number() OVER (PARTITION BY pr_id ORDER BY run_id) AS earliest
    FROM per_run
)
SELECT l.pr_id, l.repo_full_name, e.pr_number, e.title, e.c AS created_at, l.fs AS state, l.m AS merged_at,
       l.cl AS closed_at, ((l.secs + 18) // 36) / 100.0 AS cycle_time_hours
FROM ranked l JOIN ranked e ON e.pr_id = l.pr_id AND e.earliest = 1
WHERE l.latest = 1
"""

VW_DAILY_METRICS_SQL = f"""
WITH daily AS (
    SELECT repo_full_name, date_key,
           count(*) FILTER (WHERE merged_at IS NULL AND closed_at IS NULL)::INT AS open_prs,
           count(*) FILTER (WHERE merged_at IS NOT NULL)::INT AS merged_prs,
           coalesce(sum(commits_count), 0)::INT AS total_commits,
           (count(DISTINCT author_login) + max(CASE WHEN author_login IS NULL THEN 1 ELSE 0 END))::INT
               AS active_contributors
    FROM ({CLEAN_PULL_REQUESTS_SQL}) GROUP BY 1, 2
), d AS (
    SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date FROM daily
    WHERE date_key BETWEEN 20200101 AND 20301231
)
SELECT repo_full_name, date_key, open_prs, merged_prs, total_commits, active_contributors,
       0 AS test_file_count, 0 AS production_file_count, NULL AS test_coverage_ratio,
       split_part(repo_full_name, '/', 2) AS repo_name, split_part(repo_full_name, '/', 1) AS org_name,
       full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name, weekofyear(full_date) AS week_of_year,
       rpad(dayname(full_date), 9, ' ') AS day_name, isodow(full_date) IN (6, 7) AS is_weekend
FROM d
"""

# The user dimension: authors before reviewers, first record per login,
# logins without an id dropped, the later login kept per id.
_DIM_USERS = """
WITH cand AS (
    SELECT "user".login AS login, "user".id AS user_id, 0 AS src, seq FROM pr_records
    UNION ALL
    SELECT "user".login, "user".id, 1, seq FROM review_records
), first_per_login AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login ORDER BY src, seq) AS k FROM cand
                   WHERE login IS NOT NULL) WHERE k = 1 AND user_id IS NOT NULL
), kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src DESC, seq DESC) AS k2
                   FROM first_per_login) WHERE k2 = 1
)
SELECT kept.login, a.name AS display_name FROM kept LEFT JOIN accounts a ON a.login = kept.login
"""

VW_PULL_REQUESTS_SQL = f"""
WITH fact AS (
    SELECT l.pr_id, l.first_number AS pr_number, l.fact_state AS state, l.is_reviewed, l.repo_full_name,
           ((l.secs + 18) // 36) / 100.0 AS cycle_time_hours,
           first_value(v.created_at) OVER w AS created_at, first_value(v.author_login) OVER w AS author_login,
           first_value(v.date_key) OVER w AS date_key,
           row_number() OVER w AS k
    FROM ({_PR_FACT_LAST}) l JOIN (
        SELECT * FROM ({CLEAN_PULL_REQUESTS_SQL})
        WHERE created_at IS NOT NULL AND date_key BETWEEN 20200101 AND 20301231 AND pr_number IS NOT NULL
          AND pr_number BETWEEN -2147483648 AND 2147483647
          AND coalesce((CASE WHEN merged_at IS NOT NULL THEN 'merged' ELSE state END) IN ('open', 'closed', 'merged'), false)
          AND comments_count IS NOT NULL AND review_comments_count IS NOT NULL
          AND coalesce(date_diff('second', created_at, merged_at) >= 0, true) AND coalesce(length(title) <= 1024, true)
    ) v ON v.pr_id = l.pr_id
    WINDOW w AS (PARTITION BY l.pr_id ORDER BY v._seq)
), d AS (
    SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date FROM fact WHERE k = 1
)
SELECT d.pr_id, d.pr_number, d.state, d.created_at, d.cycle_time_hours, d.is_reviewed,
       split_part(d.repo_full_name, '/', 2) AS repo_name, split_part(d.repo_full_name, '/', 1) AS org_name,
       d.repo_full_name, u.login AS author_login, u.display_name AS author_name,
       full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name, weekofyear(full_date) AS week_of_year,
       rpad(dayname(full_date), 9, ' ') AS day_name, isodow(full_date) IN (6, 7) AS is_weekend
FROM d LEFT JOIN ({_DIM_USERS}) u ON u.login = d.author_login
"""

VW_REVIEWS_SQL = f"""
WITH prs AS (
    SELECT pr_id, repo_full_name, first_number AS pr_number FROM ({_PR_FACT_LAST})
), r AS (
    SELECT c.review_id, p.pr_id, c.review_state, c.submitted_at,
           ((round(c.response_time_hours * 3600)::BIGINT + 18) // 36) / 100.0 AS response_time_hours,
           c.is_first_review, p.repo_full_name, c.reviewer_login, c.date_key
    FROM ({CLEAN_REVIEWS_SQL}) c JOIN prs p ON p.repo_full_name = c.repo_full_name AND p.pr_number = c.pr_number
    WHERE c.submitted_at IS NOT NULL AND c.date_key BETWEEN 20200101 AND 20301231
      AND coalesce(c.review_state IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED', 'PENDING'), false)
      AND coalesce(c.response_time_hours >= 0, true)
), d AS (
    SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date FROM r
)
SELECT d.review_id, d.pr_id, d.review_state, d.submitted_at, d.response_time_hours, d.is_first_review,
       split_part(d.repo_full_name, '/', 2) AS repo_name, split_part(d.repo_full_name, '/', 1) AS org_name,
       d.repo_full_name, u.login AS reviewer_login, u.display_name AS reviewer_name,
       full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name, weekofyear(full_date) AS week_of_year,
       rpad(dayname(full_date), 9, ' ') AS day_name
FROM d LEFT JOIN ({_DIM_USERS}) u ON u.login = d.reviewer_login
"""

UNRESOLVED_ROWS_SQL = f"""
WITH prs AS (SELECT repo_full_name, first_number AS pr_number FROM ({_PR_FACT_LAST}))
SELECT 'reviews' AS source, c._seq, c.review_id AS record_id, c.repo_full_name, c.pr_number,
       'pr_not_found' AS reason
FROM ({CLEAN_REVIEWS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM prs p WHERE p.repo_full_name = c.repo_full_name AND p.pr_number = c.pr_number)
UNION ALL
SELECT 'pull_requests', _seq, pr_id, repo_full_name, pr_number, 'repo_not_found'
FROM ({CLEAN_PULL_REQUESTS_SQL})
WHERE repo_full_name NOT IN (SELECT DISTINCT owner || '/' || repo FROM pr_records)
"""

VALIDATE_CLEAN_PRS_SQL = f"""
WITH c AS ({CLEAN_PULL_REQUESTS_SQL})
SELECT _seq, rule, pr_id, repo_full_name, pr_number FROM (
    SELECT *, 'pr_number_null' AS rule FROM c WHERE pr_number IS NULL
    UNION ALL SELECT *, 'pr_number_not_positive' FROM c WHERE pr_number <= 0
    UNION ALL SELECT *, 'created_at_null' FROM c WHERE created_at IS NULL
    UNION ALL SELECT *, 'merged_before_created' FROM c WHERE merged_at < created_at
    UNION ALL SELECT *, 'negative_cycle_time' FROM c WHERE cycle_time_hours < 0
    UNION ALL SELECT *, 'invalid_state' FROM c WHERE state IS NULL OR state NOT IN ('open', 'closed', 'merged')
)
"""

VALIDATE_CLEAN_REVIEWS_SQL = f"""
WITH c AS ({CLEAN_REVIEWS_SQL})
SELECT review_id, rule, repo_full_name, pr_number FROM (
    SELECT *, 'pr_number_not_positive' AS rule FROM c WHERE pr_number IS NULL OR pr_number <= 0
    UNION ALL SELECT *, 'submitted_at_null' FROM c WHERE submitted_at IS NULL
    UNION ALL SELECT *, 'invalid_state' FROM c
        WHERE review_state IS NULL OR review_state NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED')
    UNION ALL SELECT *, 'reviewer_login_null' FROM c WHERE reviewer_login IS NULL
)
"""

TEST_FILE_TREND_SQL = f"""
SELECT repo_full_name, snapshot_date, test_file_count,
       lag(test_file_count) OVER w AS previous_count,
       test_file_count - lag(test_file_count) OVER w AS change
FROM ({TEST_FILE_SNAPSHOT_SQL})
WINDOW w AS (PARTITION BY repo_full_name ORDER BY snapshot_date)
"""

_JUDGED_PRS = f"""
SELECT id AS pr_id, owner || '/' || repo AS repo_full_name, number AS pr_number, "user".login AS author_login,
       {strict('created_at')} AS created_at, {strict('merged_at')} AS merged_at, {strict('closed_at')} AS closed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM pr_records) WHERE rn = 1
"""

CYCLE_TIME_PHASES_SQL = f"""
SELECT pr_id, repo_full_name, pr_number, epoch(merged_at - created_at) / 3600 AS cycle_hours,
       epoch(first_review - created_at) / 3600 AS pickup_hours,
       epoch(last_approval - first_review) / 3600 AS review_hours,
       epoch(merged_at - last_approval) / 3600 AS merge_hours
FROM (
    SELECT p.pr_id, p.repo_full_name, p.pr_number, p.created_at, p.merged_at, min(r.submitted_at) AS first_review,
           max(r.submitted_at) FILTER (WHERE r.review_state = 'APPROVED') AS last_approval
    FROM ({_JUDGED_PRS}) p
    LEFT JOIN ({CLEAN_REVIEWS_SQL}) r ON r.repo_full_name = p.repo_full_name AND r.pr_number = p.pr_number
         AND r.submitted_at BETWEEN p.created_at AND p.merged_at
    WHERE p.merged_at >= p.created_at GROUP BY ALL
)
"""

UNAPPROVED_MERGES_SQL = f"""
WITH prs AS ({_JUDGED_PRS}), verdicts AS (
    SELECT p.pr_id, r.review_state, row_number() OVER (
        PARTITION BY p.pr_id, r.reviewer_login ORDER BY r.submitted_at DESC, r._seq DESC) AS rn
    FROM prs p JOIN ({CLEAN_REVIEWS_SQL}) r USING (repo_full_name, pr_number)
    WHERE r.submitted_at <= p.merged_at AND r.reviewer_login IS NOT NULL
      AND r.reviewer_login IS DISTINCT FROM p.author_login
      AND r.review_state IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED')
)
SELECT p.pr_id, p.repo_full_name, p.pr_number, p.author_login, p.merged_at,
       count(*) FILTER (WHERE v.review_state = 'APPROVED') AS approvals,
       count(*) FILTER (WHERE v.review_state = 'CHANGES_REQUESTED') AS change_requests
FROM prs p LEFT JOIN verdicts v ON v.pr_id = p.pr_id AND v.rn = 1
WHERE p.merged_at IS NOT NULL GROUP BY ALL
HAVING approvals = 0 OR change_requests > 0
"""

# Open PRs are counted day by day from the PRs' own spans, not as a running total.
OPEN_PR_BACKLOG_SQL = f"""
WITH prs AS (
    SELECT repo_full_name, created_at::DATE AS opened_on, merged_at IS NOT NULL AS is_merged,
           greatest(coalesce(merged_at, closed_at)::DATE, CASE WHEN coalesce(merged_at, closed_at) IS NOT NULL
                    THEN created_at::DATE END) AS ended_on
    FROM ({_JUDGED_PRS}) WHERE created_at IS NOT NULL
), days AS (
    SELECT repo_full_name, unnest(generate_series(greatest(min(opened_on), DATE '2020-01-01'),
                                                  DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM prs GROUP BY repo_full_name
)
SELECT d.repo_full_name, d.day,
       count(*) FILTER (WHERE ended_on IS NULL OR ended_on > d.day) AS open_prs,
       count(*) FILTER (WHERE opened_on = d.day) AS opened,
       count(*) FILTER (WHERE ended_on = d.day AND is_merged) AS merged,
       count(*) FILTER (WHERE ended_on = d.day AND NOT is_merged) AS closed_unmerged
FROM days d JOIN prs p ON p.repo_full_name = d.repo_full_name AND p.opened_on <= d.day
GROUP BY ALL
"""

# PRs at risk are counted age by age from the PRs themselves, not as a running total.
MERGE_ODDS_BY_AGE_SQL = f"""
WITH prs AS (
    SELECT *, coalesce(merged_at, closed_at) AS ended, TIMESTAMP '2026-01-01' AS now
    FROM ({_JUDGED_PRS}) WHERE created_at <= TIMESTAMP '2026-01-01'
), aged AS (
    SELECT repo_full_name, merged_at IS NOT NULL AS is_merged, coalesce(ended <= now, false) AS has_ended,
           epoch(CASE WHEN ended <= now THEN greatest(ended, created_at) ELSE now END - created_at)::BIGINT // 86400 AS age_days
    FROM prs
), ends AS (
    SELECT repo_full_name, age_days, count(*) FILTER (WHERE is_merged) AS merged, count(*) FILTER (WHERE NOT is_merged) AS closed
    FROM aged WHERE has_ended GROUP BY ALL
), risks AS (
    SELECT e.*, (SELECT count(*) FROM aged a WHERE a.repo_full_name IS NOT DISTINCT FROM e.repo_full_name AND a.age_days >= e.age_days) AS at_risk
    FROM ends e
), open_ AS (
    SELECT *, product(1 - (merged + closed) / at_risk) OVER w AS open_share FROM risks WINDOW w AS (PARTITION BY repo_full_name ORDER BY age_days)
), steps AS (
    SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY repo_full_name ORDER BY age_days) AS before FROM open_
)
SELECT repo_full_name, age_days, at_risk, merged, closed, open_share,
       sum(before * merged / at_risk) OVER w AS merged_share, sum(before * closed / at_risk) OVER w AS closed_share
FROM steps WINDOW w AS (PARTITION BY repo_full_name ORDER BY age_days)
"""

# Every PR is spread over its twelve groups, which are then summed up as they are.
KPI_ROLLUP_SQL = f"""
WITH prs AS (
    SELECT v.*, l.merged_at FROM ({VW_PULL_REQUESTS_SQL}) v JOIN ({_PR_FACT_LAST}) l USING (pr_id) WHERE l.merged_at IS NOT NULL
), groups AS (
    SELECT *, unnest(['all', strftime(merged_at, '%Y'), strftime(merged_at, '%Y') || '-Q' || quarter(merged_at), strftime(merged_at, '%Y-%m')]) AS period
    FROM (
        SELECT 'all' AS scope_level, 'all' AS scope, * FROM prs
        UNION ALL SELECT 'organization', org_name, * FROM prs
        UNION ALL SELECT 'repository', repo_full_name, * FROM prs
    )
), responses AS (
    SELECT scope_level, scope, period, sum(response_time_hours::DECIMAL(18, 2)) AS hours, count(response_time_hours) AS n
    FROM groups JOIN ({VW_REVIEWS_SQL}) r USING (pr_id) WHERE r.is_first_review GROUP BY ALL
), measures AS (
    SELECT scope_level, scope, period, count(*) AS merged_prs, count(DISTINCT author_login) AS authors,
           sum(cycle_time_hours::DECIMAL(18, 2)) AS hours, count(cycle_time_hours) AS n,
           quantile_disc(cycle_time_hours, 0.5) AS median_cycle_hours, count(*) FILTER (WHERE is_reviewed) / count(*) AS reviewed_share
    FROM groups GROUP BY ALL
)
SELECT m.scope_level, m.scope, m.period, merged_prs, authors,
       ((m.hours * 100)::HUGEINT * 2 + m.n) // (2 * m.n) / 100 AS avg_cycle_hours, median_cycle_hours, reviewed_share,
       ((r.hours * 100)::HUGEINT * 2 + r.n) // (2 * r.n) / 100 AS avg_first_response_hours
FROM measures m LEFT JOIN responses r ON r.scope_level = m.scope_level AND r.scope = m.scope AND r.period = m.period
"""

# Job name -> reference statement.
REPORT_SQL = {
    "raw_pr_feed": RAW_PR_FEED_SQL,
    "raw_review_feed": RAW_REVIEW_FEED_SQL,
    "clean_pull_requests": CLEAN_PULL_REQUESTS_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "weekly_merge_counts": WEEKLY_MERGE_COUNTS_SQL,
    "weekly_merge_counts_iso": WEEKLY_MERGE_COUNTS_ISO_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "reviewer_activity": REVIEWER_ACTIVITY_SQL,
    "author_activity": AUTHOR_ACTIVITY_SQL,
    "author_reviewer_pairs": AUTHOR_REVIEWER_PAIRS_SQL,
    "time_to_first_review": TIME_TO_FIRST_REVIEW_SQL,
    "merged_review_coverage": MERGED_REVIEW_COVERAGE_SQL,
    "weekly_review_coverage": WEEKLY_REVIEW_COVERAGE_SQL,
    "top_reviewers_per_repo": TOP_REVIEWERS_PER_REPO_SQL,
    "first_review_dedup_first": FIRST_REVIEW_DEDUP_FIRST_SQL,
    "daily_repo_metrics_current": DAILY_REPO_METRICS_CURRENT_SQL,
    "stale_open_prs": STALE_OPEN_PRS_SQL,
    "filter_state": FILTER_STATE_SQL,
    "filter_tracked": FILTER_TRACKED_SQL,
    "newest_first": NEWEST_FIRST_SQL,
    "reviews_for_prs": REVIEWS_FOR_PRS_SQL,
    "preview_records": PREVIEW_RECORDS_SQL,
    "human_review_coverage": HUMAN_REVIEW_COVERAGE_SQL,
    "validate_raw_prs": VALIDATE_RAW_PRS_SQL,
    "validate_raw_reviews": VALIDATE_RAW_REVIEWS_SQL,
    "reviewer_weekly_load": REVIEWER_WEEKLY_LOAD_SQL,
    "weekly_cycle_time": WEEKLY_CYCLE_TIME_SQL,
    "repo_summary": REPO_SUMMARY_SQL,
    "repo_summary_pr_weighted": REPO_SUMMARY_PR_WEIGHTED_SQL,
    "review_responsiveness": REVIEW_RESPONSIVENESS_SQL,
    "rolling_cycle_time": ROLLING_CYCLE_TIME_SQL,
    "monthly_repo_metrics": MONTHLY_REPO_METRICS_SQL,
    "filter_since": FILTER_SINCE_SQL,
    "vw_daily_metrics": VW_DAILY_METRICS_SQL,
    "vw_pull_requests": VW_PULL_REQUESTS_SQL,
    "vw_reviews": VW_REVIEWS_SQL,
    "unresolved_rows": UNRESOLVED_ROWS_SQL,
    "validate_clean_prs": VALIDATE_CLEAN_PRS_SQL,
    "validate_clean_reviews": VALIDATE_CLEAN_REVIEWS_SQL,
    "cycle_time_phases": CYCLE_TIME_PHASES_SQL,
    "unapproved_merges": UNAPPROVED_MERGES_SQL,
    "open_pr_backlog": OPEN_PR_BACKLOG_SQL,
    "merge_odds_by_age": MERGE_ODDS_BY_AGE_SQL,
    "kpi_rollup": KPI_ROLLUP_SQL,
}
