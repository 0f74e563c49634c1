-- uses: _web_base
, seen AS (SELECT DISTINCT attributed_user_id AS visitor, CAST(date_trunc('week', session_start) AS DATE) AS week
  FROM channel_sessions WHERE domain_userid IS NOT NULL),
cohorts AS (SELECT visitor, min(week) AS cohort_week FROM seen GROUP BY visitor),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS visitors, cohort_size,
  count(*) / cohort_size AS retention
FROM seen JOIN cohorts USING (visitor) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
