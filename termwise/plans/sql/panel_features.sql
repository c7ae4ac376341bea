-- The table "panel", keyed by set_type, row_id and admission_id, with its features.
WITH past AS (
    SELECT *,
           row_number() OVER history AS term_number,
           coalesce(lag(gpa) OVER history, -1) AS prev_gpa,
           coalesce(lag(cpa) OVER history, -1) AS prev_cpa,
           coalesce(lag(completed) OVER history, 0) AS prev_completed,
           coalesce(lag(registered) OVER history, 0) AS prev_registered,
           sum(registered) OVER (history ROWS UNBOUNDED PRECEDING) - registered AS attempted,
           sum(completed) OVER (history ROWS UNBOUNDED PRECEDING) - completed AS earned,
           sum(completed) OVER (history ROWS 5 PRECEDING) - completed AS earned_lately,
           list(gpa) FILTER (gpa IS NOT NULL)
               OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS grades,
           stddev_samp(gpa) OVER (history ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS spread
    FROM panel
    WINDOW history AS (
        PARTITION BY student_id ORDER BY term_order, set_type = 'TEST', row_id, admission_id
    )
)
SELECT * EXCLUDE (attempted, earned, earned_lately, grades, spread) REPLACE (
           coalesce(admit_method, 'nan') AS admit_method,
           coalesce(subject_group, 'nan') AS subject_group,
           coalesce(major, 'nan') AS major,
           coalesce(priority_area, 'nan') AS priority_area,
           coalesce(faculty, 'nan') AS faculty
       ),
       2026 - admit_year AS years_since_admission,
       prev_gpa - prev_cpa AS grade_momentum,
       prev_completed / (prev_registered + 1e-9) AS prev_completion_rate,
       (prev_registered = 0)::INTEGER AS first_term_flag,
       (prev_completed < prev_registered)::INTEGER AS failed_last_term,
       (failed_last_term = 1 AND registered > prev_registered)::INTEGER AS aggressive_recovery,
       CASE len(grades)
           WHEN 3 THEN (grades[3] - grades[1]) / (2 + 1e-6)
           WHEN 2 THEN (grades[2] - grades[1]) / 2 / (0.5 + 1e-6)
           ELSE 0
       END AS gpa_trend_slope,
       coalesce(spread, 0) AS gpa_volatility,
       (attempted - earned)::BIGINT AS total_credits_failed,
       total_credits_failed / (attempted + 1e-9) AS accumulated_fail_ratio,
       earned / term_number AS credit_velocity,
       registered * (1 - accumulated_fail_ratio) AS expected_credits,
       registered / (earned_lately / least(term_number, 5) + 1e-9) AS load_factor
FROM past
