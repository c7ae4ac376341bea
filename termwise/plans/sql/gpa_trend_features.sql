SELECT record_id, admission_id, student_id, term_order, gpa_trend_slope, gpa_volatility
FROM ${feature_table}
