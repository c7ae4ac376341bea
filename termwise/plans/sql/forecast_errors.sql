SELECT record_id, admission_id, forecast_id, student_id, term_order, registered, completed,
       pred_completed, error, abs_error
FROM ${matched_forecasts}
