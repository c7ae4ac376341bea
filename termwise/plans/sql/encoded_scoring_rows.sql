SELECT row_id AS registration_id, admission_id, student_id,
       admit_method_code, subject_group_code, major_code, priority_area_code, faculty_code
FROM ${encoded_sets}
WHERE set_type = 'TEST'
