WITH panel AS ${encoded_sets}
SELECT *
    EXCLUDE (term, gpa, cpa, admit_year, admit_method, subject_group, major, priority_area, faculty)
    REPLACE (if(set_type = 'TEST', NULL, completed) AS completed)
FROM ${panel_features}
