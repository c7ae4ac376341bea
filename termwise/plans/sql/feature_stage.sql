WITH panel AS (
    SELECT *, entry_score - cutoff_score AS admission_gap FROM ${cleaned_stage}
)
SELECT * FROM ${panel_features}
