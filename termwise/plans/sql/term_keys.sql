WITH words AS (
    SELECT record_id, term, regexp_extract_all(term, '[^[:space:]]+') AS word
    FROM academic_records
),
parts AS (
    SELECT record_id, term,
           replace(word[1], 'HK', '') AS number_text,
           split_part(word[2], '-', 1) AS year_text,
           regexp_full_match(number_text, '[0-9]{1,9}')
               AND regexp_full_match(year_text, '[0-9]{1,9}') AS is_standard
    FROM words
)
SELECT record_id, term,
       ${term_order} AS term_order,
       if(is_standard, try_cast(year_text AS INTEGER), 0) AS term_year,
       if(is_standard, try_cast(number_text AS INTEGER), 0) AS term_no,
       if(term_year = 0, NULL, format('HK{} {}-{}', term_no, term_year, term_year + 1))
           AS term_label
FROM parts
