-- An expression: the sort key of the column "term".
CASE
    WHEN regexp_full_match(term, '[[:space:]]*[0-9]+[[:space:]]*')
        THEN coalesce(try_cast(regexp_extract(term, '[0-9]+') AS INTEGER), 0)
    ELSE coalesce(
        [run FOR run IN regexp_extract_all(term, '[0-9]+') IF length(run) = 4][1]::INTEGER * 10
        + [run FOR run IN regexp_extract_all(term, '[0-9]+') IF length(run) = 1][1]::INTEGER,
        0
    )
END
