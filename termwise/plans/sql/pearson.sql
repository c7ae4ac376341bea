-- An aggregate: the correlation of the columns "x" and "y", null if either is constant.
CASE
    WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
        AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y)
END
