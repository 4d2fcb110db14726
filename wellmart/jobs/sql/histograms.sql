-- Fifty bins for each column_name in the relation `measured`, which the using statement supplies.
WITH ranges AS (
    SELECT column_name, if(min(v) = max(v), 0.5, 0)::DOUBLE AS margin,
           min(v) - margin AS a, max(v) + margin AS b
    FROM measured GROUP BY column_name
), bins AS (
    SELECT column_name, bin::INT AS bin, a + bin * ((b - a) / 50) AS lo,
           if(bin = 49, b, a + (bin + 1) * ((b - a) / 50)) AS hi
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranges)
)
SELECT column_name, bin, lo, hi, count(*) FILTER (lo <= v AND (v < hi OR bin = 49)) AS n
FROM bins JOIN measured USING (column_name) GROUP BY ALL
