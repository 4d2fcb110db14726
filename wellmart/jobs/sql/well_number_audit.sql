WITH wells AS (
    SELECT api_well_number, count(*) AS filings, sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl,
           replace(regexp_replace(api_well_number, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
                   '-', '') AS digits
    FROM annual_production WHERE NOT regexp_full_match(api_well_number, '[0-9]{14}')
    GROUP BY api_well_number
), labelled AS (
    SELECT * EXCLUDE (digits),
           CASE WHEN regexp_matches(digits, '[^0-9]') OR length(digits) NOT IN (10, 12, 14) THEN 'unreadable'
                WHEN contains(api_well_number, '-') THEN 'hyphenated'
                WHEN length(digits) < 14 THEN 'shortened' ELSE 'padded' END AS issue,
           if(issue = 'unreadable', NULL, left(digits || '0000', 14)) AS suggested_number
    FROM wells
)
SELECT *, (SELECT count(*) FROM annual_production a
           WHERE a.api_well_number = suggested_number) AS suggested_filings
FROM labelled
