-- uses: stage_annual_production
WITH listed(lookup, code, description) AS (
    SELECT 'status', * FROM well_status_codes UNION ALL SELECT 'type', * FROM well_type_codes
), filed AS (
    SELECT lookup, code, count(*) AS n
    FROM (SELECT unnest(['status', 'type']) AS lookup, unnest([well_status_code, well_type_code]) AS code
          FROM stage_annual_production)
    WHERE code != '' GROUP BY ALL
)
SELECT listed.*, false AS is_new, coalesce(n, 0) AS filings
FROM listed LEFT JOIN filed USING (lookup, code)
UNION ALL
SELECT lookup, code, 'Unmapped code ' || code || ' (from source)', true, n
FROM filed ANTI JOIN listed USING (lookup, code)
