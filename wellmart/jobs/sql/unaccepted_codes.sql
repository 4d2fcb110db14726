-- uses: stage_annual_production, listed_codes
SELECT column_name, code, count(*) AS n, count(DISTINCT api_well_number) AS wells,
       count(l.code) > 0 AS in_lookup
FROM (UNPIVOT stage_annual_production ON well_status_code, well_type_code
      INTO NAME column_name VALUE code)
LEFT JOIN listed_codes l USING (column_name, code)
WHERE if(column_name = 'well_type_code',
         code NOT IN ('GD', 'OD', 'NL'), code NOT IN ('AC', 'IN', 'NR', 'PA', 'VP'))
GROUP BY ALL
