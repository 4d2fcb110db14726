-- uses: annual_production=loaded_filings, merge_well_years, build_dim_well, build_dim_year, staging_check_report, mart_check_report
WITH sizes(relation, row_count, oil_bbl) AS (
    SELECT unnest(['raw', 'staging']), count(*), coalesce(sum(oil_produced_bbl), 0) FROM annual_production
    UNION ALL SELECT 'well_years', count(*), coalesce(sum(oil_produced_bbl), 0) FROM merge_well_years
    UNION ALL SELECT 'dim_well', count(*), coalesce(sum(lifetime_oil_bbl), 0) FROM build_dim_well
    UNION ALL SELECT 'dim_year', count(*), NULL FROM build_dim_year
    UNION ALL SELECT 'well_status_codes', count(*), NULL FROM well_status_codes WHERE status_code != ''
    UNION ALL SELECT 'well_type_codes', count(*), NULL FROM well_type_codes WHERE type_code != ''
)
SELECT relation, row_count, oil_bbl, count(check_name) AS checks,
       count(*) FILTER (r.status = 'warn') AS warnings, count(*) FILTER (r.status = 'error') AS errors,
       CASE WHEN errors > 0 THEN 'error' WHEN warnings > 0 THEN 'warn' ELSE 'pass' END AS status
FROM sizes LEFT JOIN (FROM staging_check_report UNION ALL FROM mart_check_report) r USING (relation)
GROUP BY relation, row_count, oil_bbl
