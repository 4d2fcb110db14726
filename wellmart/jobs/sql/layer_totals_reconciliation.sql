-- uses: merged_measures
WITH admitted AS (
    SELECT *, unnest(['staging', 'well_years',
                      if(api_well_number IS NOT NULL, 'dim_well', NULL),
                      if(api_well_number IS NOT NULL AND reporting_year IS NOT NULL, 'fact', NULL)]) AS layer
    FROM merged_measures
)
SELECT layer,
       CASE layer WHEN 'staging' THEN coalesce(sum(records_aggregated), 0)
                  WHEN 'dim_well' THEN count(DISTINCT api_well_number)
                  ELSE count(records_aggregated) END::BIGINT AS row_count,
       count(DISTINCT api_well_number) AS wells,
       coalesce(sum(oil_produced_bbl), 0) AS oil_produced_bbl,
       coalesce(sum(gas_produced_mcf), 0) AS gas_produced_mcf,
       coalesce(sum(water_produced_bbl), 0) AS water_produced_bbl,
       ((SELECT count(*) FROM annual_production) - coalesce(sum(records_aggregated), 0))::BIGINT AS lost_rows
FROM (SELECT unnest(['staging', 'well_years', 'dim_well', 'fact']) AS layer)
LEFT JOIN admitted USING (layer)
GROUP BY layer
