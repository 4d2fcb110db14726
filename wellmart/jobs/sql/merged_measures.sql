SELECT api_well_number, reporting_year,
       least(12, max(coalesce(months_in_production, 0))) AS months_in_production,
       sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl,
       sum(coalesce(gas_produced_mcf, 0)) AS gas_produced_mcf,
       sum(coalesce(water_produced_bbl, 0)) AS water_produced_bbl,
       count(*) AS records_aggregated
FROM annual_production
GROUP BY ALL
