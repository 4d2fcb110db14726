SELECT reporting_year, sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl,
       sum(coalesce(gas_produced_mcf, 0)) AS gas_produced_mcf,
       sum(coalesce(water_produced_bbl, 0)) AS water_produced_bbl
FROM annual_production WHERE reporting_year IS NOT NULL GROUP BY ALL
