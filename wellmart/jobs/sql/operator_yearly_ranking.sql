-- uses: stage_annual_production
WITH ranked AS (
    SELECT *, oil_produced_bbl / nullif(sum(oil_produced_bbl) OVER (PARTITION BY reporting_year), 0) AS oil_share,
           rank() OVER (PARTITION BY reporting_year ORDER BY oil_produced_bbl DESC) AS oil_rank
    FROM (SELECT company_name, reporting_year, count(DISTINCT api_well_number) AS wells,
                 sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl,
                 sum(coalesce(gas_produced_mcf, 0)) AS gas_produced_mcf
          FROM stage_annual_production WHERE company_name != '' AND reporting_year IS NOT NULL
          GROUP BY ALL)
)
SELECT r.*, p.oil_rank AS prev_oil_rank
FROM ranked r
LEFT JOIN ranked p ON p.company_name = r.company_name AND p.reporting_year = r.reporting_year::HUGEINT - 1
