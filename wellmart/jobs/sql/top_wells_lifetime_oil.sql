SELECT row_number() OVER (ORDER BY oil_produced_bbl DESC, api_well_number)::INT AS oil_rank, *
FROM (SELECT api_well_number, sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl
      FROM annual_production WHERE api_well_number IS NOT NULL GROUP BY ALL)
QUALIFY oil_rank <= 20
