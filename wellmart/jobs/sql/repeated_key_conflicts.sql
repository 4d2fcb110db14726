SELECT api_well_number, reporting_year, sum(copies)::BIGINT AS key_rows, count(*) AS distinct_rows,
       count(DISTINCT company_name) AS companies,
       CASE WHEN count(*) = 1 THEN 'copies'
            WHEN count(DISTINCT (months_in_production, oil_produced_bbl, gas_produced_mcf,
                                 water_produced_bbl)) = 1 THEN 'labels'
            ELSE 'measures' END AS conflict,
       sum(coalesce(oil_produced_bbl, 0) * copies) AS oil_produced_bbl,
       sum(coalesce(oil_produced_bbl, 0) * (copies - 1)) AS copied_oil_bbl
FROM (SELECT *, count(*) AS copies FROM annual_production GROUP BY ALL)
GROUP BY api_well_number, reporting_year
HAVING key_rows > 1
