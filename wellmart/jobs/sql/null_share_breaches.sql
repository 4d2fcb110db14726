-- uses: stage_annual_production
SELECT company_name, reporting_year, column_name, count(*) AS total_rows,
       count(*) - count(volume) AS null_rows, null_rows / total_rows AS null_ratio
FROM stage_annual_production UNPIVOT INCLUDE NULLS (
    volume FOR column_name IN (oil_produced_bbl, gas_produced_mcf, water_produced_bbl))
GROUP BY company_name, reporting_year, column_name
HAVING 5 * null_rows > 3 * total_rows
