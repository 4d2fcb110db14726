-- uses: ingest_with_quarantine
SELECT outcome, reporting_year, count(*) AS n,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl,
       sum(coalesce(gas_produced_mcf, 0)) AS gas_produced_mcf,
       sum(coalesce(water_produced_bbl, 0)) AS water_produced_bbl
FROM ingest_with_quarantine GROUP BY ALL
