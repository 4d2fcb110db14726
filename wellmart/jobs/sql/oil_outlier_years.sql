-- uses: keyed_measures
WITH centred AS (
    SELECT api_well_number, reporting_year, oil_produced_bbl,
           median(oil_produced_bbl) OVER (PARTITION BY api_well_number) AS median_oil_bbl
    FROM keyed_measures WHERE oil_produced_bbl > 0
    QUALIFY count(*) OVER (PARTITION BY api_well_number) >= 5
)
SELECT *, median(abs(oil_produced_bbl - median_oil_bbl)) OVER (PARTITION BY api_well_number) AS mad_bbl,
       (oil_produced_bbl - median_oil_bbl) / nullif(mad_bbl, 0) AS score
FROM centred QUALIFY abs(score) > 10
