-- uses: keyed_measures
SELECT vintage, reporting_year - vintage AS age, count(*) AS wells, avg(oil_produced_bbl) AS mean_oil_bbl,
       median(oil_produced_bbl) AS median_oil_bbl, median(oil_produced_bbl / first_oil) AS median_retained
FROM keyed_measures JOIN (
    SELECT api_well_number, min(reporting_year) AS vintage,
           arg_min(oil_produced_bbl, reporting_year) AS first_oil
    FROM keyed_measures WHERE oil_produced_bbl > 0 GROUP BY ALL
) USING (api_well_number)
WHERE reporting_year >= vintage
GROUP BY ALL
