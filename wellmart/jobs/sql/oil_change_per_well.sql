-- uses: keyed_measures
SELECT api_well_number, reporting_year, oil_produced_bbl,
       lag(reporting_year) OVER well AS prev_year, lag(oil_produced_bbl) OVER well AS prev_oil,
       (oil_produced_bbl - prev_oil) / nullif(prev_oil, 0) AS decline_pct,
       if(abs(decline_pct) > 1, sign(decline_pct), decline_pct) AS decline_clipped
FROM keyed_measures
WINDOW well AS (PARTITION BY api_well_number ORDER BY reporting_year)
