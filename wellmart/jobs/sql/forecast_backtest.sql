-- uses: oil_observations
WITH forecasts AS (
    SELECT level, reporting_year, oil_produced_bbl AS actual,
           last(oil_produced_bbl) OVER earlier AS naive,
           list_avg((list(oil_produced_bbl) OVER earlier)[-3:]) AS moving_average,
           regr_intercept(oil_produced_bbl, reporting_year - 2000) OVER earlier
             + regr_slope(oil_produced_bbl, reporting_year) OVER earlier * (reporting_year - 2000) AS linear_trend
    FROM oil_observations
    WINDOW earlier AS (PARTITION BY level, api_well_number ORDER BY reporting_year
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 3
)
SELECT level, method, reporting_year, count(*) AS forecasts,
       avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM (UNPIVOT forecasts ON naive, moving_average, linear_trend INTO NAME method VALUE forecast)
GROUP BY ALL
