SELECT DISTINCT reporting_year AS year_sk, reporting_year AS year,
       reporting_year = 2024 AS is_current_year, reporting_year >= 2020 AS is_last_5_years,
       reporting_year - (reporting_year % 10 + 10) % 10 AS decade_start,
       decade_start || 's' AS decade_label, reporting_year >= 2001 AS is_2001_plus
FROM annual_production
WHERE reporting_year IS NOT NULL
