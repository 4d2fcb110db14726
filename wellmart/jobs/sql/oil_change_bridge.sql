-- uses: merged_measures
WITH filed AS (
    SELECT [api_well_number] AS well, reporting_year, oil_produced_bbl AS oil,
           reporting_year = min(reporting_year) OVER (PARTITION BY api_well_number) AS is_first
    FROM merged_measures WHERE reporting_year BETWEEN 2001 AND 2024
), year_before AS (
    SELECT well, reporting_year + 1 AS reporting_year, oil AS oil_before
    FROM filed WHERE filed.reporting_year < 2024
)
SELECT reporting_year,
       CASE WHEN well[1] IS NULL THEN 'no_well'
            WHEN oil IS NULL THEN 'stopped' WHEN is_first THEN 'new'
            WHEN oil_before IS NULL THEN 'returned' WHEN oil > oil_before THEN 'rose'
            WHEN oil < oil_before THEN 'fell' ELSE 'steady' END AS cause,
       count(well[1]) AS wells, sum(coalesce(oil, 0) - coalesce(oil_before, 0)) AS oil_change_bbl
FROM filed FULL JOIN year_before USING (well, reporting_year)
GROUP BY ALL
