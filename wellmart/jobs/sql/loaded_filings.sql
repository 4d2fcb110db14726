-- uses: ingest_csv_to_raw
-- The raw table of a refresh, with months and year made whole as staging makes them.
SELECT * REPLACE (try_cast(round(months_in_production) AS BIGINT) AS months_in_production,
                  try_cast(round(reporting_year) AS BIGINT) AS reporting_year)
FROM ingest_csv_to_raw
