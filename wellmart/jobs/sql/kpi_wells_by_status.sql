-- uses: keyed_well_years
SELECT reporting_year, well_status_code,
       coalesce(status_desc, 'Unknown / Not Applicable') AS well_status_desc, count(*) AS wells
FROM keyed_well_years LEFT JOIN well_status_codes ON status_code = well_status_code
GROUP BY ALL
