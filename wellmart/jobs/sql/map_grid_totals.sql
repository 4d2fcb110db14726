WITH placed AS (
    SELECT *, regexp_extract(new_georeferenced_column,
                             '\((-?[0-9]+\.[0-9]+), (-?[0-9]+\.[0-9]+)\)', ['lat', 'lon']) AS found,
           try_cast(found['lat'] AS DOUBLE) AS lat, try_cast(found['lon'] AS DOUBLE) AS lon,
           abs(lat) <= 90 AND abs(lon) <= 180 AS is_valid
    FROM annual_production WHERE reporting_year IS NOT NULL
)
SELECT reporting_year, if(is_valid, floor(lat * 4) / 4, NULL) AS cell_lat,
       if(is_valid, floor(lon * 4) / 4, NULL) AS cell_lon,
       count(*) AS filings, count(DISTINCT api_well_number) AS wells,
       sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl,
       sum(coalesce(gas_produced_mcf, 0)) AS gas_produced_mcf
FROM placed GROUP BY ALL
