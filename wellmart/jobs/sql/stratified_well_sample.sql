-- uses: build_dim_well
SELECT api_well_number, well_sk, county, count(*) OVER (PARTITION BY county) AS county_wells,
       filings, county_wells / ceil(county_wells / 20) AS weight
FROM build_dim_well
JOIN (SELECT api_well_number, count(*) AS filings FROM annual_production GROUP BY ALL)
USING (api_well_number)
QUALIFY row_number() OVER (PARTITION BY county ORDER BY well_sk, api_well_number)
        <= ceil(county_wells / 20)
