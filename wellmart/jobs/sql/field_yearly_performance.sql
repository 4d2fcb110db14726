-- uses: keyed_well_years
SELECT *, if(water_produced_bbl + oil_produced_bbl > 0,
             water_produced_bbl / (water_produced_bbl + oil_produced_bbl), NULL) AS water_cut,
       if(oil_produced_bbl > 0, gas_produced_mcf / oil_produced_bbl, NULL) AS gas_oil_ratio,
       sum(oil_produced_bbl) OVER (PARTITION BY production_field ORDER BY reporting_year) AS cumulative_oil_bbl
FROM (SELECT production_field, reporting_year, count(*) AS wells,
             count(*) FILTER (oil_produced_bbl > 0 OR gas_produced_mcf > 0) AS producing_wells,
             sum(COLUMNS('_produced_'))
      FROM keyed_well_years WHERE production_field != '' GROUP BY ALL)
