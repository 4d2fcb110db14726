-- uses: build_fact_production, build_dim_year, build_dim_well
SELECT grouping(decade_label, f.county, well_type_desc)::INT AS rolled_up,
       decade_label, f.county, well_type_desc, count(*) AS well_years, count(DISTINCT well_sk) AS wells,
       sum(oil_produced_bbl) AS oil_produced_bbl, sum(gas_produced_mcf) AS gas_produced_mcf,
       sum(water_produced_bbl) AS water_produced_bbl
FROM build_fact_production f JOIN build_dim_year USING (year_sk) JOIN build_dim_well USING (well_sk)
GROUP BY CUBE (decade_label, f.county, well_type_desc)
HAVING count(*) > 0
