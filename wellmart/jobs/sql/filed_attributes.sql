-- uses: ranked_filings
UNPIVOT ranked_filings
ON well_status_code, well_type_code, company_name, county, town,
   production_field, producing_formation, well_name, new_georeferenced_column
INTO NAME attribute VALUE stated
