-- uses: build_dim_well, listed_codes
SELECT api_well_number, column_name, code, company_name
FROM (UNPIVOT build_dim_well ON well_status_code, well_type_code INTO NAME column_name VALUE code)
ANTI JOIN listed_codes USING (column_name, code)
