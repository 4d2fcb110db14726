-- uses: oil_change_per_well
SELECT 'change' AS column_name, decline_clipped AS v FROM oil_change_per_well WHERE v IS NOT NULL
