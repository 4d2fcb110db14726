-- uses: merge_well_years, describe_numeric_columns, describe_text_columns, column_missingness, measure_histograms, yearly_totals, top_wells_lifetime_oil, oil_change_histogram, yearly_oil_series
SELECT artifact, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'merge_well_years', count(*), sum(oil_produced_bbl) FROM merge_well_years
    UNION ALL SELECT 'describe_numeric_columns', count(*), sum(non_null) FROM describe_numeric_columns
    UNION ALL SELECT 'describe_text_columns', count(*), sum(non_null) FROM describe_text_columns
    UNION ALL SELECT 'column_missingness', count(*), sum(null_ratio) FROM column_missingness
    UNION ALL SELECT 'measure_histograms', count(*), sum(n) FROM measure_histograms
    UNION ALL SELECT 'yearly_totals', count(*), sum(oil_produced_bbl) FROM yearly_totals
    UNION ALL SELECT 'top_wells_lifetime_oil', count(*), sum(oil_produced_bbl) FROM top_wells_lifetime_oil
    UNION ALL SELECT 'oil_change_histogram', count(*), sum(n) FROM oil_change_histogram
    UNION ALL SELECT 'yearly_oil_series', count(*), sum(y) FROM yearly_oil_series
) AS receipts(artifact, row_count, total)
