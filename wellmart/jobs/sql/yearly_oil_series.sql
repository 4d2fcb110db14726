-- uses: yearly_totals
SELECT make_date(reporting_year, 1, 1) AS ds, oil_produced_bbl AS y
FROM yearly_totals WHERE reporting_year BETWEEN 1 AND 9999
