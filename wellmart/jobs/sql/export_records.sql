SELECT 0 AS file_id, row_no AS record_no, * EXCLUDE (row_no) FROM production_export
