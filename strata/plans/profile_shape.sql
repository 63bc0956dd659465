-- Rows, columns and column names of every raw source.
SELECT 'assessment_municipal' AS source, (SELECT count(*) FROM assessment_municipal) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE assessment_municipal)) AS INTEGER) AS n_columns, (SELECT list(column_name) FROM (DESCRIBE assessment_municipal)) AS column_names
UNION ALL
SELECT 'assessment_state' AS source, (SELECT count(*) FROM assessment_state) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE assessment_state)) AS INTEGER) AS n_columns, (SELECT list(column_name) FROM (DESCRIBE assessment_state)) AS column_names
UNION ALL
SELECT 'target_sheet_municipal' AS source, (SELECT count(*) FROM target_sheet_municipal) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE target_sheet_municipal)) AS INTEGER) AS n_columns, (SELECT list(column_name) FROM (DESCRIBE target_sheet_municipal)) AS column_names
UNION ALL
SELECT 'target_sheet_state' AS source, (SELECT count(*) FROM target_sheet_state) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE target_sheet_state)) AS INTEGER) AS n_columns, (SELECT list(column_name) FROM (DESCRIBE target_sheet_state)) AS column_names
UNION ALL
SELECT 'school_census' AS source, (SELECT count(*) FROM school_census) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE school_census)) AS INTEGER) AS n_columns, (SELECT list(column_name) FROM (DESCRIBE school_census)) AS column_names
UNION ALL
SELECT 'event_messages' AS source, (SELECT count(*) FROM event_messages) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE event_messages)) AS INTEGER) AS n_columns, (SELECT list(column_name) FROM (DESCRIBE event_messages)) AS column_names
