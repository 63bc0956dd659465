-- NULL count per column of every raw source, columns with NULLs only.
SELECT 'assessment_municipal' AS source, "column", n_null FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM assessment_municipal) ON COLUMNS(*) INTO NAME "column" VALUE n_null) WHERE n_null > 0
UNION ALL
SELECT 'assessment_state' AS source, "column", n_null FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM assessment_state) ON COLUMNS(*) INTO NAME "column" VALUE n_null) WHERE n_null > 0
UNION ALL
SELECT 'target_sheet_municipal' AS source, "column", n_null FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM target_sheet_municipal) ON COLUMNS(*) INTO NAME "column" VALUE n_null) WHERE n_null > 0
UNION ALL
SELECT 'target_sheet_state' AS source, "column", n_null FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM target_sheet_state) ON COLUMNS(*) INTO NAME "column" VALUE n_null) WHERE n_null > 0
UNION ALL
SELECT 'school_census' AS source, "column", n_null FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM school_census) ON COLUMNS(*) INTO NAME "column" VALUE n_null) WHERE n_null > 0
UNION ALL
SELECT 'event_messages' AS source, "column", n_null FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM event_messages) ON COLUMNS(*) INTO NAME "column" VALUE n_null) WHERE n_null > 0
