-- Target-sheet lines removed by cleaning, with the first reason that applies.
SELECT * FROM (
  SELECT 'metas_municipios' AS sheet,
    CASE WHEN string_field_0 IS NULL THEN 'null_first_field' WHEN string_field_0 = 'ANO' THEN 'title'
         WHEN string_field_3 IS NULL OR string_field_3 = '' THEN 'blank_key' END AS reason,
    string_field_0 AS first_field, string_field_3 AS key_field, string_field_4 AS name_field
  FROM target_sheet_municipal
  UNION ALL
  SELECT 'metas_ufs',
    CASE WHEN string_field_0 IS NULL THEN 'null_first_field'
         WHEN string_field_0 = 'ANO' OR string_field_1 = 'CÓDIGO UF' THEN 'title'
         WHEN string_field_1 IS NULL OR string_field_1 = '' THEN 'blank_key' END,
    string_field_0, string_field_1, string_field_3
  FROM target_sheet_state
) WHERE reason IS NOT NULL
