-- Non-blank numeric fields of kept municipal sheet lines that parse to NULL.
WITH kept AS (
  SELECT * FROM target_sheet_municipal
  WHERE string_field_0 IS NOT NULL AND string_field_0 <> 'ANO' AND string_field_3 IS NOT NULL AND string_field_3 <> ''
),
long AS (
  SELECT string_field_3 AS raw_key, 'co_uf' AS "column", string_field_1 AS raw_text, (CASE WHEN regexp_matches(trim(string_field_1), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(string_field_1) AS BIGINT) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'co_municipio' AS "column", string_field_3 AS raw_text, (CASE WHEN regexp_matches(trim(string_field_3), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(string_field_3) AS BIGINT) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'pc_alfabetizado_2023' AS "column", string_field_6 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_6, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_6, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'pc_alfabetizado_2024' AS "column", string_field_7 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_7, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_7, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'pc_alfabetizado_2025' AS "column", string_field_8 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_8, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_8, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2024' AS "column", string_field_9 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_9, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_9, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2025' AS "column", string_field_10 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_10, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_10, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2026' AS "column", string_field_11 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_11, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_11, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2027' AS "column", string_field_12 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_12, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_12, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2028' AS "column", string_field_13 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_13, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_13, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2029' AS "column", string_field_14 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_14, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_14, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'meta_2030' AS "column", string_field_15 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_15, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_15, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'co_nivel_alfabetizacao' AS "column", string_field_16 AS raw_text, (CASE WHEN regexp_matches(trim(string_field_16), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(string_field_16) AS BIGINT) END) IS NULL AS bad FROM kept
  UNION ALL
  SELECT string_field_3 AS raw_key, 'pc_participacao' AS "column", string_field_17 AS raw_text, (CASE WHEN regexp_matches(trim(replace(string_field_17, ',', '.')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(replace(string_field_17, ',', '.')) AS DOUBLE) END) IS NULL AS bad FROM kept
)
SELECT raw_key, "column", raw_text, count(*) AS n_lines FROM long
WHERE raw_text IS NOT NULL AND trim(raw_text) <> '' AND bad
GROUP BY raw_key, "column", raw_text
