-- States by the median of their municipalities' 2025 literacy percentage.
WITH m AS (
WITH kept AS (
  SELECT * FROM target_sheet_municipal
  WHERE string_field_0 IS NOT NULL AND string_field_0 <> 'ANO'
    AND string_field_3 IS NOT NULL AND string_field_3 <> ''
),
t AS (
  SELECT *,
    trim(string_field_1) AS i1, trim(string_field_3) AS i3, trim(string_field_16) AS i16,
    trim(replace(string_field_6, ',', '.')) AS d6, trim(replace(string_field_7, ',', '.')) AS d7,
    trim(replace(string_field_8, ',', '.')) AS d8, trim(replace(string_field_9, ',', '.')) AS d9,
    trim(replace(string_field_10, ',', '.')) AS d10, trim(replace(string_field_11, ',', '.')) AS d11,
    trim(replace(string_field_12, ',', '.')) AS d12, trim(replace(string_field_13, ',', '.')) AS d13,
    trim(replace(string_field_14, ',', '.')) AS d14, trim(replace(string_field_15, ',', '.')) AS d15,
    trim(replace(string_field_17, ',', '.')) AS d17
  FROM kept
)
SELECT
  CASE WHEN regexp_matches(i1, '^[+-]?[0-9]+$') THEN TRY_CAST(i1 AS BIGINT) END AS co_uf,
  string_field_2 AS sg_uf,
  CASE WHEN regexp_matches(i3, '^[+-]?[0-9]+$') THEN TRY_CAST(i3 AS BIGINT) END AS co_municipio,
  string_field_4 AS no_municipio,
  string_field_5 AS tp_rede,
  CASE WHEN regexp_matches(d6, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d6 AS DOUBLE) END AS pc_alfabetizado_2023,
  CASE WHEN regexp_matches(d7, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d7 AS DOUBLE) END AS pc_alfabetizado_2024,
  CASE WHEN regexp_matches(d8, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d8 AS DOUBLE) END AS pc_alfabetizado_2025,
  CASE WHEN regexp_matches(d9, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d9 AS DOUBLE) END AS meta_2024,
  CASE WHEN regexp_matches(d10, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d10 AS DOUBLE) END AS meta_2025,
  CASE WHEN regexp_matches(d11, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d11 AS DOUBLE) END AS meta_2026,
  CASE WHEN regexp_matches(d12, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d12 AS DOUBLE) END AS meta_2027,
  CASE WHEN regexp_matches(d13, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d13 AS DOUBLE) END AS meta_2028,
  CASE WHEN regexp_matches(d14, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d14 AS DOUBLE) END AS meta_2029,
  CASE WHEN regexp_matches(d15, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d15 AS DOUBLE) END AS meta_2030,
  CASE WHEN regexp_matches(i16, '^[+-]?[0-9]+$') THEN TRY_CAST(i16 AS BIGINT) END AS co_nivel_alfabetizacao,
  CASE WHEN regexp_matches(d17, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d17 AS DOUBLE) END AS pc_participacao
FROM t
),
g AS (SELECT sg_uf, median(pc_alfabetizado_2025) AS median FROM m GROUP BY sg_uf)
SELECT sg_uf, median, CAST(row_number() OVER (ORDER BY median ASC NULLS LAST, sg_uf ASC NULLS LAST) AS INTEGER) AS position FROM g
