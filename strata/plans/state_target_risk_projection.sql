-- Trend of each state's resolved public-network result projected to 2030, against the 2030 target.
WITH r AS (
WITH s AS (
WITH kept AS (
  SELECT * FROM target_sheet_state
  WHERE string_field_0 IS NOT NULL AND string_field_0 <> 'ANO'
    AND string_field_1 IS NOT NULL AND string_field_1 <> '' AND string_field_1 <> 'CÓDIGO UF'
),
t AS (
  SELECT *, trim(string_field_1) AS i1,
    trim(replace(string_field_5, ',', '.')) AS d5, trim(replace(string_field_6, ',', '.')) AS d6,
    trim(replace(string_field_7, ',', '.')) AS d7, trim(replace(string_field_8, ',', '.')) AS d8,
    trim(replace(string_field_9, ',', '.')) AS d9, trim(replace(string_field_10, ',', '.')) AS d10,
    trim(replace(string_field_11, ',', '.')) AS d11, trim(replace(string_field_12, ',', '.')) AS d12,
    trim(replace(string_field_13, ',', '.')) AS d13, trim(replace(string_field_14, ',', '.')) AS d14
  FROM kept
)
SELECT
  CASE WHEN regexp_matches(i1, '^[+-]?[0-9]+$') THEN TRY_CAST(i1 AS BIGINT) END AS co_uf,
  string_field_2 AS sg_uf,
  string_field_3 AS no_uf,
  string_field_4 AS tp_rede,
  CASE WHEN regexp_matches(d5, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d5 AS DOUBLE) END AS pc_alfabetizado_2023,
  CASE WHEN regexp_matches(d6, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d6 AS DOUBLE) END AS pc_alfabetizado_2024,
  CASE WHEN regexp_matches(d7, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d7 AS DOUBLE) END AS pc_alfabetizado_2025,
  CASE WHEN regexp_matches(d8, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d8 AS DOUBLE) END AS meta_2024,
  CASE WHEN regexp_matches(d9, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d9 AS DOUBLE) END AS meta_2025,
  CASE WHEN regexp_matches(d10, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d10 AS DOUBLE) END AS meta_2026,
  CASE WHEN regexp_matches(d11, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d11 AS DOUBLE) END AS meta_2027,
  CASE WHEN regexp_matches(d12, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d12 AS DOUBLE) END AS meta_2028,
  CASE WHEN regexp_matches(d13, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d13 AS DOUBLE) END AS meta_2029,
  CASE WHEN regexp_matches(d14, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d14 AS DOUBLE) END AS meta_2030,
  string_field_15 AS ds_nivel_alfabetizacao
FROM t
),
pub AS (SELECT * FROM s WHERE upper(tp_rede) LIKE '%P%BLICA%'),
fb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY co_uf ORDER BY tp_rede ASC NULLS FIRST,
      no_uf ASC NULLS FIRST, pc_alfabetizado_2023 ASC NULLS FIRST, pc_alfabetizado_2024 ASC NULLS FIRST,
      pc_alfabetizado_2025 ASC NULLS FIRST, meta_2024 ASC NULLS FIRST, meta_2025 ASC NULLS FIRST, meta_2026 ASC NULLS FIRST,
      meta_2027 ASC NULLS FIRST, meta_2028 ASC NULLS FIRST, meta_2029 ASC NULLS FIRST, meta_2030 ASC NULLS FIRST,
      ds_nivel_alfabetizacao ASC NULLS FIRST, sg_uf ASC NULLS FIRST) AS rn
    FROM s) WHERE rn = 1
)
SELECT coalesce(p.co_uf, f.co_uf) AS co_uf, coalesce(p.no_uf, f.no_uf) AS no_uf,
  coalesce(p.pc_alfabetizado_2023, f.pc_alfabetizado_2023) AS pc_alfabetizado_2023,
  coalesce(p.pc_alfabetizado_2024, f.pc_alfabetizado_2024) AS pc_alfabetizado_2024,
  coalesce(p.pc_alfabetizado_2025, f.pc_alfabetizado_2025) AS pc_alfabetizado_2025,
  coalesce(p.meta_2024, f.meta_2024) AS meta_2024, coalesce(p.meta_2025, f.meta_2025) AS meta_2025,
  coalesce(p.meta_2026, f.meta_2026) AS meta_2026, coalesce(p.meta_2027, f.meta_2027) AS meta_2027,
  coalesce(p.meta_2028, f.meta_2028) AS meta_2028, coalesce(p.meta_2029, f.meta_2029) AS meta_2029,
  coalesce(p.meta_2030, f.meta_2030) AS meta_2030,
  coalesce(p.ds_nivel_alfabetizacao, f.ds_nivel_alfabetizacao) AS ds_nivel_alfabetizacao
FROM pub p FULL OUTER JOIN fb f ON p.co_uf = f.co_uf
),
f AS (SELECT *, (CASE WHEN pc_alfabetizado_2023 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN pc_alfabetizado_2024 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN pc_alfabetizado_2025 IS NOT NULL THEN 1 ELSE 0 END) AS n, ((CASE WHEN pc_alfabetizado_2023 IS NOT NULL THEN 2023.0 ELSE 0.0 END) + (CASE WHEN pc_alfabetizado_2024 IS NOT NULL THEN 2024.0 ELSE 0.0 END) + (CASE WHEN pc_alfabetizado_2025 IS NOT NULL THEN 2025.0 ELSE 0.0 END)) / ((CASE WHEN pc_alfabetizado_2023 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN pc_alfabetizado_2024 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN pc_alfabetizado_2025 IS NOT NULL THEN 1 ELSE 0 END)) AS xb, (coalesce(pc_alfabetizado_2023, 0.0) + coalesce(pc_alfabetizado_2024, 0.0) + coalesce(pc_alfabetizado_2025, 0.0)) / ((CASE WHEN pc_alfabetizado_2023 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN pc_alfabetizado_2024 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN pc_alfabetizado_2025 IS NOT NULL THEN 1 ELSE 0 END)) AS yb FROM r),
g AS (SELECT *,
  CASE WHEN n >= 2 THEN ((CASE WHEN pc_alfabetizado_2023 IS NOT NULL THEN (2023.0 - xb) * (pc_alfabetizado_2023 - yb) ELSE 0.0 END) + (CASE WHEN pc_alfabetizado_2024 IS NOT NULL THEN (2024.0 - xb) * (pc_alfabetizado_2024 - yb) ELSE 0.0 END) + (CASE WHEN pc_alfabetizado_2025 IS NOT NULL THEN (2025.0 - xb) * (pc_alfabetizado_2025 - yb) ELSE 0.0 END)) / ((CASE WHEN pc_alfabetizado_2023 IS NOT NULL THEN (2023.0 - xb) * (2023.0 - xb) ELSE 0.0 END) + (CASE WHEN pc_alfabetizado_2024 IS NOT NULL THEN (2024.0 - xb) * (2024.0 - xb) ELSE 0.0 END) + (CASE WHEN pc_alfabetizado_2025 IS NOT NULL THEN (2025.0 - xb) * (2025.0 - xb) ELSE 0.0 END)) END AS slope
  FROM f)
SELECT co_uf, no_uf, CAST(n AS INTEGER) AS n_points, slope,
  CASE WHEN slope IS NOT NULL THEN yb + slope * (2030.0 - xb) END AS projected_2030, meta_2030,
  (CASE WHEN slope IS NOT NULL THEN yb + slope * (2030.0 - xb) END) < meta_2030 AS at_risk
FROM g
