-- Per state, box-plot statistics of the 2025 literacy percentage, states ordered by median.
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
s AS (SELECT sg_uf, count(pc_alfabetizado_2025) AS n, list_sort(list(pc_alfabetizado_2025) FILTER (WHERE pc_alfabetizado_2025 IS NOT NULL)) AS xs FROM m GROUP BY sg_uf),
p AS (SELECT sg_uf, n, xs, 0.25 * (n - 1) AS p1, 0.5 * (n - 1) AS p2, 0.75 * (n - 1) AS p3 FROM s),
q AS (
  SELECT sg_uf, n,
    CASE WHEN n = 0 THEN NULL WHEN floor(p1) = ceil(p1) THEN xs[CAST(p1 AS BIGINT) + 1]
         ELSE (ceil(p1) - p1) * xs[CAST(floor(p1) AS BIGINT) + 1] + (p1 - floor(p1)) * xs[CAST(ceil(p1) AS BIGINT) + 1] END AS q1,
    CASE WHEN n = 0 THEN NULL WHEN floor(p2) = ceil(p2) THEN xs[CAST(p2 AS BIGINT) + 1]
         ELSE (ceil(p2) - p2) * xs[CAST(floor(p2) AS BIGINT) + 1] + (p2 - floor(p2)) * xs[CAST(ceil(p2) AS BIGINT) + 1] END AS median,
    CASE WHEN n = 0 THEN NULL WHEN floor(p3) = ceil(p3) THEN xs[CAST(p3 AS BIGINT) + 1]
         ELSE (ceil(p3) - p3) * xs[CAST(floor(p3) AS BIGINT) + 1] + (p3 - floor(p3)) * xs[CAST(ceil(p3) AS BIGINT) + 1] END AS q3
  FROM p
),
f AS (SELECT sg_uf, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (
  SELECT f.sg_uf,
    min(m.pc_alfabetizado_2025) FILTER (WHERE m.pc_alfabetizado_2025 >= f.lo AND m.pc_alfabetizado_2025 <= f.hi) AS whisker_low,
    max(m.pc_alfabetizado_2025) FILTER (WHERE m.pc_alfabetizado_2025 >= f.lo AND m.pc_alfabetizado_2025 <= f.hi) AS whisker_high,
    count(*) FILTER (WHERE m.pc_alfabetizado_2025 < f.lo OR m.pc_alfabetizado_2025 > f.hi) AS n_outliers
  FROM m JOIN f ON m.sg_uf IS NOT DISTINCT FROM f.sg_uf
  WHERE m.pc_alfabetizado_2025 IS NOT NULL
  GROUP BY f.sg_uf
)
SELECT q.sg_uf, CAST(row_number() OVER (ORDER BY q.median ASC NULLS LAST, q.sg_uf ASC NULLS LAST) AS INTEGER) AS position,
  q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high, CASE WHEN q.n > 0 THEN CAST(coalesce(w.n_outliers, 0) AS BIGINT) END AS n_outliers
FROM q LEFT JOIN w ON q.sg_uf IS NOT DISTINCT FROM w.sg_uf
