-- Municipalities by the number of second-grade pupils they lack to reach the 2025 target.
WITH lines AS (
  SELECT trim(string_field_3) AS code, trim(replace(string_field_6, ',', '.')) AS d2023,
    trim(replace(string_field_8, ',', '.')) AS d2025, trim(replace(string_field_10, ',', '.')) AS dmeta
  FROM target_sheet_municipal
  WHERE string_field_0 IS NOT NULL AND string_field_0 <> 'ANO' AND string_field_3 <> '' AND string_field_5 = 'MUNICIPAL'
),
typed AS (
  SELECT
    CASE WHEN regexp_matches(code, '^[+-]?[0-9]+$') THEN TRY_CAST(code AS BIGINT) END AS co_municipio,
    CASE WHEN regexp_matches(d2023, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d2023 AS DOUBLE) END AS pc_2023,
    CASE WHEN regexp_matches(d2025, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d2025 AS DOUBLE) END AS pc_2025,
    CASE WHEN regexp_matches(dmeta, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(dmeta AS DOUBLE) END AS meta_2025
  FROM lines
),
schools AS (
  SELECT CO_MUNICIPIO AS co_municipio, CO_ENTIDADE AS school, max(coalesce(QT_MAT_FUND_AI_2, 0)) AS n
  FROM school_census WHERE CO_ENTIDADE IS NOT NULL AND TP_DEPENDENCIA = 3 GROUP BY ALL
),
pupils AS (SELECT co_municipio, CAST(sum(n) AS BIGINT) AS pupils FROM schools GROUP BY co_municipio),
short AS (
  SELECT co_municipio, pupils,
    round((meta_2025 - pc_2025) / 100.0::DOUBLE * pupils * 10000) / 10000 AS pupils_short,
    round((pc_2025 - meta_2025) * 100) / 100 AS gap_meta_2025,
    round((pc_2025 - pc_2023) * 100) / 100 AS evolucao_2023_2025
  FROM typed JOIN pupils USING (co_municipio)
),
best AS (
  SELECT * FROM short WHERE pupils_short > 0
  QUALIFY row_number() OVER (
    PARTITION BY co_municipio ORDER BY pupils_short DESC, gap_meta_2025 DESC NULLS LAST, evolucao_2023_2025 DESC NULLS LAST
  ) = 1
)
SELECT row_number() OVER ranking AS rank, co_municipio, pupils, pupils_short,
  CAST(sum(CAST(pupils_short AS DECIMAL(28, 4))) OVER ranking AS DOUBLE)
    / CAST(sum(CAST(pupils_short AS DECIMAL(28, 4))) OVER () AS DOUBLE) AS cumulative_share,
  gap_meta_2025, evolucao_2023_2025
FROM best
WINDOW ranking AS (ORDER BY pupils_short DESC, co_municipio ROWS UNBOUNDED PRECEDING)
