-- Municipal Gold rows without a 2025 target-sheet result or without school context.
WITH g AS (
WITH a AS (
SELECT NU_ANO_AVALIACAO AS nu_ano_avaliacao, CO_UF AS co_uf, SG_UF AS sg_uf, CO_MUNICIPIO AS co_municipio,
       NO_MUNICIPIO AS no_municipio, TP_SERIE AS tp_serie, ID_TIPO_REDE AS id_tipo_rede,
       PC_ALUNO_ALFABETIZADO AS pc_aluno_alfabetizado, VL_MEDIA_LP AS vl_media_lp,
       PC_ALUNO_NIVEL_0_LP AS pc_nivel_0, PC_ALUNO_NIVEL_1_LP AS pc_nivel_1, PC_ALUNO_NIVEL_2_LP AS pc_nivel_2,
       PC_ALUNO_NIVEL_3_LP AS pc_nivel_3, PC_ALUNO_NIVEL_4_LP AS pc_nivel_4, PC_ALUNO_NIVEL_5_LP AS pc_nivel_5,
       PC_ALUNO_NIVEL_6_LP AS pc_nivel_6, PC_ALUNO_NIVEL_7_LP AS pc_nivel_7, PC_ALUNO_NIVEL_8_LP AS pc_nivel_8
FROM assessment_municipal
WHERE CO_MUNICIPIO IS NOT NULL
),
m AS (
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
c AS (
SELECT CO_MUNICIPIO AS co_municipio,
  count(DISTINCT CO_ENTIDADE) AS qtd_escolas,
  count(*) FILTER (WHERE TP_DEPENDENCIA = 3) AS qtd_escolas_municipais,
  count(*) FILTER (WHERE TP_DEPENDENCIA = 2) AS qtd_escolas_estaduais,
  count(*) FILTER (WHERE TP_DEPENDENCIA = 4) AS qtd_escolas_privadas,
  count(*) FILTER (WHERE TP_LOCALIZACAO = 1) AS qtd_escolas_urbanas,
  count(*) FILTER (WHERE TP_LOCALIZACAO = 2) AS qtd_escolas_rurais,
  CAST(sum(coalesce(QT_MAT_FUND_AI, 0)) AS BIGINT) AS total_mat_fund_ai,
  CAST(sum(coalesce(QT_MAT_FUND_AI_1, 0) + coalesce(QT_MAT_FUND_AI_2, 0)) AS BIGINT) AS total_mat_1_2_ano,
  CAST(sum(coalesce(QT_DOC_FUND_AI, 0)) AS BIGINT) AS total_doc_fund_ai,
  CAST(sum(coalesce(QT_TUR_FUND_AI, 0)) AS BIGINT) AS total_tur_fund_ai,
  round(avg(CAST(coalesce(IN_INTERNET, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_com_internet,
  round(avg(CAST(coalesce(IN_BIBLIOTECA, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_com_biblioteca,
  round(avg(CAST(coalesce(IN_LABORATORIO_INFORMATICA, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_com_lab_info,
  round(avg(CAST(coalesce(IN_AGUA_POTAVEL, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_agua_potavel,
  round(avg(CAST(coalesce(IN_ENERGIA_REDE_PUBLICA, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_energia
FROM school_census
WHERE CO_ENTIDADE IS NOT NULL AND CO_MUNICIPIO IS NOT NULL
  AND (coalesce(IN_FUND_AI, 0) = 1 OR coalesce(QT_MAT_FUND_AI, 0) > 0)
GROUP BY CO_MUNICIPIO
),
base AS (
  SELECT co_uf, sg_uf, co_municipio, no_municipio, nu_ano_avaliacao, pc_aluno_alfabetizado AS pc_alfabetizado_aeeb_2025,
         vl_media_lp, pc_nivel_0, pc_nivel_1, pc_nivel_2, pc_nivel_3, pc_nivel_4, pc_nivel_5, pc_nivel_6, pc_nivel_7, pc_nivel_8
  FROM a WHERE id_tipo_rede = 3
),
t AS (
  SELECT co_municipio, pc_alfabetizado_2023, pc_alfabetizado_2024, pc_alfabetizado_2025 AS pc_alfabetizado_metas_2025,
         meta_2024, meta_2025, meta_2026, meta_2027, meta_2028, meta_2029, meta_2030, co_nivel_alfabetizacao, pc_participacao
  FROM m WHERE tp_rede = 'MUNICIPAL' AND co_municipio IS NOT NULL
)
SELECT base.co_uf, base.sg_uf, base.co_municipio, base.no_municipio, base.nu_ano_avaliacao, base.pc_alfabetizado_aeeb_2025,
  base.vl_media_lp, base.pc_nivel_0, base.pc_nivel_1, base.pc_nivel_2, base.pc_nivel_3, base.pc_nivel_4, base.pc_nivel_5,
  base.pc_nivel_6, base.pc_nivel_7, base.pc_nivel_8,
  t.pc_alfabetizado_2023, t.pc_alfabetizado_2024, t.pc_alfabetizado_metas_2025,
  t.meta_2024, t.meta_2025, t.meta_2026, t.meta_2027, t.meta_2028, t.meta_2029, t.meta_2030,
  t.co_nivel_alfabetizacao, t.pc_participacao,
  round((t.pc_alfabetizado_metas_2025 - t.meta_2025) * 100) / 100 + 0.0 AS gap_meta_2025,
  t.pc_alfabetizado_metas_2025 >= t.meta_2025 AS atingiu_meta_2025,
  round((t.pc_alfabetizado_metas_2025 - t.pc_alfabetizado_2023) * 100) / 100 + 0.0 AS evolucao_2023_2025,
  c.qtd_escolas, c.qtd_escolas_municipais, c.qtd_escolas_estaduais, c.qtd_escolas_privadas, c.qtd_escolas_urbanas,
  c.qtd_escolas_rurais, c.total_mat_fund_ai, c.total_mat_1_2_ano, c.total_doc_fund_ai, c.total_tur_fund_ai,
  c.pct_escolas_com_internet, c.pct_escolas_com_biblioteca, c.pct_escolas_com_lab_info, c.pct_escolas_agua_potavel,
  c.pct_escolas_energia,
  CASE WHEN c.total_doc_fund_ai > 0 THEN round((CAST(c.total_mat_fund_ai AS DOUBLE) / CAST(c.total_doc_fund_ai AS DOUBLE)) * 100) / 100 + 0.0 END AS alunos_por_docente_ai
FROM base
LEFT JOIN t ON base.co_municipio = t.co_municipio
LEFT JOIN c ON base.co_municipio = c.co_municipio
)
SELECT co_uf, co_municipio, no_municipio, pc_alfabetizado_metas_2025 IS NULL AS missing_target_result,
  qtd_escolas IS NULL AS missing_school_context
FROM g WHERE pc_alfabetizado_metas_2025 IS NULL OR qtd_escolas IS NULL
