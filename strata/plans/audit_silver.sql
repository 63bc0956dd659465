-- The fourteen Silver checks, one row each.
WITH aeeb AS (
SELECT NU_ANO_AVALIACAO AS nu_ano_avaliacao, CO_UF AS co_uf, SG_UF AS sg_uf, CO_MUNICIPIO AS co_municipio,
       NO_MUNICIPIO AS no_municipio, TP_SERIE AS tp_serie, ID_TIPO_REDE AS id_tipo_rede,
       PC_ALUNO_ALFABETIZADO AS pc_aluno_alfabetizado, VL_MEDIA_LP AS vl_media_lp,
       PC_ALUNO_NIVEL_0_LP AS pc_nivel_0, PC_ALUNO_NIVEL_1_LP AS pc_nivel_1, PC_ALUNO_NIVEL_2_LP AS pc_nivel_2,
       PC_ALUNO_NIVEL_3_LP AS pc_nivel_3, PC_ALUNO_NIVEL_4_LP AS pc_nivel_4, PC_ALUNO_NIVEL_5_LP AS pc_nivel_5,
       PC_ALUNO_NIVEL_6_LP AS pc_nivel_6, PC_ALUNO_NIVEL_7_LP AS pc_nivel_7, PC_ALUNO_NIVEL_8_LP AS pc_nivel_8
FROM assessment_municipal
WHERE CO_MUNICIPIO IS NOT NULL
), metas AS (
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
), censo AS (
SELECT NU_ANO_CENSO AS nu_ano_censo, NO_REGIAO AS no_regiao, CO_REGIAO AS co_regiao, NO_UF AS no_uf,
       SG_UF AS sg_uf, CO_UF AS co_uf, NO_MUNICIPIO AS no_municipio, CO_MUNICIPIO AS co_municipio,
       NO_ENTIDADE AS no_entidade, CO_ENTIDADE AS co_entidade, TP_DEPENDENCIA AS tp_dependencia,
       TP_LOCALIZACAO AS tp_localizacao, TP_LOCALIZACAO_DIFERENCIADA AS tp_localizacao_diferenciada,
       TP_SITUACAO_FUNCIONAMENTO AS tp_situacao_funcionamento, QT_MAT_BAS AS qt_mat_bas, QT_MAT_FUND AS qt_mat_fund,
       QT_MAT_FUND_AI AS qt_mat_fund_ai, QT_MAT_FUND_AI_1 AS qt_mat_fund_ai_1, QT_MAT_FUND_AI_2 AS qt_mat_fund_ai_2,
       QT_MAT_FUND_AI_3 AS qt_mat_fund_ai_3, QT_MAT_FUND_AI_4 AS qt_mat_fund_ai_4, QT_MAT_FUND_AI_5 AS qt_mat_fund_ai_5,
       QT_TUR_BAS AS qt_tur_bas, QT_TUR_FUND_AI AS qt_tur_fund_ai, QT_DOC_BAS AS qt_doc_bas, QT_DOC_FUND_AI AS qt_doc_fund_ai,
       IN_AGUA_POTAVEL AS in_agua_potavel, IN_ENERGIA_REDE_PUBLICA AS in_energia_rede_publica,
       IN_ESGOTO_REDE_PUBLICA AS in_esgoto_rede_publica, IN_BANHEIRO AS in_banheiro, IN_BIBLIOTECA AS in_biblioteca,
       IN_LABORATORIO_INFORMATICA AS in_lab_informatica, IN_INTERNET AS in_internet, IN_ALIMENTACAO AS in_alimentacao,
       IN_ACESSIBILIDADE_INEXISTENTE AS in_acessibilidade_inexistente, IN_INF AS in_infantil, IN_FUND_AI AS in_fund_ai,
       IN_REGULAR AS in_regular, IN_EJA AS in_eja
FROM school_census
WHERE CO_ENTIDADE IS NOT NULL
), aeeb_uf AS (
SELECT NU_ANO_AVALIACAO AS nu_ano_avaliacao, CO_UF AS co_uf, SG_UF AS sg_uf, TP_SERIE AS tp_serie,
       ID_TIPO_REDE AS id_tipo_rede, PC_ALUNO_ALFABETIZADO AS pc_aluno_alfabetizado, VL_MEDIA_LP AS vl_media_lp,
       PC_ALUNO_NIVEL_0_LP AS pc_nivel_0, PC_ALUNO_NIVEL_1_LP AS pc_nivel_1, PC_ALUNO_NIVEL_2_LP AS pc_nivel_2,
       PC_ALUNO_NIVEL_3_LP AS pc_nivel_3, PC_ALUNO_NIVEL_4_LP AS pc_nivel_4, PC_ALUNO_NIVEL_5_LP AS pc_nivel_5,
       PC_ALUNO_NIVEL_6_LP AS pc_nivel_6, PC_ALUNO_NIVEL_7_LP AS pc_nivel_7, PC_ALUNO_NIVEL_8_LP AS pc_nivel_8
FROM assessment_state
WHERE CO_UF IS NOT NULL
), metas_uf AS (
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
)
SELECT 'silver' AS layer, 'aeeb_municipio' AS "table", 'volume_minimo' AS name, CASE WHEN (SELECT count(*) FROM aeeb) >= 1000 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows (minimum 1000)', (SELECT count(*) FROM aeeb)) AS detail, CAST((SELECT count(*) FROM aeeb) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'aeeb_municipio' AS "table", 'nulos_em_co_municipio' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE co_municipio IS NULL) FROM aeeb) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows with NULL co_municipio', (SELECT count(*) FILTER (WHERE co_municipio IS NULL) FROM aeeb)) AS detail, CAST((SELECT count(*) FILTER (WHERE co_municipio IS NULL) FROM aeeb) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'aeeb_municipio' AS "table", 'duplicidade_co_municipio+id_tipo_rede' AS name, CASE WHEN (SELECT count(*) FROM (SELECT co_municipio, id_tipo_rede FROM aeeb GROUP BY ALL HAVING count(*) > 1)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d key groups with more than one row', (SELECT count(*) FROM (SELECT co_municipio, id_tipo_rede FROM aeeb GROUP BY ALL HAVING count(*) > 1))) AS detail, CAST((SELECT count(*) FROM (SELECT co_municipio, id_tipo_rede FROM aeeb GROUP BY ALL HAVING count(*) > 1)) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'aeeb_municipio' AS "table", 'range_0_100_pc_aluno_alfabetizado' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE pc_aluno_alfabetizado IS NOT NULL AND (pc_aluno_alfabetizado < 0 OR pc_aluno_alfabetizado > 100)) FROM aeeb) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d values outside [0, 100]', (SELECT count(*) FILTER (WHERE pc_aluno_alfabetizado IS NOT NULL AND (pc_aluno_alfabetizado < 0 OR pc_aluno_alfabetizado > 100)) FROM aeeb)) AS detail, CAST((SELECT count(*) FILTER (WHERE pc_aluno_alfabetizado IS NOT NULL AND (pc_aluno_alfabetizado < 0 OR pc_aluno_alfabetizado > 100)) FROM aeeb) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'metas_municipios' AS "table", 'volume_minimo' AS name, CASE WHEN (SELECT count(*) FROM metas) >= 1000 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows (minimum 1000)', (SELECT count(*) FROM metas)) AS detail, CAST((SELECT count(*) FROM metas) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'metas_municipios' AS "table", 'nulos_em_co_municipio' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE co_municipio IS NULL) FROM metas) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows with NULL co_municipio', (SELECT count(*) FILTER (WHERE co_municipio IS NULL) FROM metas)) AS detail, CAST((SELECT count(*) FILTER (WHERE co_municipio IS NULL) FROM metas) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'metas_municipios' AS "table", 'duplicidade_co_municipio+tp_rede' AS name, CASE WHEN (SELECT count(*) FROM (SELECT co_municipio, tp_rede FROM metas GROUP BY ALL HAVING count(*) > 1)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d key groups with more than one row', (SELECT count(*) FROM (SELECT co_municipio, tp_rede FROM metas GROUP BY ALL HAVING count(*) > 1))) AS detail, CAST((SELECT count(*) FROM (SELECT co_municipio, tp_rede FROM metas GROUP BY ALL HAVING count(*) > 1)) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'metas_municipios' AS "table", 'range_0_100_pc_alfabetizado_2025' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE pc_alfabetizado_2025 IS NOT NULL AND (pc_alfabetizado_2025 < 0 OR pc_alfabetizado_2025 > 100)) FROM metas) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d values outside [0, 100]', (SELECT count(*) FILTER (WHERE pc_alfabetizado_2025 IS NOT NULL AND (pc_alfabetizado_2025 < 0 OR pc_alfabetizado_2025 > 100)) FROM metas)) AS detail, CAST((SELECT count(*) FILTER (WHERE pc_alfabetizado_2025 IS NOT NULL AND (pc_alfabetizado_2025 < 0 OR pc_alfabetizado_2025 > 100)) FROM metas) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'metas_municipios' AS "table", 'range_0_100_meta_2025' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE meta_2025 IS NOT NULL AND (meta_2025 < 0 OR meta_2025 > 100)) FROM metas) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d values outside [0, 100]', (SELECT count(*) FILTER (WHERE meta_2025 IS NOT NULL AND (meta_2025 < 0 OR meta_2025 > 100)) FROM metas)) AS detail, CAST((SELECT count(*) FILTER (WHERE meta_2025 IS NOT NULL AND (meta_2025 < 0 OR meta_2025 > 100)) FROM metas) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'censo_escola' AS "table", 'volume_minimo' AS name, CASE WHEN (SELECT count(*) FROM censo) >= 10000 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows (minimum 10000)', (SELECT count(*) FROM censo)) AS detail, CAST((SELECT count(*) FROM censo) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'censo_escola' AS "table", 'nulos_em_co_entidade' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE co_entidade IS NULL) FROM censo) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows with NULL co_entidade', (SELECT count(*) FILTER (WHERE co_entidade IS NULL) FROM censo)) AS detail, CAST((SELECT count(*) FILTER (WHERE co_entidade IS NULL) FROM censo) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'censo_escola' AS "table", 'duplicidade_co_entidade' AS name, CASE WHEN (SELECT count(*) FROM (SELECT co_entidade FROM censo GROUP BY ALL HAVING count(*) > 1)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d key groups with more than one row', (SELECT count(*) FROM (SELECT co_entidade FROM censo GROUP BY ALL HAVING count(*) > 1))) AS detail, CAST((SELECT count(*) FROM (SELECT co_entidade FROM censo GROUP BY ALL HAVING count(*) > 1)) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'aeeb_estado' AS "table", 'nulos_em_co_uf' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE co_uf IS NULL) FROM aeeb_uf) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows with NULL co_uf', (SELECT count(*) FILTER (WHERE co_uf IS NULL) FROM aeeb_uf)) AS detail, CAST((SELECT count(*) FILTER (WHERE co_uf IS NULL) FROM aeeb_uf) AS DOUBLE) AS value
UNION ALL
SELECT 'silver' AS layer, 'metas_ufs' AS "table", 'nulos_em_co_uf' AS name, CASE WHEN (SELECT count(*) FILTER (WHERE co_uf IS NULL) FROM metas_uf) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, printf('%d rows with NULL co_uf', (SELECT count(*) FILTER (WHERE co_uf IS NULL) FROM metas_uf)) AS detail, CAST((SELECT count(*) FILTER (WHERE co_uf IS NULL) FROM metas_uf) AS DOUBLE) AS value
