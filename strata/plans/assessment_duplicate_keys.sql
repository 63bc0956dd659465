-- (municipality, network) pairs with more than one Silver assessment row.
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
v AS (SELECT *, count(*) AS n FROM a GROUP BY ALL)
SELECT co_municipio, id_tipo_rede, CAST(sum(n) AS BIGINT) AS n_rows, count(DISTINCT nu_ano_avaliacao) AS n_years,
  min(nu_ano_avaliacao) AS min_year, max(nu_ano_avaliacao) AS max_year, count(*) AS n_distinct_rows
FROM v GROUP BY co_municipio, id_tipo_rede HAVING sum(n) > 1
