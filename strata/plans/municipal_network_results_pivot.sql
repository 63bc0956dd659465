-- Per municipality: state, municipal and public network results side by side.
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
p AS (
  SELECT co_municipio, min(co_uf) AS co_uf, min(sg_uf) AS sg_uf, min(no_municipio) AS no_municipio,
    CAST(sum(CAST(CASE WHEN id_tipo_rede = 2 THEN pc_aluno_alfabetizado END AS DECIMAL(28,6))) AS DOUBLE) / CAST(count(CASE WHEN id_tipo_rede = 2 THEN pc_aluno_alfabetizado END) AS DOUBLE) AS pc_rede_2,
    CAST(sum(CAST(CASE WHEN id_tipo_rede = 3 THEN pc_aluno_alfabetizado END AS DECIMAL(28,6))) AS DOUBLE) / CAST(count(CASE WHEN id_tipo_rede = 3 THEN pc_aluno_alfabetizado END) AS DOUBLE) AS pc_rede_3,
    CAST(sum(CAST(CASE WHEN id_tipo_rede = 5 THEN pc_aluno_alfabetizado END AS DECIMAL(28,6))) AS DOUBLE) / CAST(count(CASE WHEN id_tipo_rede = 5 THEN pc_aluno_alfabetizado END) AS DOUBLE) AS pc_rede_5
  FROM a GROUP BY co_municipio
)
SELECT co_municipio, co_uf, sg_uf, no_municipio, pc_rede_2, pc_rede_3, pc_rede_5,
  round((pc_rede_3 - pc_rede_5) * 100) / 100 + 0.0 AS diff_municipal_public
FROM p
