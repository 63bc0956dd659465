-- Early-years school lines whose municipality has no municipal-network assessment row.
WITH s AS (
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
), a AS (
SELECT NU_ANO_AVALIACAO AS nu_ano_avaliacao, CO_UF AS co_uf, SG_UF AS sg_uf, CO_MUNICIPIO AS co_municipio,
       NO_MUNICIPIO AS no_municipio, TP_SERIE AS tp_serie, ID_TIPO_REDE AS id_tipo_rede,
       PC_ALUNO_ALFABETIZADO AS pc_aluno_alfabetizado, VL_MEDIA_LP AS vl_media_lp,
       PC_ALUNO_NIVEL_0_LP AS pc_nivel_0, PC_ALUNO_NIVEL_1_LP AS pc_nivel_1, PC_ALUNO_NIVEL_2_LP AS pc_nivel_2,
       PC_ALUNO_NIVEL_3_LP AS pc_nivel_3, PC_ALUNO_NIVEL_4_LP AS pc_nivel_4, PC_ALUNO_NIVEL_5_LP AS pc_nivel_5,
       PC_ALUNO_NIVEL_6_LP AS pc_nivel_6, PC_ALUNO_NIVEL_7_LP AS pc_nivel_7, PC_ALUNO_NIVEL_8_LP AS pc_nivel_8
FROM assessment_municipal
WHERE CO_MUNICIPIO IS NOT NULL
),
lines AS (SELECT * FROM s WHERE (coalesce(in_fund_ai, 0) = 1 OR coalesce(qt_mat_fund_ai, 0) > 0)),
lost AS (SELECT * FROM lines WHERE co_municipio IS NULL
         OR co_municipio NOT IN (SELECT co_municipio FROM a WHERE id_tipo_rede = 3 AND co_municipio IS NOT NULL))
SELECT co_municipio, count(*) AS n_lines, count(DISTINCT co_entidade) AS n_schools FROM lost GROUP BY co_municipio
