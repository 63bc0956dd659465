-- Per state and urban/rural location: lines, distinct schools and facility shares.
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
)
SELECT co_uf, tp_localizacao, count(*) AS n_lines, count(DISTINCT co_entidade) AS n_schools,
  round((avg(CAST(coalesce(in_internet, 0) AS DOUBLE))) * 10000) / 10000 + 0.0 AS pct_internet,
  round((avg(CAST(coalesce(in_biblioteca, 0) AS DOUBLE))) * 10000) / 10000 + 0.0 AS pct_biblioteca,
  round((avg(CAST(coalesce(in_lab_informatica, 0) AS DOUBLE))) * 10000) / 10000 + 0.0 AS pct_lab_info,
  round((avg(CAST(coalesce(in_agua_potavel, 0) AS DOUBLE))) * 10000) / 10000 + 0.0 AS pct_agua_potavel,
  round((avg(CAST(coalesce(in_energia_rede_publica, 0) AS DOUBLE))) * 10000) / 10000 + 0.0 AS pct_energia
FROM s GROUP BY co_uf, tp_localizacao
