-- Early-years school context per municipality: distinct schools, line counts, sums with NULL as 0, 0-1 shares to 4 places.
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
