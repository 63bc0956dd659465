-- Early-years school context per state.
SELECT CO_UF AS co_uf,
  count(DISTINCT CO_ENTIDADE) AS qtd_escolas,
  count(*) FILTER (WHERE TP_DEPENDENCIA = 3) AS qtd_escolas_municipais,
  CAST(sum(coalesce(QT_MAT_FUND_AI, 0)) AS BIGINT) AS total_mat_fund_ai,
  CAST(sum(coalesce(QT_DOC_FUND_AI, 0)) AS BIGINT) AS total_doc_fund_ai,
  round(avg(CAST(coalesce(IN_INTERNET, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_com_internet,
  round(avg(CAST(coalesce(IN_BIBLIOTECA, 0) AS DOUBLE)) * 10000) / 10000 + 0.0 AS pct_escolas_com_biblioteca
FROM school_census
WHERE CO_ENTIDADE IS NOT NULL AND CO_UF IS NOT NULL
  AND (coalesce(IN_FUND_AI, 0) = 1 OR coalesce(QT_MAT_FUND_AI, 0) > 0)
GROUP BY CO_UF
