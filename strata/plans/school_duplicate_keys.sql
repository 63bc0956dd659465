-- School codes on more than one census line, with distinct versions over all columns.
WITH v AS (SELECT *, count(*) AS n FROM school_census WHERE CO_ENTIDADE IS NOT NULL GROUP BY ALL)
SELECT CO_ENTIDADE AS co_entidade, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM v GROUP BY CO_ENTIDADE HAVING sum(n) > 1
