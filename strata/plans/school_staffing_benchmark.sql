-- Pupils per class and per teacher of each school beside schools of its state, network and location.
WITH lines AS (
  SELECT CO_UF AS co_uf, TP_DEPENDENCIA AS tp_dependencia, TP_LOCALIZACAO AS tp_localizacao, CO_ENTIDADE AS co_entidade,
    CAST(QT_MAT_FUND_AI AS DOUBLE) AS pupils, CAST(QT_TUR_FUND_AI AS DOUBLE) AS classes, CAST(QT_DOC_FUND_AI AS DOUBLE) AS teachers
  FROM school_census
  WHERE CO_ENTIDADE IS NOT NULL AND QT_MAT_FUND_AI > 0 AND QT_TUR_FUND_AI > 0 AND QT_DOC_FUND_AI > 0
), schools AS (
  SELECT *, pupils / classes AS per_class, pupils / teachers AS per_teacher
  FROM lines
  QUALIFY row_number() OVER (PARTITION BY co_uf, tp_dependencia, tp_localizacao, co_entidade ORDER BY pupils DESC, classes DESC, teachers DESC) = 1
), ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY co_uf, tp_dependencia, tp_localizacao) AS n,
    rank() OVER (PARTITION BY co_uf, tp_dependencia, tp_localizacao ORDER BY per_class) - 1 AS less_full,
    row_number() OVER (PARTITION BY co_uf, tp_dependencia, tp_localizacao ORDER BY per_class) AS class_place,
    row_number() OVER (PARTITION BY co_uf, tp_dependencia, tp_localizacao ORDER BY per_teacher) AS teacher_place
  FROM schools
), middles AS (
  SELECT co_uf, tp_dependencia, tp_localizacao,
    0.5::DOUBLE * max(per_class) FILTER (class_place = (n + 1) // 2) + 0.5::DOUBLE * max(per_class) FILTER (class_place = n // 2 + 1) AS median_per_class,
    0.5::DOUBLE * max(per_teacher) FILTER (teacher_place = (n + 1) // 2) + 0.5::DOUBLE * max(per_teacher) FILTER (teacher_place = n // 2 + 1) AS median_per_teacher
  FROM ranked
  GROUP BY ALL
)
SELECT co_uf, tp_dependencia, tp_localizacao, co_entidade, per_class AS pupils_per_class, per_teacher AS pupils_per_teacher,
  n AS n_schools, median_per_class, median_per_teacher, 100.0::DOUBLE * less_full / n AS pct_less_full
FROM ranked JOIN middles USING (co_uf, tp_dependencia, tp_localizacao)
