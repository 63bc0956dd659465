-- The first five municipal assessment rows by municipality, network and year (NULLs last).
SELECT CAST(row_number() OVER (ORDER BY CO_MUNICIPIO ASC NULLS LAST, ID_TIPO_REDE ASC NULLS LAST, NU_ANO_AVALIACAO ASC NULLS LAST) AS INTEGER) AS position, *
FROM (SELECT * FROM assessment_municipal
      ORDER BY CO_MUNICIPIO ASC NULLS LAST, ID_TIPO_REDE ASC NULLS LAST, NU_ANO_AVALIACAO ASC NULLS LAST LIMIT 5)
