"""Silver layer: the five cleaned and typed tables of the literacy lake.

Each function takes the Bronze table as delivered and returns the Silver
DataFrame; nothing is collected and each is one filter plus one projection, so
the Parquet scan reads only the columns named here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.cleaning import ColumnSpec, conform, drop_header_rows, require

LEVELS = range(9)

# Proficiency-level columns: Bronze name -> Silver name.
LEVEL_COLUMNS = {f"PC_ALUNO_NIVEL_{i}_LP": f"pc_nivel_{i}" for i in LEVELS}

ASSESSMENT_MUNICIPAL_SPECS = [
    ColumnSpec("NU_ANO_AVALIACAO", "nu_ano_avaliacao", "long"),
    ColumnSpec("CO_UF", "co_uf", "long"),
    ColumnSpec("SG_UF", "sg_uf", "string"),
    ColumnSpec("CO_MUNICIPIO", "co_municipio", "long"),
    ColumnSpec("NO_MUNICIPIO", "no_municipio", "string"),
    ColumnSpec("TP_SERIE", "tp_serie", "long"),
    ColumnSpec("ID_TIPO_REDE", "id_tipo_rede", "long"),
    ColumnSpec("PC_ALUNO_ALFABETIZADO", "pc_aluno_alfabetizado", "double"),
    ColumnSpec("VL_MEDIA_LP", "vl_media_lp", "double"),
    *[ColumnSpec(src, dst, "double") for src, dst in LEVEL_COLUMNS.items()],
]

ASSESSMENT_STATE_SPECS = [
    s for s in ASSESSMENT_MUNICIPAL_SPECS if s.name not in ("co_municipio", "no_municipio")
]


def silver_assessment_municipality(bronze: DataFrame) -> DataFrame:
    """Municipal results: rows without a municipality code are dropped; every
    other row is kept as is (repeats, second years, results above 100)."""
    return conform(require(bronze, ["CO_MUNICIPIO"]), ASSESSMENT_MUNICIPAL_SPECS)


def silver_assessment_state(bronze: DataFrame) -> DataFrame:
    """State results: rows without a state code are dropped."""
    return conform(require(bronze, ["CO_UF"]), ASSESSMENT_STATE_SPECS)


def _f(i: int) -> str:
    return f"string_field_{i}"


YEARS_RESULT = (2023, 2024, 2025)
YEARS_TARGET = tuple(range(2024, 2031))

TARGETS_MUNICIPAL_SPECS = [
    ColumnSpec(_f(1), "co_uf", "int_text"),
    ColumnSpec(_f(2), "sg_uf"),
    ColumnSpec(_f(3), "co_municipio", "int_text"),
    ColumnSpec(_f(4), "no_municipio"),
    ColumnSpec(_f(5), "tp_rede"),
    *[ColumnSpec(_f(6 + i), f"pc_alfabetizado_{y}", "decimal_text") for i, y in enumerate(YEARS_RESULT)],
    *[ColumnSpec(_f(9 + i), f"meta_{y}", "decimal_text") for i, y in enumerate(YEARS_TARGET)],
    ColumnSpec(_f(16), "co_nivel_alfabetizacao", "int_text"),
    ColumnSpec(_f(17), "pc_participacao", "decimal_text"),
]

TARGETS_STATE_SPECS = [
    ColumnSpec(_f(1), "co_uf", "int_text"),
    ColumnSpec(_f(2), "sg_uf"),
    ColumnSpec(_f(3), "no_uf"),
    ColumnSpec(_f(4), "tp_rede"),
    *[ColumnSpec(_f(5 + i), f"pc_alfabetizado_{y}", "decimal_text") for i, y in enumerate(YEARS_RESULT)],
    *[ColumnSpec(_f(8 + i), f"meta_{y}", "decimal_text") for i, y in enumerate(YEARS_TARGET)],
    ColumnSpec(_f(15), "ds_nivel_alfabetizacao"),
]

# Title-row markers of the target spreadsheets: the year column holds 'ANO' on
# the column-title line; the state sheet has a second title line whose key
# column holds 'CÓDIGO UF'.
TITLE_MARKER_YEAR = "ANO"
TITLE_MARKER_STATE_KEY = "CÓDIGO UF"

TARGETS_MUNICIPAL_KEY = _f(3)
TARGETS_STATE_KEY = _f(1)


def targets_municipal_kept(bronze: DataFrame) -> DataFrame:
    """Lines of the municipal sheet that cleaning keeps (titles, totals and
    blank-key lines removed; text compared untrimmed)."""
    return drop_header_rows(bronze, {_f(0): [TITLE_MARKER_YEAR]}, required=[TARGETS_MUNICIPAL_KEY])


def targets_state_kept(bronze: DataFrame) -> DataFrame:
    """Lines of the state sheet that cleaning keeps (both title lines and the
    national total removed)."""
    return drop_header_rows(
        bronze,
        {_f(0): [TITLE_MARKER_YEAR], TARGETS_STATE_KEY: [TITLE_MARKER_STATE_KEY]},
        required=[TARGETS_STATE_KEY],
    )


def silver_targets_municipality(bronze: DataFrame) -> DataFrame:
    """Positional municipal target sheet -> typed rows; decimal commas parsed,
    unparsable values NULL, rows kept (a key such as 'abc' becomes NULL)."""
    return conform(targets_municipal_kept(bronze), TARGETS_MUNICIPAL_SPECS)


def silver_targets_state(bronze: DataFrame) -> DataFrame:
    """Positional state target sheet -> typed rows; network label and level
    description kept as text."""
    return conform(targets_state_kept(bronze), TARGETS_STATE_SPECS)


# Census columns kept in Silver: Bronze name -> Silver name, in output order.
SCHOOL_IDENTITY = [
    "NU_ANO_CENSO", "NO_REGIAO", "CO_REGIAO", "NO_UF", "SG_UF", "CO_UF",
    "NO_MUNICIPIO", "CO_MUNICIPIO", "NO_ENTIDADE", "CO_ENTIDADE",
]
SCHOOL_CATEGORIES = ["TP_DEPENDENCIA", "TP_LOCALIZACAO", "TP_LOCALIZACAO_DIFERENCIADA", "TP_SITUACAO_FUNCIONAMENTO"]
SCHOOL_COUNTS = [
    "QT_MAT_BAS", "QT_MAT_FUND", "QT_MAT_FUND_AI",
    "QT_MAT_FUND_AI_1", "QT_MAT_FUND_AI_2", "QT_MAT_FUND_AI_3", "QT_MAT_FUND_AI_4", "QT_MAT_FUND_AI_5",
    "QT_TUR_BAS", "QT_TUR_FUND_AI", "QT_DOC_BAS", "QT_DOC_FUND_AI",
]
SCHOOL_FLAGS = {
    "IN_AGUA_POTAVEL": "in_agua_potavel",
    "IN_ENERGIA_REDE_PUBLICA": "in_energia_rede_publica",
    "IN_ESGOTO_REDE_PUBLICA": "in_esgoto_rede_publica",
    "IN_BANHEIRO": "in_banheiro",
    "IN_BIBLIOTECA": "in_biblioteca",
    "IN_LABORATORIO_INFORMATICA": "in_lab_informatica",
    "IN_INTERNET": "in_internet",
    "IN_ALIMENTACAO": "in_alimentacao",
    "IN_ACESSIBILIDADE_INEXISTENTE": "in_acessibilidade_inexistente",
    "IN_INF": "in_infantil",
    "IN_FUND_AI": "in_fund_ai",
    "IN_REGULAR": "in_regular",
    "IN_EJA": "in_eja",
}
SCHOOL_TEXT = {"NO_REGIAO", "NO_UF", "SG_UF", "NO_MUNICIPIO", "NO_ENTIDADE"}


def school_specs() -> list[ColumnSpec]:
    specs = []
    for c in SCHOOL_IDENTITY + SCHOOL_CATEGORIES + SCHOOL_COUNTS:
        specs.append(ColumnSpec(c, c.lower(), "string" if c in SCHOOL_TEXT else "long"))
    specs += [ColumnSpec(src, dst, "long") for src, dst in SCHOOL_FLAGS.items()]
    return specs


def silver_schools(bronze: DataFrame) -> DataFrame:
    """School census -> the 39 columns the indicators need; lines without a
    school code dropped, repeats and conflicting versions kept, operating
    status not filtered."""
    return conform(require(bronze, ["CO_ENTIDADE"]), school_specs())


SILVER_TABLES = {
    "aeeb_municipio": ("assessment_municipal", silver_assessment_municipality),
    "aeeb_estado": ("assessment_state", silver_assessment_state),
    "metas_municipios": ("target_sheet_municipal", silver_targets_municipality),
    "metas_ufs": ("target_sheet_state", silver_targets_state),
    "censo_escola": ("school_census", silver_schools),
}

__all__ = [
    "silver_assessment_municipality", "silver_assessment_state", "silver_targets_municipality",
    "silver_targets_state", "silver_schools", "SILVER_TABLES",
]
