"""Reports over the Silver and Gold tables: long-format trajectories, trend
projections, network pivots, facility shares and approximate statistics for
very large tables.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.expressions import delta, ratio, round_to
from strata.functions.measures import EXACT_SUM_TYPE, flag_share, mean, total
from strata.operators.cleaning import require, segment
from strata.plans.gold import DEPENDENCY, NETWORK_PUBLIC, TARGET_LABEL_MUNICIPAL, early_years_schools

RESULT_YEARS = (2023, 2024, 2025)
TARGET_YEARS = tuple(range(2024, 2031))
# Census dependency codes of public schools: federal, state, municipal.
PUBLIC_DEPENDENCIES = (1, 2, 3)
# Relative standard error asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.02
# Rank accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 1000

# Proficiency from which a pupil counts as literate.
LITERATE_SCORE = 743


def target_trajectory_long(targets_silver: DataFrame) -> DataFrame:
    """One row per (target line, year, kind) with a non-NULL value."""
    points = [
        F.struct(F.lit(y).cast("int").alias("year"), F.lit("result").alias("kind"), F.col(f"pc_alfabetizado_{y}").alias("value"))
        for y in RESULT_YEARS
    ] + [
        F.struct(F.lit(y).cast("int").alias("year"), F.lit("target").alias("kind"), F.col(f"meta_{y}").alias("value"))
        for y in TARGET_YEARS
    ]
    long = require(targets_silver, ["co_municipio"]).select("co_uf", "co_municipio", "tp_rede", F.inline(F.array(*points)))
    return long.where(F.col("value").isNotNull())


def _sum(terms: list[Column]) -> Column:
    return reduce(operator.add, terms)


def _least_squares(points: list[tuple[int, Column]]) -> tuple[Column, Column, Column]:
    """Closed-form least-squares line through a row's non-NULL (x, y) points.

    Returns the number of points, the slope (NULL with fewer than two points)
    and the mean point (x̄, ȳ) the line passes through.  Spark may divide before it
    looks at the number of points, so a division by zero gives NULL.
    """
    pts = [(F.lit(float(x)), y, y.isNotNull()) for x, y in points]
    n = _sum([F.when(has, F.lit(1)).otherwise(F.lit(0)) for _, _, has in pts])
    xbar = F.try_divide(_sum([F.when(has, x).otherwise(F.lit(0.0)) for x, _, has in pts]), n)
    ybar = F.try_divide(_sum([F.coalesce(y, F.lit(0.0)) for _, y, _ in pts]), n)
    sxy = _sum([F.when(has, (x - xbar) * (y - ybar)).otherwise(F.lit(0.0)) for x, y, has in pts])
    sxx = _sum([F.when(has, (x - xbar) * (x - xbar)).otherwise(F.lit(0.0)) for x, _, has in pts])
    return n, F.when(n >= 2, F.try_divide(sxy, sxx)), F.struct(xbar.alias("x"), ybar.alias("y"))


def _projection(rows: DataFrame, ids: list[str], horizon: int) -> DataFrame:
    n, slope, centre = _least_squares([(y, F.col(f"pc_alfabetizado_{y}")) for y in RESULT_YEARS])
    fitted = rows.select(
        *ids, F.col(f"meta_{horizon}").alias("meta_2030"),
        n.cast("int").alias("n_points"), slope.alias("slope"), centre.alias("_c"),
    )
    projected = F.col("_c.y") + F.col("slope") * (F.lit(float(horizon)) - F.col("_c.x"))
    return fitted.select(
        *ids, "n_points", "slope",
        F.when(F.col("slope").isNotNull(), projected).alias("projected_2030"),
        "meta_2030",
    ).withColumn("at_risk", F.col("projected_2030") < F.col("meta_2030"))


def target_risk_projection(targets_silver: DataFrame, horizon: int = 2030) -> DataFrame:
    """Least-squares trend of the 2023-2025 results projected to ``horizon``;
    at risk when the projection falls short of that year's target."""
    rows = require(segment(targets_silver, "tp_rede", TARGET_LABEL_MUNICIPAL), ["co_municipio"]).distinct()
    return _projection(rows, ["co_municipio"], horizon)


def state_target_risk_projection(resolved_state_targets: DataFrame, horizon: int = 2030) -> DataFrame:
    """The same projection for each state's resolved public-network targets."""
    return _projection(resolved_state_targets, ["co_uf", "no_uf"], horizon)


def _network_pivot(assessment_silver: DataFrame, key: str, labels: list[str]) -> DataFrame:
    pc = F.col("pc_aluno_alfabetizado")
    net = F.col("id_tipo_rede")
    out = assessment_silver.groupBy(key).agg(
        *[F.min(c).alias(c) for c in labels],
        *[mean(F.when(net == k, pc), digits=None).alias(f"pc_rede_{k}") for k in (2, 3, 5)],
    )
    return out.withColumn("diff_municipal_public", delta("pc_rede_3", "pc_rede_5"))


def state_network_results_pivot(state_assessment_silver: DataFrame) -> DataFrame:
    """Per state: state (2), municipal (3) and all-public (5) network results
    side by side (mean of the non-NULL results), and municipal minus public."""
    return _network_pivot(state_assessment_silver, "co_uf", ["sg_uf"])


def municipal_network_results_pivot(assessment_silver: DataFrame) -> DataFrame:
    """Per municipality: state, municipal and all-public network results side
    by side (mean of the non-NULL results over its rows), and municipal minus
    public, to see where municipal schools trail the public average."""
    return _network_pivot(assessment_silver, "co_municipio", ["co_uf", "sg_uf", "no_municipio"])


def school_facilities_by_state_location(schools_silver: DataFrame) -> DataFrame:
    """Per (state, urban/rural location): lines, distinct schools and facility shares (0-1)."""
    return schools_silver.groupBy("co_uf", "tp_localizacao").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("co_entidade").alias("n_schools"),
        flag_share("in_internet").alias("pct_internet"),
        flag_share("in_biblioteca").alias("pct_biblioteca"),
        flag_share("in_lab_informatica").alias("pct_lab_info"),
        flag_share("in_agua_potavel").alias("pct_agua_potavel"),
        flag_share("in_energia_rede_publica").alias("pct_energia"),
    )


def school_resources_by_state_network(schools_silver: DataFrame) -> DataFrame:
    """Per (state, school network): early-years schools, their early-years
    enrolment, teachers and classes (NULL as 0), pupils per teacher and per
    class, and the internet share, to compare how networks are resourced."""
    lines = early_years_schools(schools_silver, "co_uf")
    agg = lines.groupBy("co_uf", "tp_dependencia").agg(
        F.count_distinct("co_entidade").alias("n_schools"),
        total("qt_mat_fund_ai").alias("total_mat_fund_ai"),
        total("qt_doc_fund_ai").alias("total_doc_fund_ai"),
        total("qt_tur_fund_ai").alias("total_tur_fund_ai"),
        flag_share("in_internet").alias("pct_internet"),
    )
    return agg.select(
        "co_uf", "tp_dependencia", "n_schools", "total_mat_fund_ai", "total_doc_fund_ai", "total_tur_fund_ai",
        ratio("total_mat_fund_ai", "total_doc_fund_ai").alias("alunos_por_docente"),
        ratio("total_mat_fund_ai", "total_tur_fund_ai").alias("alunos_por_turma"),
        "pct_internet",
    )


def school_staffing_benchmark(schools_silver: DataFrame) -> DataFrame:
    """Each school's early-years pupils per class and per teacher beside schools of the
    same state, network and location: their number, both exact medians, and the percent
    of them with strictly fewer pupils per class.

    A school listed more than once counts by its line with most pupils, then classes,
    then teachers.  Ranks come from the distinct ratios of a group, not from its rows."""
    group, measures = ["co_uf", "tp_dependencia", "tp_localizacao"], ["qt_mat_fund_ai", "qt_tur_fund_ai", "qt_doc_fund_ai"]
    pupils, classes, teachers = (F.col("line")[m].cast("double") for m in measures)
    schools = (
        schools_silver.where(reduce(operator.and_, (F.col(m) > 0 for m in measures)))
        .groupBy(*group, "co_entidade")
        .agg(F.max(F.struct(*measures)).alias("line"))
        .select(*group, "co_entidade", (pupils / classes).alias("pupils_per_class"), (pupils / teachers).alias("pupils_per_teacher"))
    )
    groups = schools.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.percentile("pupils_per_class", F.lit(0.5)).alias("median_per_class"),
        F.percentile("pupils_per_teacher", F.lit(0.5)).alias("median_per_teacher"),
    )
    earlier = Window.partitionBy(*group).orderBy("pupils_per_class").rowsBetween(Window.unboundedPreceding, -1)
    levels = schools.groupBy(*group, "pupils_per_class").agg(F.count(F.lit(1)).alias("n"))
    below = levels.select(*group, "pupils_per_class", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_less_full"))
    return schools.join(groups, group).join(below, [*group, "pupils_per_class"]).select(
        *group, "co_entidade", "pupils_per_class", "pupils_per_teacher", "n_schools", "median_per_class", "median_per_teacher",
        (100.0 * F.col("n_less_full") / F.col("n_schools")).alias("pct_less_full"),
    )


def second_grade_pupils(schools_silver: DataFrame, dependencies: tuple[int, ...]) -> DataFrame:
    """Second-grade pupils per municipality in schools of the given dependencies.

    A school on several census lines counts once, with its greatest value."""
    schools = (
        schools_silver.where(F.col("tp_dependencia").isin(*dependencies))
        .groupBy("co_municipio", "co_entidade")
        .agg(F.max(F.coalesce("qt_mat_fund_ai_2", F.lit(0))).alias("_pupils"))
    )
    return schools.groupBy("co_municipio").agg(F.sum("_pupils").cast("long").alias("pupils"))


def pupils_short_of_target(targets_silver: DataFrame, schools_silver: DataFrame) -> DataFrame:
    """Municipalities ranked by how many more second-grade pupils of their schools
    must become literate to reach the 2025 target, with the share of the national
    total that each rank and those above it make up.

    The ranking sorts one row per municipality, however many schools there are."""
    lines = require(segment(targets_silver, "tp_rede", TARGET_LABEL_MUNICIPAL), ["co_municipio"])
    short = (F.col("meta_2025") - F.col("pc_alfabetizado_2025")) / F.lit(100.0) * F.col("pupils")
    best = (
        lines.join(second_grade_pupils(schools_silver, (DEPENDENCY["qtd_escolas_municipais"],)), "co_municipio")
        .select(
            "co_municipio", "pupils",
            F.struct(
                round_to(short, 4).alias("pupils_short"),
                delta("pc_alfabetizado_2025", "meta_2025").alias("gap_meta_2025"),
                delta("pc_alfabetizado_2025", "pc_alfabetizado_2023").alias("evolucao_2023_2025"),
            ).alias("_line"),
        )
        .where("_line.pupils_short > 0")
        .groupBy("co_municipio", "pupils")
        .agg(F.max("_line").alias("_line"))
        .select("co_municipio", "pupils", "_line.*")
    )
    ranking = Window.orderBy(F.desc("pupils_short"), "co_municipio").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = F.sum(F.col("pupils_short").cast("decimal(28,4)"))
    return best.select(
        F.row_number().over(ranking).cast("long").alias("rank"), "co_municipio", "pupils", "pupils_short",
        (summed.over(ranking).cast("double") / summed.over(Window.partitionBy()).cast("double")).alias("cumulative_share"),
        "gap_meta_2025", "evolucao_2023_2025",
    )


def state_result_reconciliation(
    state_silver: DataFrame, municipal_silver: DataFrame, schools_silver: DataFrame
) -> DataFrame:
    """Each published public-network state result beside the one that its
    municipalities give, weighted by the second-grade pupils of their public schools.

    A municipality's result is the mean of its different values between 0 and 100."""
    place = ["co_uf", "nu_ano_avaliacao"]
    result = F.col("pc_aluno_alfabetizado")
    results = (
        segment(municipal_silver, "id_tipo_rede", NETWORK_PUBLIC).where(result.between(0, 100))
        .select(*place, "co_municipio", result).distinct()
        .groupBy(*place, "co_municipio").agg(mean(result, digits=None).alias("_result"))
    )
    weighed = results.join(second_grade_pupils(schools_silver, PUBLIC_DEPENDENCIES).where("pupils > 0"), "co_municipio")
    rebuilt = weighed.groupBy(*place).agg(
        F.sum((F.col("_result") * F.col("pupils")).cast(EXACT_SUM_TYPE)).cast("double").alias("_sum"),
        F.count(F.lit(1)).alias("_municipalities"),
        F.sum("pupils").alias("_pupils"),
    )
    published = segment(state_silver, "id_tipo_rede", NETWORK_PUBLIC).select(*place, result.alias("published_pc"))
    return published.join(rebuilt, place, "left").withColumn("rebuilt_pc", F.col("_sum") / F.col("_pupils")).select(
        *place, "published_pc", "rebuilt_pc", (F.col("rebuilt_pc") - F.col("published_pc")).alias("diff"),
        F.coalesce("_municipalities", F.lit(0)).cast("long").alias("n_municipalities"),
        F.coalesce("_pupils", F.lit(0)).cast("long").alias("n_pupils"),
    )


def approx_distinct_schools_by_municipality(census: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact line count and sketched distinct-school count per municipality.

    The HyperLogLog++ state per group is fixed-size and merges map-side, so a
    metropolis holding a large share of all lines costs no more than any other
    group.  The estimate is clamped to [1, lines].
    """
    lines = require(census, ["CO_ENTIDADE", "CO_MUNICIPIO"])
    agg = lines.groupBy(F.col("CO_MUNICIPIO").alias("co_municipio")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("CO_ENTIDADE", rsd).alias("_approx"),
    )
    return agg.select(
        "co_municipio", "n_lines",
        F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("n_lines")).cast("long").alias("approx_schools"),
    )


def approx_literacy_quantiles_by_state(municipal_gold: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketch, mergeable) of the
    municipal assessment result per state, with the exact count."""
    v = F.col("pc_alfabetizado_aeeb_2025")
    q = municipal_gold.where(v.isNotNull()).groupBy("co_uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("co_uf", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


__all__ = [
    "target_trajectory_long", "target_risk_projection", "state_target_risk_projection", "state_network_results_pivot", "municipal_network_results_pivot",
    "school_facilities_by_state_location", "school_resources_by_state_network", "pupils_short_of_target", "state_result_reconciliation", "approx_distinct_schools_by_municipality",
    "approx_literacy_quantiles_by_state",
]


def results_from_pupils(pupils: DataFrame) -> DataFrame:
    """Municipal literacy results per network, rebuilt from the results of single pupils.

    ``pupils`` has ``co_municipio``, ``tp_dependencia`` (of the school), ``co_entidade``,
    ``nu_aluno`` (unique within a school) and ``vl_proficiencia``, NULL for absent pupils.
    Networks are 2 state, 3 municipal and 5 all public schools.  A pupil delivered several
    times counts once.  Pupils are told apart before they are counted per municipality, so
    those of a large city spread over many tasks."""
    own, public = F.col("tp_dependencia").cast("bigint"), F.lit(5).cast("bigint")
    network = F.explode(F.when(own.isin(2, 3), F.array(own, public)).otherwise(F.array(public)))
    row = ["co_municipio", "id_tipo_rede"]
    once = (
        pupils.select("co_municipio", network.alias("id_tipo_rede"), "co_entidade", "nu_aluno", "vl_proficiencia")
        .groupBy(*row, "co_entidade", "nu_aluno")
        .agg(F.max("vl_proficiencia").alias("score"))
    )
    tested = F.nullif(F.count("score"), F.lit(0))
    return once.groupBy(*row).agg(
        F.count(F.lit(1)).alias("n_pupils"),
        F.count("score").alias("n_tested"),
        (100.0 * F.count_if(F.col("score") >= LITERATE_SCORE) / tested).alias("pc_aluno_alfabetizado"),
        (F.sum("score").cast("double") / tested).alias("vl_media_lp"),
    )
