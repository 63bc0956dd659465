"""Rule-based quality filtering with limits learned from each language and source.

Fixed cutoffs misjudge corpora whose languages and sources differ.  Here every
(language, source) group gets its own limits, read from quantile sketches of the
group's document measures.  The sketches merge, so a group of any size costs a
fixed amount of memory per task, and a group that holds most rows is summarized
where its rows lie before anything is shuffled.

A document fails if it is too short, if repeated passages make up too much of
it, or if one of its shares lies far outside what is usual in its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import SPACE_RUN, SPACES, bind, broadcast_below, row_hash, saved, unused_name, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Shares that mean the same in every language; scripts differ in marks and word length.
IN_ANY_LANGUAGE = ("symbol_share", "dup_line_share")
#: A group of so many rows takes half of its limits from the group above it.
HALF = 30


@dataclass(frozen=True)
class Rules:
    """Cutoffs that hold everywhere, and how far a share may leave its group's median.

    ``margins`` are the least distances allowed above the median; a group whose
    lower half spreads widely allows ``spread`` times that spread instead.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    spread: float = 6.0
    symbol_share: float = 0.08
    mark_share: float = 0.12
    dup_line_share: float = 0.5
    word_length: float = 6.0

    @property
    def margins(self) -> dict[str, float]:
        return {
            "symbol_share": self.symbol_share,
            "mark_share": self.mark_share,
            "dup_line_share": self.dup_line_share,
            "word_length": self.word_length,
        }


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of eight words found at least twice."""
    last = F.size(hashes) - WINDOW
    windows = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.coalesce(F.least(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        found = F.filter(ordered, lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            bind(bind(placed, repeats), covered)
        )

    return bind(windows, count)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, a struct of the counts and shares that the rules judge.

    A NULL or blank text has no words and zeros everywhere.  A column already
    called ``measures`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hold = unused_name(documents, "held_words")
    hashes = unused_name(documents, "held_hashes")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    count = lambda c: c.cast("bigint")
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    counted = (
        documents.withColumn(hold, words(F.col(text)))
        .withColumn(hashes, F.transform(hold, lambda w: F.xxhash64(w)))
        .withColumn(
            "measures",
            F.struct(
                count(F.size(hold)).alias("n_words"),
                count(F.char_length(F.regexp_replace(body, SPACE_RUN, ""))).alias("word_chars"),
                count(F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).alias("n_symbols"),
                count(F.regexp_count(body, F.lit("[^\\p{L}\\p{N}\\s]"))).alias("n_marks"),
                bind(lines, lambda found: count(F.size(found) - F.size(F.array_distinct(found)))).alias("n_dup_lines"),
                count(F.size(lines)).alias("n_lines"),
                count(_repeated_words(F.col(hashes))).alias("n_repeat_words"),
            ),
        )
        .drop(hold, hashes)
    )
    m = F.col("measures")
    return counted.withColumn(
        "measures",
        m.withField("symbol_share", share(m["n_symbols"], m["word_chars"]))
        .withField("mark_share", share(m["n_marks"], m["word_chars"]))
        .withField("dup_line_share", share(m["n_dup_lines"], m["n_lines"]))
        .withField("word_length", share(m["word_chars"], m["n_words"])),
    )


def base_failed(rules: Rules) -> Column:
    m = F.col("measures")
    return (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])


def group_limits(measured: DataFrame, rules: Rules, language: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source with the highest value that each share may take.

    The limit is the median plus a margin, or plus ``spread`` times the distance
    from the tenth percentile to the median where that is more.  Junk raises the
    upper quantiles of a group, not these.  Rows that fail the fixed rules don't count.

    Few rows say little about what is usual, so small groups lean on the limits of
    their language, and small languages on those of all rows.  A source whose median
    is beyond its language's limit is mostly junk and gets the language's limit.
    """
    quantiles = {
        name: F.percentile_approx(F.col("measures")[name], [0.1, 0.5], F.lit(2000)).alias(name) for name in rules.margins
    }
    levels = saved(
        measured.filter(~base_failed(rules))
        .rollup(F.col(language).alias("limit_language"), F.col(source).alias("limit_source"))
        .agg(F.grouping_id().alias("level"), F.count("*").alias("rows"), *quantiles.values())
    )
    own = {
        name: F.col(name)[1] + F.greatest(F.lit(margin), rules.spread * (F.col(name)[1] - F.col(name)[0]))
        for name, margin in rules.margins.items()
    }
    lean = lambda limit, above: (F.col("rows") * limit + HALF * above) / (F.col("rows") + HALF)
    limits = lambda of: F.struct(*(limit.alias(name) for name, limit in of.items()))

    everything = levels.filter("level = 3").select(limits(own).alias("above"))
    languages = levels.filter("level = 1").crossJoin(F.broadcast(everything)).select(
        F.col("limit_language").alias("of_language"),
        limits({n: lean(x, F.col("above")[n]) if n in IN_ANY_LANGUAGE else x for n, x in own.items()}).alias("above"),
    )
    above = lambda name: F.col("above")[name]
    capped = {n: F.when(F.col(n)[1] > above(n), above(n)).otherwise(lean(x, above(n))) for n, x in own.items()}
    return (
        levels.filter("level = 0")
        .join(F.broadcast(languages), F.col("limit_language").eqNullSafe(F.col("of_language")))
        .select("limit_language", "limit_source", limits(capped).alias("limits"))
    )


def judge(measured: DataFrame, limits: DataFrame, rules: Rules, language: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    within = F.lit(True)
    for name in rules.margins:
        within &= F.coalesce(F.col("measures")[name] <= F.col("limits")[name], F.lit(True))
    same_group = F.col(language).eqNullSafe(F.col("limit_language")) & F.col(source).eqNullSafe(F.col("limit_source"))
    return (
        measured.drop("base_failed", "kept", "limits")
        .join(limits, same_group, "left")
        .withColumn("base_failed", base_failed(rules))
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("limit_language", "limit_source", "limits")
    )


def quality_verdicts(documents: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """Every document without its text, with ``measures``, ``base_failed`` and ``kept``.

    Texts are read once; the measures are saved, sketched and then judged.  NULL
    languages and sources form groups of their own, equal rows get equal
    verdicts, and an empty table gives an empty result.
    """
    measured = saved(measure(documents, text).drop(text))
    return judge(measured, broadcast_below(saved(group_limits(measured, rules))), rules)


def keep_good_documents(documents: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """The documents that pass, with the columns they came with.

    Rejected rows are told by a hash of the whole row, so NULL or repeated ids do no harm.
    """
    row = unused_name(documents, "row_hash")
    marked = documents.withColumn(row, row_hash(documents))
    rejected = quality_verdicts(marked, rules, text).filter(~F.col("kept")).select(row).distinct()
    return marked.join(broadcast_below(saved(rejected)), row, "left_anti").drop(row)
