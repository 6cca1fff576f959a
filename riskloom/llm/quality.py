"""Quality rules whose cutoffs keep the risk of rejecting good text in check.

Fixed rules reject texts that are too short or that repeat themselves.  Beyond
them, cutoffs on measures such as the share of symbols are chosen from labelled
texts: in each stratum only cutoffs are taken for which an exact binomial test
shows that all of them together lose at most a small share of good texts.  The
level of the tests is shared so that the guarantee holds for all strata at once.

Everything here is built of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import bound
from riskloom.session import cut_lineage

SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WINDOW = 8

#: Measures by which a text can be rejected; more is worse in each of them.
MEASURES = ("symbol_share", "shout_share", "repeat_share", "dup_line_share")
#: Cutoffs tried, from the strictest to the most lenient.
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)


def repeated_words(windows: Column) -> Column:
    """Number of words that lie in a window found twice or more.

    ``windows`` has a hash for each window, by its first word.  Equal ones are
    neighbours after sorting; the words that the repeated windows cover are
    counted from the distances between their starts.
    """
    numbered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        found = F.transform(s, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
        return F.array_sort(F.filter(found, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return bound(numbered, lambda s: bound(starts(s), covered))


def measure(docs: DataFrame) -> DataFrame:
    """Add the base counts of ``text`` to ``docs``; a null text has no words.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in windows of
    eight that occur twice or more) and n_shouts (capital letters and
    exclamation marks beyond the first letter of words).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    parts = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_CLASS + "+"))
    hashes = F.transform(parts, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.when(F.size(h) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))).otherwise(
            F.array().cast("array<long>")
        )

    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.select(
        "*",
        F.length(F.regexp_replace(text, SPACE_CLASS + "+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}(?<=\p{L}\p{Lu})|!")).cast("long").alias("n_shouts"),
        bound(hashes, lambda h: F.struct(F.size(h).cast("long").alias("n"), windows(h).alias("windows"))).alias("_hashed"),
    )
    repeats = bound(
        F.col("_hashed.windows"),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeated_words(w)),
    )
    return counted.withColumns({"n_words": F.col("_hashed.n"), "n_repeat_words": repeats.cast("long")}).drop("_hashed")


def base_failed() -> Column:
    """True for texts that are too short, or repeat over 30 % of their words."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the measures that cutoffs apply to, each relative to the text's size."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return measured.withColumns(
        {
            "symbol_share": F.col("n_symbols") / chars,
            "shout_share": F.col("n_shouts") / chars,
            "repeat_share": F.col("n_repeat_words") / words,
            "dup_line_share": F.col("n_dup_lines") / words,
        }
    )


def log_gamma(x: Column) -> Column:
    """The logarithm of the gamma function for x >= 1, by Stirling's series at x + 8."""
    shift = F.lit(0.0)
    for i in range(8):
        shift = shift + F.log(x + i)
    y = x + 8
    rest = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5))) - 1 / (1680 * F.pow(y, F.lit(7)))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + rest - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k up to n * p.

    Terms are added from k downwards, where they shrink; those left out after
    12 standard deviations are below double precision.
    """
    term = F.exp(log_gamma(n + 1.0) - log_gamma(k + 1.0) - log_gamma(n - k + 1.0) + k * math.log(p) + (n - k) * math.log1p(-p))
    last = F.greatest(k - F.ceil(12 * F.sqrt(n * p)) - 60, F.lit(0))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def lower(acc: Column, i: Column) -> Column:
        # From the term of i to that of i - 1.
        next_term = acc["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(next_term.alias("term"), (acc["total"] + next_term).alias("total"))

    down = F.when(k > last, F.sequence(k, last + 1, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    return term * F.aggregate(down, start, lower, lambda acc: acc["total"])


def controlled_cutoffs(labelled: DataFrame, stratum: str, max_loss: float = 0.04, level: float = 0.05) -> DataFrame:
    """A safe cutoff of each measure in each stratum, where there is one.

    ``labelled`` has the counts and measures, ``stratum`` and quality (1 for good).
    A text is rejected if a measure exceeds its cutoff; those that the base rules
    reject anyway aren't lost to cutoffs.  Measures are added in their
    fixed order, and what is tested is the share of good texts lost to all cutoffs
    so far: were it over ``max_loss``, losses as few as those seen would have a
    probability of at most the test's level.  Of the safe cutoffs the one with
    the fewest wrong verdicts on labelled texts is taken, of equals the strictest.

    A stricter cutoff never loses less.  So for given cutoffs of the measures
    before, an unsafe one can only pass if the most lenient unsafe one does, and
    each such choice counts as one test.  ``level`` is shared equally among strata
    and measures, and then among the choices that can come before a measure.
    """
    over = [F.when(base_failed(), 0).otherwise(sum((F.col(m) > c).cast("int") for c in CUTOFFS)).alias(f"_{m}") for m in MEASURES]
    graded = labelled.select(F.col(stratum).alias("stratum"), (F.col("quality") == 1).alias("good"), *over)
    # At most (cutoffs + 1) ^ measures rows for each stratum.
    alike = graded.groupBy("stratum", *(f"_{m}" for m in MEASURES)).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    row = F.struct(F.array(*(f"_{m}" for m in MEASURES)).alias("over"), "good", "bad")
    counts = alike.groupBy("stratum").agg(F.sum("good").alias("n"), F.collect_list(row).alias("rows")).where("n > 0")
    # One row for each stratum: the window over all of them is small.
    counts = counts.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(1))))
    n = F.col("n")

    def total(rows: Column, name: str) -> Column:
        return F.aggregate(rows, F.lit(0).cast("long"), lambda a, x: a + x[name])

    def add(state: Column, k: Column) -> Column:
        share = level / (F.col("strata") * len(MEASURES) * F.pow(F.lit(len(CUTOFFS) + 1.0), k))

        def outcome(i: Column) -> Column:
            left = F.filter(state["left"], lambda x: F.get(x["over"], k) <= i)
            return bound(left, lambda r: F.struct((n - total(r, "good")).alias("lost"), total(r, "bad").alias("missed"), i.alias("i")))

        def safe(t: Column) -> Column:
            return F.when(t["lost"] <= n * max_loss, binomial_tail(t["lost"], n, max_loss)).otherwise(1.0) <= share

        tried = F.filter(F.transform(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1)), outcome), safe)
        best = F.array_min(F.transform(tried, lambda t: F.struct((t["lost"] + t["missed"]).alias("wrong"), t["i"].alias("i"))))["i"]
        return bound(
            best,
            lambda b: F.struct(
                F.filter(state["left"], lambda x: b.isNull() | (F.get(x["over"], k) <= b)).alias("left"),
                F.concat(state["chosen"], F.array(b)).alias("chosen"),
            ),
        )

    start = F.struct(F.col("rows").alias("left"), F.array().cast("array<int>").alias("chosen"))
    chosen = F.aggregate(F.sequence(F.lit(0), F.lit(len(MEASURES) - 1)), start, add, lambda s: s["chosen"])
    found = counts.select("stratum", F.posexplode(chosen).alias("k", "i")).where("i is not null")
    return found.select("stratum", F.get(F.array(*map(F.lit, MEASURES)), "k").alias("measure"), F.get(F.array(*map(F.lit, CUTOFFS)), "i").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add base_failed, rejected_by (measures over their cutoff) and kept.

    Texts of a stratum without cutoffs are judged by the base rules alone.
    ``cutoffs`` has at most one row for each stratum and measure.
    """
    wide = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("_cutoffs"))
    over = F.array_compact(F.array(*(F.when(F.col(m) > F.col("_cutoffs")[m], F.lit(m)) for m in MEASURES)))
    joined = measured.join(F.broadcast(wide), measured[stratum].eqNullSafe(wide["stratum"]), "left").drop("stratum")
    judged = joined.withColumns({"base_failed": base_failed(), "rejected_by": over}).drop("_cutoffs")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with all counts and shares; columns of their names are replaced."""
    return with_shares(measure(docs.drop("quality", *MEASURES, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts")))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str, max_loss: float = 0.04, level: float = 0.05) -> DataFrame:
    """Judge every row of ``docs`` by the base rules and controlled cutoffs.

    ``labels`` has doc_id and quality; no measure or cutoff on offer was fitted
    on them, so all serve as the holdout.  Adds the counts and shares, base_failed,
    rejected_by and kept, and drops ``text``.  Null texts have no words and fail;
    rows with a null stratum form one of their own.  Repeated rows are judged
    alike.  The measures are computed once and kept in the checkpoint folder.
    """
    measured = cut_lineage(base_counts(docs).drop("text"))
    graded = labels.where("quality is not null").select("doc_id", "quality")
    cutoffs = controlled_cutoffs(measured.join(graded, "doc_id"), stratum, max_loss, level)
    return judge(measured, cutoffs, stratum)


def filter_rules(docs: DataFrame, labels: DataFrame, stratum: str, max_loss: float = 0.04, level: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that ``apply_rules`` would keep, with all their columns.

    Rows are stored in the checkpoint folder with their measures.  Filtering
    them before would have the measures computed anew for each condition.
    """
    graded = labels.where("quality is not null").select("doc_id", "quality")
    whole = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", stratum)
    measured = cut_lineage(base_counts(whole).drop("text"))
    cutoffs = controlled_cutoffs(measured.join(graded, "doc_id"), stratum, max_loss, level)
    return judge(measured, cutoffs, stratum).where("kept").select("_row.*")
