"""Quality rules: text statistics, fixed limits and a learned decision list.

A decision list is an ordered list of rules, each a conjunction of thresholds
on text statistics. Sequential covering learns it from labelled documents: it
grows one rule at a time on two thirds of the rows that earlier rules left,
prunes the rule on the other third, and stops when a new rule is no longer
precise. Counting is done by Spark; the driver sees only histograms. The list
is applied as one conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelake.llm.frames import bind, stored, words_of

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Documents the learner fits on: those whose ids hash lowest among the labelled ones.
FIT_DOCUMENTS = 20_000
# Thresholds tried per statistic: its quantiles.
CUTS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
# A rule is kept if at least this share of the documents it rejects are bad,
# counted on rows that it was not grown on, and it catches this many there.
MIN_PRECISION = 0.98
MIN_CAUGHT = 5

FEATURES = ("mean_word", "symbol_rate", "bang_rate", "capital_rate", "distinct_share", "dup_line_share", "repeat_share", "pipe_rate")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    Windows are sorted by a 64-bit hash, which puts equal ones side by side.
    """

    def covered(starts: Column) -> Column:
        # Each repeated window covers three words, or as many as lie before the next one.
        reach = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        def is_repeat(w: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(windows, i - 1)["hash"] == w["hash"])
            return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(windows, i + 1)["hash"] == w["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, is_repeat), lambda w: w["at"]))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
        ),
    )
    found = bind(F.sort_array(windows), lambda w: bind(repeats(w), covered))
    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(found)


def text_statistics(text: Column) -> Column:
    """A struct of counts over one whole text; all zero for a null or blank text."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            bind(lines, F.size).cast("bigint").alias("n_lines"),
            F.size(F.array_distinct(words)).cast("bigint").alias("n_distinct"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("bigint").alias("n_bangs"),
            (F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))).cast("bigint").alias("n_pipes"),
            F.size(F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)))).cast("bigint").alias("n_capitals"),
        )

    return bind(words_of(text), counts)


def features(stats: Column) -> dict[str, Column]:
    """The rates the rules set thresholds on; zero where there are no words."""
    words, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    values = (
        stats["word_chars"] / words, stats["n_symbols"] / words, stats["n_bangs"] / words, stats["n_capitals"] / words,
        stats["n_distinct"] / words, stats["n_dup_lines"] / lines, stats["n_repeat_words"] / words, stats["n_pipes"] / words,
    )
    return dict(zip(FEATURES, values, strict=True))


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    """``feature >= cut`` or ``feature < cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self, values: dict[str, Column]) -> Column:
        return values[self.feature] >= self.cut if self.above else values[self.feature] < self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def fires(rule: Rule, values: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (c.holds(values) for c in rule))


def rejecting_rule(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The text of the first rule that rejects a document, or null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(fires(rule, values), F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain for the bad class among ``rows``."""
    def cell(name: str) -> Column:
        reached = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: F.col(name) >= cut)
        return F.struct(F.lit(name).alias("feature"), F.size(reached).alias("bin"))

    cells = F.explode(F.array(*(cell(name) for name in FEATURES if cuts[name])))
    histogram = rows.select("bad", cells.alias("cell")).groupBy("cell.feature", "cell.bin").agg(
        F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")
    )
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    for r in histogram.collect():
        counts.setdefault(r["feature"], {})[r["bin"]] = (r["bad"], r["n"])
    best, most = None, 0.0
    for name, bins in sorted(counts.items()):
        all_bad, total = (sum(x[k] for x in bins.values()) for k in (0, 1))
        if not all_bad:
            return None
        low_bad = low_n = 0
        for i, cut in enumerate(cuts[name]):
            bad, n = bins.get(i, (0, 0))
            low_bad, low_n = low_bad + bad, low_n + n
            for above, b, m in ((True, all_bad - low_bad, total - low_n), (False, low_bad, low_n)):
                gain = b * (math.log2(b / m) - math.log2(all_bad / total)) if b else 0.0
                if gain > most + 1e-9:
                    best, most = Condition(name, above, cut), gain
    return best


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The shortest beginning of ``rule`` that is as precise on ``rows`` as any, with the bad and all rows it rejects."""
    values = {name: F.col(name) for name in FEATURES}
    sums = []
    for k in range(1, len(rule) + 1):
        hit = fires(rule[:k], values)
        sums += [F.count_if(hit & F.col("bad")).alias(f"bad{k}"), F.count_if(hit).alias(f"all{k}")]
    seen = rows.agg(*sums).first()
    k = max(range(1, len(rule) + 1), key=lambda k: ((seen[f"bad{k}"] + 1) / (seen[f"all{k}"] + 2), -k))
    return rule[:k], seen[f"bad{k}"], seen[f"all{k}"]


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject bad documents, from rows of the ``FEATURES``, ``bad`` and ``doc_id``.

    No rows, or rows of one class only, give no rules.
    """
    quantiles = [i / CUTS for i in range(1, CUTS)]
    at = labelled.agg(*(F.percentile_approx(name, quantiles, 10_000).alias(name) for name in FEATURES)).first()
    cuts = {name: sorted(set(at[name] or [])) for name in FEATURES}
    if not any(cuts.values()):
        return []
    values = {name: F.col(name) for name in FEATURES}
    rules: list[Rule] = []
    left = labelled
    while len(rules) < MAX_RULES:
        grow, prune = left.filter("fold > 0"), left.filter("fold = 0")
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            covered = grow.filter(fires(rule, values)) if rule else grow
            condition = _best_condition(covered, cuts)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        rule, caught, rejected = _pruned(rule, prune)
        if caught < MIN_CAUGHT or caught < MIN_PRECISION * rejected:
            break
        rules.append(rule)
        left = left.filter(~fires(rule, values))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from ``docs`` and their labels (``doc_id, quality``; quality 0 is bad).

    At most ``FIT_DOCUMENTS`` labelled documents are used. Rows with a null id or
    label are ignored; documents that already fail the fixed limits as well.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id")).limit(FIT_DOCUMENTS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3))

    def measured(stats: Column) -> Column:
        return F.struct(base_failed(stats).alias("failed"), *(v.alias(name) for name, v in features(stats).items()))

    stats = rows.select("bad", fold.alias("fold"), bind(text_statistics(F.col("text")), measured).alias("of"))
    return learn_rules(stored(stats.select("bad", "fold", "of.*").coalesce(4), "labelled-statistics").filter("NOT failed"))


def verdict(text: Column, rules: list[Rule]) -> Column:
    """The statistics of a text with ``base_failed``, ``rejected_by`` and ``kept``, in one struct."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judged(stats: Column) -> Column:
        failed, rejected = base_failed(stats), rejecting_rule(rules, features(stats))
        return F.struct(
            *(stats[name].alias(name) for name in names),
            failed.alias("base_failed"), (~failed & rejected.isNull()).alias("kept"), rejected.alias("rejected_by"),
        )

    return bind(text_statistics(text), judged)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rejected_by``. A null or blank text fails
    for having no words; repeated rows are judged alike; other columns are ignored.
    """
    return docs.select("doc_id", verdict(F.col("text"), fit_rules(docs, labels)).alias("v")).select("doc_id", "v.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and the learned rules, columns unchanged."""
    return docs.filter(verdict(F.col("text"), fit_rules(docs, labels))["kept"])
