"""Quality filtering by text statistics and a learned decision list.

Fixed rules reject texts that are very short or repeat themselves. Beyond them,
an ordered list of rules is learned from labelled documents by sequential
covering: a rule grows by the threshold that gains most, is pruned on documents
held back, and the documents it covers are left out of the search for the next.
Every count is a Spark aggregation; the driver sees one row per statistic and
threshold, however many documents are labelled. The list becomes one conditional
expression, so applying it needs no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.lineage import materialise
from .text import BLANKS, shingle_hashes, without, words

#: Characters that seldom stand in prose.
SYMBOLS = "#*$%&|<>"
#: Words in the windows in which repeats are sought.
WINDOW = 5
#: The statistics that learned rules may use, as shares or means.
MEASURES = {
    "symbols_per_char": lambda: F.try_divide(F.col("n_symbols").cast("double"), "word_chars"),
    "exclamations_per_char": lambda: F.try_divide(F.col("n_exclamations").cast("double"), "word_chars"),
    "capitals_per_char": lambda: F.try_divide(F.col("n_capitals").cast("double"), "word_chars"),
    "repeated_words": lambda: F.try_divide(F.col("n_repeat_words").cast("double"), "n_words"),
    "different_words": lambda: F.try_divide(F.col("n_different_words").cast("double"), "n_words"),
    "repeated_lines": lambda: F.try_divide(F.col("n_dup_lines").cast("double"), "n_lines"),
    "chars_per_word": lambda: F.try_divide(F.col("word_chars").cast("double"), "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, one row per row of ``docs``.

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with
    a word that equal an earlier line); n_repeat_words (words in five-word windows
    found twice or more in the text, the first included); and the counts behind
    ``MEASURES``. A null text counts as empty. Windows are compared by 64-bit hash.
    """
    text, tokens, windows, ordered, places = (F.col(name) for name in ("text", "words", "windows", "ordered", "places"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: without(line, BLANKS) != "")
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    same = lambda a, i: F.coalesce(a["window"] == F.get(ordered, i)["window"], F.lit(False))
    found = F.transform(F.filter(ordered, lambda a, i: same(a, i - 1) | same(a, i + 1)), lambda a: a["place"])
    covered = F.aggregate(F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)))),
                          F.lit(0), lambda total, n: total + n)
    count = lambda characters: F.length("text") - F.length(without(text, characters))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
                .withColumn("words", words(text)).withColumn("lines", lines)
                .withColumn("windows", shingle_hashes(tokens, WINDOW))
                .withColumn("ordered", F.when(repeated, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("place")))))
                                        .otherwise(F.array().cast("array<struct<window:bigint,place:int>>")))
                .withColumn("places", F.sort_array(found))
                .select("doc_id", *(n.cast("long").alias(name) for name, n in {
                    "n_words": F.size("words"), "word_chars": F.length(without(text, BLANKS)), "n_symbols": count(SYMBOLS),
                    "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": covered,
                    "n_lines": F.size("lines"), "n_exclamations": count("!"), "n_capitals": count("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                    "n_different_words": F.size(F.array_distinct("words"))}.items())))


def fails_base_rules() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A measure above (or not above) a threshold."""

    measure: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.coalesce(F.col(self.measure), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """How much a condition raises the share of bad documents, times those."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before))) if bad else 0.0


def _n_below(measure: str, thresholds: list[float]) -> Column:
    """How many of the thresholds lie below a measure."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda cut: cut < F.coalesce(F.col(measure), F.lit(0.0))))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, n_thresholds: int = 24,
                least_precision: float = 0.9, least_bad: int = 5) -> list[Rule]:
    """Rules that find the documents with ``bad`` = 1, in order.

    ``labelled`` has doc_id, the measures and ``bad`` (0 or 1). Two thirds of
    the documents grow rules, the others prune them. A rule that is right on less
    than ``least_precision`` of what it covers, or finds fewer than
    ``least_bad`` bad documents, ends the search. No labels give no rules.
    """
    names = list(MEASURES)
    steps = [i / n_thresholds for i in range(n_thresholds)]
    # Thresholds where bad documents lie and where good ones do.
    cuts = labelled.groupBy("bad").agg(*(F.percentile_approx(F.coalesce(name, F.lit(0.0)), steps, 1000).alias(name) for name in names)).collect()
    thresholds = {name: sorted({value for row in cuts for value in row[name] or ()}) for name in names}
    grows = F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2
    left, rules = labelled.withColumn("grows", grows), []

    def counts(df: DataFrame) -> tuple[int, int]:
        row = df.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count(F.lit(1))).first()
        return int(row[0]), int(row[1] - row[0])

    while len(rules) < max_rules:
        rule: Rule = ()
        bad, good = counts(left.where("grows"))
        while bad and good and len(rule) < max_conditions:
            # Between which thresholds each measure of each covered document lies.
            place = F.array(*(F.struct(F.lit(name).alias("measure"), _n_below(name, thresholds[name]).alias("place")) for name in names))
            table = (left.where(F.col("grows") & holds(rule)).select("bad", F.inline(place))
                         .groupBy("measure", "place").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect())
            best = (0.0, None, 0, 0)
            for name in names:
                rows = [row for row in table if row["measure"] == name]
                for i, threshold in enumerate(thresholds[name]):
                    bad_above = sum(row["bad"] for row in rows if row["place"] > i)
                    good_above = sum(row["n"] - row["bad"] for row in rows if row["place"] > i)
                    for above, b, g in ((True, bad_above, good_above), (False, bad - bad_above, good - good_above)):
                        best = max(best, (_gain(b, g, bad, good), Condition(name, threshold, above), b, g), key=lambda found: found[0])
            if best[1] is None:
                break
            rule, bad, good = (*rule, best[1]), best[2], best[3]
        # Keep the first conditions that do best on the documents held back.
        scored = []
        for n in range(1, len(rule) + 1):
            b, g = counts(left.where(~F.col("grows") & holds(rule[:n])))
            if b + g:
                scored.append(((b - g) / (b + g), b, -n, b / (b + g)))
        if not scored or max(scored)[1] < least_bad or max(scored)[3] < least_precision:
            break
        rules.append(rule[:-max(scored)[2]])
        left = left.where(~holds(rules[-1]))
    return rules


def decision_list(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1 on, else null."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(holds(rule), F.lit(i)).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics and the verdict on each document.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored). Columns:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and rule (that of the learned rule that rejects it).
    """
    judged = (materialise(text_statistics(docs)).withColumn("base_failed", fails_base_rules())
              .withColumns({name: measure() for name, measure in MEASURES.items()}))
    labelled = materialise(judged.where(~F.col("base_failed")).join(
        labels.where("quality IS NOT NULL").groupBy("doc_id").agg((1 - F.min("quality")).cast("int").alias("bad")), "doc_id")
        .select("doc_id", "bad", *MEASURES))
    rule = decision_list(learn_rules(labelled))
    return judged.withColumn("rule", rule).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
