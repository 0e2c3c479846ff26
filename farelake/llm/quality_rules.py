"""Document quality: measured properties, and a decision list that is learned from labels.

Sequential covering learns one rule after the other.  A rule is a conjunction of
thresholds that covers documents labelled bad; it grows on two thirds of the labelled
rows by information gain, is pruned on the rest, and the rows it covers leave the
data before the next rule is learned.  Every step is one grouped count, so only a
small table of counts reaches the driver.  The result is an ordered Spark expression.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from farelake.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: What rules may test: each is a number that means the same for short and long texts.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` with all its columns, and the measures of its whole text.

    Words are runs of anything but ASCII white space.  n_words; word_chars (their
    code points); n_symbols (characters of ``#*$%&|<>``); n_lines (lines with a word)
    and n_dup_lines (those equal to an earlier one); n_repeat_words (words in runs of
    three that occur again in the text, told apart by 64-bit hashes); n_capitals
    (A to Z).  A null text counts as empty: all are 0.
    """
    out = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    out = out.select("*", F.array_remove(F.split("text", SPACES), "").alias("words"),
                     F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    triples = F.when(F.size("words") < 4, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    out = out.select("*", triples.alias("triples"))
    found = F.when(F.size(F.array_distinct("triples")) == F.size("triples"), F.lit(None)).otherwise(
        F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    out = out.select("*", found.alias("found"))
    again = F.filter("found", lambda x, i: (x.h == F.get("found", i - 1).h) | (x.h == F.get("found", i + 1).h))
    again = F.flatten(F.transform(again, lambda x: F.array(x.i, x.i + 1, x.i + 2)))
    # a generator, so that filters on a measure don't compute it again below it
    return out.select("row", F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(again)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals")))))


def base_failed() -> Column:
    """Too short, or mostly repetition: rejected whatever the labels say."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


@dataclass(frozen=True)
class Rule:
    """Reject what meets all conditions, each (feature, whether above, threshold)."""

    conditions: tuple
    bad: int = 0
    good: int = 0

    def __str__(self):
        return " and ".join(f"{FEATURES[f]} {'>' if above else '<='} {limit!r}" for f, above, limit in self.conditions)


def verdict(rules: list) -> Column:
    """The ordered rules as one conditional expression over the measures: true for what none rejects."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(F.expr(str(rule)), F.lit(False)).otherwise(out)
    return out


def learn_rules(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", steps: int = 50,
                longest: int = 3, min_precision: float = 0.9, min_bad: int = 3, most_rules: int = 20) -> list:
    """Learn rules that reject documents with label 0 from all labelled rows of ``measured`` (doc_id and the measures).

    ``steps`` is the number of quantiles tried as thresholds of a feature, ``longest``
    the most conditions of a rule.  A rule must be right on ``min_precision`` of the
    rows that it covers among those held back for pruning, and learning stops at the
    first that is not.  Documents with contradicting or no labels are left out;
    without labels there are no rules.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    rows = measured.join(known, "doc_id").where(~base_failed()).select(
        (F.col("label") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
        *(F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()))
    rows = materialize(rows, "labelled-measures")
    shares = [i / steps for i in range(steps + 1)]
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(f, shares, 10000).alias(f) for f in FEATURES)).collect()
    limits = {f: sorted({x for q in quantiles for x in q[f] or []}) for f in FEATURES}
    if len(quantiles) < 2:
        return []
    place = [F.struct(F.lit(f).alias("feature"), _number_below(limits[f], F.col(f)).alias("place")) for f in FEATURES]
    places = materialize(rows.select("*", F.array(*place).alias("places")), "labelled-places")

    rules = []
    while len(rules) < most_rules:
        left = places.where(verdict_of(rules))
        rule = _grow(left.where("not held"), limits, longest)
        rule = _prune(left.where("held"), rule)
        if rule is None or rule.bad < min_bad or rule.bad < min_precision * (rule.bad + rule.good):
            return rules
        rules.append(rule)
    return rules


def _number_below(limits: list, value: Column) -> Column:
    return F.size(F.filter(F.lit(limits), lambda limit: limit < value))


def _meets(conditions) -> Column:
    out = F.lit(True)
    for feature, above, limit in conditions:
        out = out & (F.col(feature) > limit if above else F.col(feature) <= limit)
    return out


def verdict_of(rules: list) -> Column:
    """The same as ``verdict`` over columns named like the features."""
    out = F.lit(True)
    for rule in rules:
        out = out & ~_meets(rule.conditions)
    return out


def _grow(rows: DataFrame, limits: dict, longest: int) -> tuple:
    """Add the condition with the highest information gain until a rule covers no good rows."""
    conditions = []
    while len(conditions) < longest:
        counts = rows.where(_meets(conditions)).select("bad", F.inline("places")).groupBy("feature", "place").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        tables = {f: [[0, 0] for _ in range(len(limits[f]) + 1)] for f in limits}
        for row in counts:
            tables[row.feature][row.place] = [row.bad, row.good]
        bad, good = (sum(x[i] for x in tables[next(iter(tables))]) for i in (0, 1))
        if not bad or not good:
            break
        best, before = (0.0, None), math.log2(bad / (bad + good))
        for feature, table in tables.items():
            below = [0, 0]
            for limit, (b, g) in zip(limits[feature], table):
                below = [below[0] + b, below[1] + g]
                for above, (p, n) in ((False, below), (True, [bad - below[0], good - below[1]])):
                    gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                    best = max(best, (gain, (feature, above, limit)), key=lambda x: x[0])
        if best[1] is None:
            break
        conditions.append(best[1])
    return tuple(conditions)


def _prune(rows: DataFrame, conditions: tuple):
    """Keep as many of the first conditions as are best on rows that the rule did not grow on."""
    if not conditions:
        return None
    cut = [conditions[:i] for i in range(1, len(conditions) + 1)]
    counts = rows.agg(*(F.count_if(_meets(c) & is_bad) for c in cut for is_bad in (F.col("bad"), ~F.col("bad")))).first()
    found = [Rule(c, counts[2 * i], counts[2 * i + 1]) for i, c in enumerate(cut)]
    return max(found, key=lambda r: (r.bad - r.good) / max(1, r.bad + r.good))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed and kept for every row of ``docs``, by rules learned from its labelled rows.

    Repeated rows each get a row.  ``kept`` is never null.
    """
    measured = measure(docs).select("row.doc_id", *MEASURES)
    measured = materialize(measured, "measures")
    rules = learn_rules(measured, labels)
    return measured.select("*", base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.  Texts are measured twice but never shuffled."""
    rules = learn_rules(measure(docs).select("row.doc_id", *MEASURES), labels)
    passed = measure(docs).where(~base_failed() & verdict(rules))
    return passed.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
