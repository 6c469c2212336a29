"""Keep or reject documents by a short list of rules that is learned from labelled ones.

Rules are conjunctions of thresholds on counts and shares that a reader can check, such as "symbols per
word over 0.4 and words over 30". They are found one after another. Each grows condition by
condition while it picks out more of its label, is pruned on examples that it didn't grow on, and
takes the examples it covers out of play. The list becomes one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.frames import documents, free_name
from vitrina.llm.text_stats import text_counts

#: Labelled documents that the rules are learned from at most.
SAMPLE = 50_000
#: Shares that rules may use beside the plain counts: (name, count, over which count).
SHARES = (("symbol_share", "n_symbols", "n_words"), ("repeat_share", "n_repeat_words", "n_words"),
          ("upper_share", "n_upper", "n_words"), ("mark_share", "n_marks", "n_words"),
          ("distinct_share", "n_distinct", "n_words"), ("word_length", "word_chars", "n_words"))
MEASURES = ("n_words", "n_dup_lines", *(name for name, _, _ in SHARES))
#: Conditions in a rule, rules in a list, quantiles that thresholds lie between, and how right a rule must be on pruning examples.
MOST_CONDITIONS, MOST_RULES, THRESHOLDS, PRECISION = 3, 12, 32, 0.9


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


def measures(counts: str = "counts") -> dict[str, Column]:
    """The measures of a struct of text counts; shares of a text without words are 0."""
    share = {name: F.coalesce(F.try_divide(F.col(f"{counts}.{a}").cast("double"), F.col(f"{counts}.{b}").cast("double")),
                              F.lit(0.0)) for name, a, b in SHARES}
    return {name: share[name] if name in share else F.col(f"{counts}.{name}") for name in MEASURES}


def _covered(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _between(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Thresholds halfway between neighbouring quantiles of the bad and the good examples."""
    steps = np.linspace(0, 1, THRESHOLDS)
    points = np.unique(np.concatenate([np.quantile(bad, steps), np.quantile(good, steps)]))
    return (points[1:] + points[:-1]) / 2


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the most information about bad examples until none is left to exclude."""
    rule: list[Condition] = []
    held = np.ones(len(bad), bool)
    while len(rule) < MOST_CONDITIONS and (~bad & held).any():
        before = np.log2(bad[held].mean())
        best = (0.0, None)
        for name in MEASURES:
            for threshold in _between(values[name][held & bad], values[name][held & ~bad]):
                for above in (True, False):
                    inside = held & ((values[name] > threshold) == above)
                    if hits := int((inside & bad).sum()):
                        gain = hits * (np.log2(hits / inside.sum()) - before)
                        if gain > best[0]:
                            best = (gain, Condition(name, above, float(threshold)))
        if best[1] is None:
            break
        rule.append(best[1])
        held &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Condition]]:
    """Rules that pick out bad examples, strongest first; none without examples of both kinds.

    Two examples of three grow the rules and the third prunes them. A rule enters the list only if it
    is right on nine of ten pruning examples.
    """
    left = np.ones(len(bad), bool)
    growing = np.arange(len(bad)) % 3 != 2
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        part, test = left & growing, left & ~growing
        if not (bad[part].any() and (~bad[part]).any()):
            break
        rule = _grow({k: v[part] for k, v in values.items()}, bad[part])
        tested = {k: v[test] for k, v in values.items()}

        def worth(conditions: list[Condition]) -> float:
            held = _covered(conditions, tested, int(test.sum()))
            hits, misses = (bad[test] & held).sum(), (~bad[test] & held).sum()
            return (hits - misses) / max(1, hits + misses)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])
        held = _covered(rule, tested, int(test.sum()))
        if not rule or not held.any() or bad[test][held].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for rows that no rule rejects, as one ordered conditional expression over the measures."""
    kept = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        every = rule[0].column()
        for condition in rule[1:]:
            every &= condition.column()
        kept = kept.when(every, F.lit(False))
    return kept.otherwise(F.lit(True))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> list[list[Condition]]:
    """Learn rules from at most ``sample`` labelled documents (label 0: bad), chosen by a hash of their key."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
              .orderBy(F.xxhash64(key), key, "label").limit(sample))
    # The sample is bounded, so it can go to every scan of the documents.
    rows = (docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
            .select(key, "label", text_counts("text").alias("counts")).select(key, "label", *(
                column.cast("double").alias(name) for name, column in measures().items())))
    found = rows.toArrow().sort_by([(key, "ascending"), ("label", "ascending")])
    return learn_rules({name: found[name].to_numpy() for name in MEASURES}, found["label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[list[Condition]], text: str = "text", counts: str = "counts",
          failed: str = "base_failed", kept: str = "kept") -> DataFrame:
    """Add ``counts`` (a struct), ``failed`` and ``kept`` to documents, replacing columns of these names.

    Texts under 10 words, null ones too, and those with over a fifth of their words in repeated 5-word
    windows fail outright; the learned rules decide on the rest.
    """
    # The text is read before columns of the same names give way.
    counted = docs.withColumn(counts, text_counts(text)).drop(failed, kept)
    outright = ((F.col(f"{counts}.n_words") < 10)
                | (100 * F.col(f"{counts}.n_repeat_words") > 20 * F.col(f"{counts}.n_words")))
    named = {name: free_name(counted, f"measure {name}") for name in MEASURES}
    measured = counted.withColumns({named[name]: column for name, column in measures(counts).items()} | {failed: outright})
    renamed = [[Condition(named[c.measure], c.above, c.threshold) for c in rule] for rule in rules]
    return measured.withColumn(kept, ~F.col(failed) & verdict(renamed)).drop(*named.values())


def accepted(docs: DataFrame, rules: list[list[Condition]], text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    names = [free_name(docs, name) for name in ("counts", "base_failed", "kept")]
    return judge(docs, rules, text, *names).where(F.col(names[2])).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules learned from the labelled ones.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    rules = learn(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return judge(docs, rules).select(
        "doc_id", *(f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")
