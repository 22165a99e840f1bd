"""Interpretable quality rules, learned from labelled documents and applied as one ordered CASE expression.

Rules are learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994). Each rule
is grown one condition at a time on two thirds of the examples, then pruned to its best prefix on the
remaining third. The examples it covers are removed before the next rule is learned.
All counts use native Spark aggregations, so no Python runs on the executors.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from taktline.execution import materialize

# Features available to rules, as SQL expressions over the columns added by ``with_text_statistics``.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}
# Evaluated before any learned rule.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}


@dataclass(frozen=True)
class Condition:
    """A threshold test on one of the ``MEASURES``: ``>`` if ``above`` is set, otherwise ``<=``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        value = expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


type Rule = tuple[Condition, ...]


def _matches_rule(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.holds() for condition in rule), lit(True))


def _find_best_condition(examples: DataFrame) -> Condition | None:
    """Return the condition with the highest information gain for bad examples, or None if no gain is positive."""
    stack_args = ", ".join(
        f"'{name}', double({formula})" for name, formula in MEASURES.items()
    )
    histogram = examples.selectExpr(
        "bad", f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)"
    )
    histogram = histogram.groupBy("measure", "value").agg(
        count_if("bad").alias("bad"), count("*").alias("all")
    )
    measure_window = Window.partitionBy("measure")
    running_window = Window.partitionBy("measure").orderBy("value")
    splits = histogram.select(
        "measure",
        ((col("value") + lead("value").over(running_window)) / 2).alias("threshold"),
        *(
            F.sum(count_col).over(running_window).alias(f"{count_col}_below")
            for count_col in ("bad", "all")
        ),
        *(
            F.sum(count_col).over(measure_window).alias(f"{count_col}_total")
            for count_col in ("bad", "all")
        ),
    )
    candidates = splits.filter("threshold IS NOT NULL").selectExpr(
        "*",
        "stack(2, false, bad_below, all_below, true, bad_total - bad_below, all_total - all_below) "
        "AS (above, caught, covered)",
    )
    gain = expr("caught * (log2(caught / covered) - log2(bad_total / all_total))")
    best = (
        candidates.filter(gain > 0).orderBy(gain.desc(), "measure", "threshold").first()
    )
    return best and Condition(best.measure, best.above, best.threshold)


def _grow_rule(examples: DataFrame, max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and (
        condition := _find_best_condition(examples.filter(_matches_rule(rule)))
    ):
        rule += (condition,)
    return rule


def _prune_rule(rule: Rule, examples: DataFrame, min_precision: float) -> Rule:
    """Return the shortest prefix maximizing true minus false positives, among those that meet ``min_precision``."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    is_bad = col("bad")
    counts = examples.agg(
        *(
            array(count_if(_matches_rule(p) & is_bad), count_if(_matches_rule(p)))
            for p in prefixes
        )
    ).first()
    scores = {
        prefix: 2 * true_positives - n_covered
        for prefix, (true_positives, n_covered) in zip(prefixes, counts, strict=True)
        if true_positives and true_positives >= min_precision * n_covered
    }
    return max(scores, key=scores.get, default=())


def learn_rules(
    labelled: DataFrame,
    sample_size: int = 20_000,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rejection rules for rows that pass the base rules, from text statistics and a boolean ``good`` label.

    Training uses the ``sample_size`` rows with the lowest hash of ``doc_id``, label and statistics. Unlabelled rows
    are dropped, and no rule is learned without bad examples. Learning stops at the first rule whose precision
    on the holdout set is below ``min_precision``.
    """
    eligible = labelled.filter(
        f"good IS NOT NULL AND NOT ({' OR '.join(BASE_RULES.values())})"
    )
    sample_hash = xxhash64("doc_id", "good", *map(expr, MEASURES.values()))
    sample = (
        eligible.withColumns({"bad": ~col("good"), "draw": sample_hash})
        .orderBy("draw")
        .limit(sample_size)
    )
    # The sample is bounded, so coalesce it to one partition to avoid a shuffle in each of the many small aggregations.
    uncovered = materialize(sample).coalesce(1)
    rules = []
    is_holdout = pmod("draw", lit(3)) == 0
    while len(rules) < max_rules and (
        unpruned_rule := _grow_rule(uncovered.filter(~is_holdout), max_conditions)
    ):
        if not (
            rule := _prune_rule(
                unpruned_rule, uncovered.filter(is_holdout), min_precision
            )
        ):
            break
        rules.append(rule)
        uncovered = uncovered.filter(~_matches_rule(rule))
    return rules


def apply_decision_list(rules: Sequence[Rule]) -> Column:
    """Return a string column describing the first rule that rejects each row of text statistics, or null if none."""
    branches = [(expr(predicate), name) for name, predicate in BASE_RULES.items()]
    branches += [(_matches_rule(rule), " and ".join(map(str, rule))) for rule in rules]
    return reduce(
        lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
    )


def with_verdicts(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` to text statistics. Null or empty texts are ``too_short``."""
    rejected_by = apply_decision_list(rules)
    base_failed = expr(" OR ".join(BASE_RULES.values()))
    result_columns = {
        "base_failed": base_failed,
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return statistics.withColumns(result_columns)
