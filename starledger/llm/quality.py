"""Text quality rules, with results recorded in a bitmask ledger.

Metrics are computed once per text, and each failed rule sets one bit. A policy is a versioned mask over those bits.
Evaluating another policy or running a rule ablation reads only the stored ledger, without rescanning the texts.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starledger.functions import ColumnOrName, let_binding, evaluate_once, total
from starledger.llm.columns import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRule:
    """A predicate on text metrics. Stored ledgers depend on `bit`, so a modified rule must use a new bit."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        """The bitmask with only this rule's bit set."""
        return 1 << self.bit


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


RULES = (
    QualityRule(0, "too_few_words", lambda metrics: metrics["n_words"] < 20),
    QualityRule(
        1, "repeated_passages", _exceeds_percent("n_repeat_words", 30, "n_words")
    ),
    QualityRule(2, "many_symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    QualityRule(
        3, "mostly_repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")
    ),
    QualityRule(4, "stuttering", _exceeds_percent("n_stutters", 30, "n_words")),
    QualityRule(5, "shouting", _exceeds_percent("n_capitals", 50, "word_chars")),
    QualityRule(6, "few_letters", _exceeds_percent("n_non_letters", 50, "word_chars")),
    QualityRule(
        7, "short_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]
    ),
    QualityRule(
        8, "long_words", lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"]
    ),
    QualityRule(
        9, "some_repeated_lines", _exceeds_percent("n_dup_lines", 20, "n_lines")
    ),
    QualityRule(10, "brief", lambda metrics: metrics["n_words"] < 50),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: Sequence[QualityRule]

    def failures(self, failure_bits: Column) -> Column:
        """Mask `failure_bits` to the rules in this policy."""
        return failure_bits.bitwiseAND(
            reduce(operator.or_, (rule.mask for rule in self.rules), 0)
        )

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether all rules in this policy passed."""
        return self.failures(failure_bits) == 0


BASE_POLICY = QualityPolicy("base-1", RULES[:2])
STANDARD_POLICY = QualityPolicy("standard-1", RULES[:9])
STRICT_POLICY = QualityPolicy("strict-1", RULES)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, all text metrics and `failure_bits` without a shuffle. Store the result and apply policies to it.

    There is one output row per input row, including duplicates and rows with a null id, so empty input gives empty
    output. Null text is treated as empty: all counts are 0, which fails `too_few_words`. Texts are never truncated, a
    ratio exactly at its threshold passes, and other columns are ignored.
    """
    metrics_df = docs.select(
        col(doc_id).alias("doc_id"), evaluate_once(measure(text)).alias("measured")
    )
    return metrics_df.select(
        "doc_id",
        "measured.*",
        _compute_failure_bits(col("measured"), rules).alias("failure_bits"),
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `policy` version and a `kept` flag to a ledger."""
    return ledger.withColumns(
        {"policy": lit(policy.version), "kept": policy.keeps(col("failure_bits"))}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, with their columns unchanged."""
    return docs.filter(
        policy.keeps(
            let_binding(
                measure(text),
                lambda metrics: _compute_failure_bits(metrics, policy.rules),
            )
        )
    )


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute the impact of each `rule` in each `policy` from a single aggregation of the ledger by bitmask.

    `failed_docs` counts the documents that fail the rule. `regained_docs` and `regained_words` count what would be kept
    if the rule were removed. `always_with_bits` marks the other rules failed by all of those failing documents, which
    make this rule redundant, and `ever_with_bits` marks those failed by at least one. An empty ledger gives no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            (col("failure_bits").bitwiseAND(rule.mask) != 0).alias("failed"),
            policy.failures(col("failure_bits")).bitwiseAND(~rule.mask).alias("others"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed = col("failed")
    other_failures = col("others")
    return (
        bitmask_counts.select("docs", "words", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            total(when(failed, col("docs"))).alias("failed_docs"),
            total(when(failed & (other_failures == 0), col("docs"))).alias(
                "regained_docs"
            ),
            total(when(failed & (other_failures == 0), col("words"))).alias(
                "regained_words"
            ),
            bit_and(when(failed, other_failures)).alias("always_with_bits"),
            bit_or(when(failed, other_failures)).alias("ever_with_bits"),
        )
    )


def measure(text: ColumnOrName) -> Column:
    """Return a struct of the text metrics used by quality rules. Characters are counted as Unicode code points."""
    text = text_or_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let_binding(
        all_words,
        lambda words: let_binding(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _compute_failure_bits(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    bits = (when(rule.fails(metrics), rule.mask).otherwise(0) for rule in rules)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("long"))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once. Sorting makes duplicates adjacent."""

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def count_repeated_words(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates,
            let_binding(
                let_binding(sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    all_windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window_at)
    return when(
        size(words) > WINDOW_WORDS, let_binding(all_windows, count_repeated_words)
    ).otherwise(0)
