"""Tests for the quality rule ledger and filtering policies."""

import random
import re
from collections import Counter

from starledger.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_counter,
    make_corpus_df,
    generate_text,
)
from tests.support import collect_dicts, get_executed_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts, each deliberately corrupted to fail one rule.
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 20)} {generate_text(3, 40)} {generate_text(2, 20)}",
    "many_symbols": generate_text(4, 60).replace(" ", "# "),
    "mostly_repeated_lines": "".join(
        f"home\n{word}\nmenu\n" for word in generate_text(5, 30).split()
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(6, 30).split()),
    "shouting": generate_text(7, 60).upper(),
    "few_letters": " ".join(str(number) for number in range(1000, 1060)),
    "long_words": " ".join(
        generate_text(seed, 8).replace(" ", "") for seed in range(60)
    ),
}


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "<b>\t", "\n", "a \r\n"]
    noisy_documents = [
        (100 + n, "".join(rng.choices(fragments, [9, 5, 2, 1, 1, 1], k=n)))
        for n in range(120)
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *noisy_documents,
        (20, "a " * 8),
        (21, "a " * 9),
        (22, "a b " * 20_000),
    ]
    ledger_df = quality.build_ledger(make_corpus_df(spark, documents))
    assert row_counter(ledger_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *measured(text)) for doc_id, text in documents
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(ledger_df))


def test_each_rule_sets_its_own_bit(spark):
    ledger_df = quality.build_ledger(
        make_corpus_df(
            spark, enumerate([*FAILING_TEXTS.values(), generate_text(9, 60)])
        )
    )
    masks = {rule.name: rule.mask for rule in quality.RULES}
    failure_bits = dict(
        ledger_df.select(
            "doc_id", quality.STANDARD_POLICY.failures(ledger_df.failure_bits)
        ).collect()
    )
    assert failure_bits == dict(
        enumerate([*(masks[name] for name in FAILING_TEXTS), 0])
    )


def test_thresholds_are_inclusive_and_filter_preserves_rows(spark):
    def make_text_with_repeats(n_filler_words: int) -> str:
        return f"{generate_text(1, 15)} {generate_text(2, n_filler_words)} {generate_text(1, 15)}"

    docs_df = make_corpus_df(
        spark,
        [
            (1, generate_text(1, 20)),
            (1, generate_text(1, 20)),
            (2, make_text_with_repeats(70)),
            (3, make_text_with_repeats(69)),
            (4, None),
        ],
    )
    assert row_counter(quality.filter_by_policy(docs_df)) == row_counter(
        docs_df.filter("doc_id < 3")
    )


def test_ablations_match_leave_one_out_policies(spark, tmp_path):
    documents = [*EDGE_CASE_DOCUMENTS[:-2], *enumerate(FAILING_TEXTS.values())]
    quality.build_ledger(make_corpus_df(spark, documents)).write.parquet(
        str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    ablations = {
        row["rule"]: row
        for row in collect_dicts(
            quality.compute_rule_ablations(ledger_df, [quality.STRICT_POLICY])
        )
    }
    baseline_count = (
        quality.apply_policy(ledger_df, quality.STRICT_POLICY).filter("kept").count()
    )
    for rule in quality.RULES:
        ablated_policy = quality.QualityPolicy(
            "trial", [other for other in quality.RULES if other is not rule]
        )
        assert (
            ablations[rule.name]["regained_docs"]
            == quality.apply_policy(ledger_df, ablated_policy).filter("kept").count()
            - baseline_count
        )
    assert ablations["too_few_words"]["always_with_bits"] == quality.RULES[10].mask


def test_empty_corpus(spark):
    ledger_df = quality.build_ledger(make_corpus_df(spark, []))
    assert (
        quality.apply_policy(ledger_df).isEmpty()
        and quality.compute_rule_ablations(ledger_df).isEmpty()
    )


def test_query_agrees_with_quality_labels(spark, data_dir):
    labelled_df = queries.quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    rows = collect_dicts(labelled_df)
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    label_matches = [
        row["kept"] == bool(row["quality"]) for row in rows if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
