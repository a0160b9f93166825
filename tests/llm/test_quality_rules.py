import re
from collections import Counter
from random import Random

import pytest

from stallwatch.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    QualityPolicy,
    compute_ablations,
    apply_policy,
    write_ledger,
)
from stallwatch.llm.words import WORD
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

CLEAN_TEXT = generate_text(Random(1), 40)
PHRASE = "aa bb cc dd ee"
# Maps each synthetic text to the rules it fails.
CASES = {
    CLEAN_TEXT: [],
    " ".join(CLEAN_TEXT.split()[:10]): [],
    " ".join(CLEAN_TEXT.split()[:9]): ["too_short"],
    f"{PHRASE} {CLEAN_TEXT} {PHRASE}": [],
    f"{PHRASE} ff {CLEAN_TEXT} {PHRASE} ff": ["repeated_phrases"],
    CLEAN_TEXT.replace(" ", "# "): ["symbol_heavy"],
    CLEAN_TEXT + "\nagain" * 4: ["repeated_lines"],
    CLEAN_TEXT + "x" * 900: ["odd_word_length"],
    CLEAN_TEXT + "".join(f" {number}" for number in range(100, 140)): ["few_letters"],
    CLEAN_TEXT.upper(): ["shouting"],
    "BUY $$$": ["too_short", "symbol_heavy", "few_letters"],
    None: ["too_short"],
}


def compute_text_metrics(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(
        create_documents_df(spark, enumerate(CASES)),
        str(tmp_path_factory.mktemp("rules") / "ledger"),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = Random(2)
    fragments = ["a ", "a ", "b ", "a\n", "b\r\n", "\n", " ", "é#\t", "\xa0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(400)
    ] + make_edge_case_rows()
    rows.append((400, generate_text(rng, 1000) * 600))
    ledger = write_ledger(
        add_conflicting_columns(create_documents_df(spark, rows)),
        str(tmp_path / "ledger"),
    )
    assert_rows_equal(
        ledger.select(ledger.columns[:7]),
        [(doc_id, *compute_text_metrics(text or "")) for doc_id, text in rows],
    )


def test_bitmask_encodes_failed_rules(ledger):
    expected = [
        (n, QualityPolicy(0, tuple(failed_rules)).mask)
        for n, failed_rules in enumerate(CASES.values())
    ]
    assert_rows_equal(ledger.select("doc_id", "failed_rules"), expected)


@pytest.mark.parametrize("policy", [BASE_POLICY, PROSE_POLICY])
def test_evaluates_policies_and_ablations_from_ledger_alone(ledger, policy):
    def get_keep_flags(rules):
        return [rules.isdisjoint(failed_rules) for failed_rules in CASES.values()]

    enabled_rules = set(policy.rules)
    decisions_df = apply_policy(ledger, policy).select(
        "doc_id", "kept", "policy_version"
    )
    assert_rows_equal(
        decisions_df,
        [
            (n, is_kept, policy.version)
            for n, is_kept in enumerate(get_keep_flags(enabled_rules))
        ],
    )
    assert_rows_equal(
        compute_ablations(ledger, policy),
        [
            (
                rule,
                rule in enabled_rules,
                get_keep_flags({rule}).count(False),
                sum(get_keep_flags(enabled_rules | {rule})),
                sum(get_keep_flags(enabled_rules - {rule})),
            )
            for rule in RULES
        ],
    )


def test_handles_empty_table(spark, tmp_path):
    ledger = write_ledger(create_documents_df(spark, []), str(tmp_path / "ledger"))
    assert_rows_equal(
        compute_ablations(ledger), [(rule, True, 0, 0, 0) for rule in RULES]
    )
