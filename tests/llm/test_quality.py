"""Test line filters by example and metrics against a Python reference. All texts are synthetic."""

from feedgauge.llm import queries
from feedgauge.llm.quality import FIELDS, QualityRules, clean_lines
from tests.llm.brute_force import compute_base_measures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    join_with_random_whitespace,
    table,
    to_sorted_tuples,
)

PARAGRAPH = " ".join(generate_words(0, 60)) + "."
FAILING_LINES = {
    "Home | News | Sport | About us": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  « Back to top »": "navigation",
    "© 2025 Example Ltd. ALL RIGHTS RESERVED.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!! today.": "punctuation",
}
PASSING_LINES = [
    'She said: "It works."',
    "It ended well. See page 12",
    "The steps are these:",
    "これは文です。",
    "Is that so?! I had no idea that it could be.",
    PARAGRAPH + " The court read the privacy policy.",
    "",
]


def test_each_rule_removes_only_matching_lines(spark):
    lines = [*FAILING_LINES, *PASSING_LINES]
    rows = enumerate(
        f"{' '.join(generate_words(1, 90))}.\n{line}\nThe end." for line in lines
    )
    for row in clean_lines(table(spark, rows)).collect():
        line = lines[row.doc_id]
        counts = {rule: row[f"n_{rule}_lines"] for rule in set(FAILING_LINES.values())}
        assert counts == {
            rule: int(rule == FAILING_LINES.get(line)) for rule in counts
        }, line
        text_without_line = row.text.replace(f"\n{line}\n", "\n")
        assert row.kept and row.clean_text == (
            text_without_line if line in FAILING_LINES else row.text
        )


def test_rejects_document_exceeding_max_lost_percent(spark):
    rows = [
        (extra_chars, f"{PARAGRAPH}\n{'x' * (len(PARAGRAPH) + extra_chars)}")
        for extra_chars in (0, 1)
    ]
    cleaned_df = clean_lines(table(spark, rows), QualityRules(max_lost_percent=50))
    assert to_sorted_tuples(cleaned_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]


def test_metrics_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    texts = [
        join_with_random_whitespace(generate_words(n, n, vocabulary=2 + n % 3), n)
        for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a #\n\n \n \na #\na #\r\n<|>",
        "a " * 6,
        " ".join(generate_words(1, 200_000, 30)),
    ]
    metrics_df = clean_lines(table(spark, enumerate(texts))).filter(
        "n_repeat_words >= 0"
    )
    expected = [
        (doc_id, *compute_base_measures(text)) for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_tuples(metrics_df, "doc_id", *FIELDS[:6]) == to_sorted_tuples(
        expected
    )


def test_line_quality_report_matches_labels_without_udfs_or_shuffles(spark, sample):
    report_df = queries.line_quality(spark, sample)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert all(
        rows_by_id[doc_id][1:7] == compute_base_measures(text)
        for doc_id, text in read_sample_rows(sample)
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

    labels = read_sample_rows(sample, "labels", ("doc_id", "quality"))
    high_quality_kept = [
        rows_by_id[i].kept
        for i, quality in labels
        if quality and not rows_by_id[i].base_failed
    ]
    low_quality_kept = [rows_by_id[i].kept for i, quality in labels if not quality]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
