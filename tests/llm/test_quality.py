"""Test that quality counts are exact and that label model predictions match held-out labels."""

import random
import re
import string
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from merloom.llm import jobs
from merloom.llm.label_model import ABSTAIN, ACCEPT, REJECT, LabelModel
from merloom.llm.quality import drop_low_quality, score_quality
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, make_dataframe, prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected(rows):
    return to_multiset(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    repeated_span = " ".join("abcdefghijklmno")
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "\n", "#|"], k=5 * n)))
        for n in range(40)
    ]
    threshold_rows = [
        (50 + n, f"{repeated_span} {prose(70 - n, n)} {repeated_span}")
        for n in range(2)
    ]
    rows += (
        EDGE_CASE_ROWS
        + threshold_rows
        + [(60, prose(19, 0)), (61, prose(20, 0)), (62, "a " * 9)]
    )
    assert to_multiset(
        score_quality(make_dataframe(spark, rows)), "doc_id", *METRIC_COLUMNS
    ) == expected(rows)


def test_classifies_characters_across_unicode_scripts(spark):
    def count_char_classes(text):
        categories = [
            unicodedata.category(char) for char in text if char not in string.whitespace
        ]
        n_runs = len(re.findall(r"[!?#*$%&|<>]{2,}", text))
        return (
            sum(category[0] not in "LM" for category in categories),
            categories.count("Lu"),
            n_runs,
        )

    rng, alphabet = random.Random(0), "abz \t\n\x0b\x85\xa0AÉé\u0301字𝐀😀!?#7."
    rows = [(n, "".join(rng.choices(alphabet, k=10 * n))) for n in range(30)]
    columns = "doc_id", "n_non_letters", "n_capitals", "n_mark_runs"
    expected_counts = [(doc_id, *count_char_classes(text)) for doc_id, text in rows]
    assert to_multiset(
        score_quality(make_dataframe(spark, rows)), *columns
    ) == to_multiset(expected_counts)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.85, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(20_000):
        correct, incorrect = (
            (ACCEPT, REJECT) if rng.random() < 0.6 else (REJECT, ACCEPT)
        )
        votes = (
            rng.choices([correct, incorrect, ABSTAIN], [p, 1 - p, 0.4])[0]
            for p in accuracies
        )
        pattern_counts[tuple(votes)] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.chance([ACCEPT, ABSTAIN, ABSTAIN, REJECT, REJECT]) > 0.5


def test_keeps_clean_corpus_despite_reject_vote(spark):
    rows = [(n, prose(60 + n, n)) for n in range(200)] + [
        (200, prose(200, 0) + "\nAmen." * 4)
    ]
    scores = score_quality(make_dataframe(spark, rows)).collect()
    assert all(row.kept for row in scores)
    assert any(REJECT in row.votes for row in scores)


def test_filter_preserves_all_columns_of_passing_rows(spark):
    low_quality_rows = [
        (1, prose(90, 1).upper().replace(" ", "!! ")),
        (9008, prose(90, 2).replace(" ", "## ")),
    ]
    low_quality_rows += [
        (2, " ".join(word for word in prose(9, 3).split() for _ in range(6)))
    ]
    docs = make_dataframe(spark, EDGE_CASE_ROWS + low_quality_rows)
    expected_docs = make_dataframe(
        spark, [row for row in EDGE_CASE_ROWS if len(brute_force.words(row[1])) >= 70]
    )
    assert to_multiset(drop_low_quality(docs).collect()) == to_multiset(
        expected_docs.collect()
    )


def test_empty_table(spark):
    assert score_quality(make_dataframe(spark, [])).collect() == []


def test_corpus_counts_and_held_out_accuracy(spark, corpus_dir, corpus):
    report = jobs.quality_report(spark, corpus_dir)
    assert to_multiset(report, "doc_id", *METRIC_COLUMNS) == expected(corpus)
    predictions = {
        row.doc_id: row.kept for row in report.filter("not base_failed").collect()
    }
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"])) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]
