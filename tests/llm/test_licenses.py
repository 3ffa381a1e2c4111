"""Test that licences are detected in their common formats and that pruning drops no matches."""

import random
import re
from itertools import accumulate, pairwise

import pytest

from merloom.llm import jobs
from merloom.llm.license_templates import APACHE_HEADER, GPL_HEADER, MIT_TEXT, TEMPLATES
from merloom.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_dataframe,
    prose,
)


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def bigrams(text: str) -> set:
    return set(pairwise(words(text)))


TEMPLATE_FEATURES = [
    (name, bigrams(text), len(words(text)) - 1) for name, text in TEMPLATES
]


def span_matches(text, min_dice):
    doc_bigrams = list(pairwise(words(text)))
    candidates = []
    boundaries = {
        0,
        *accumulate(len(words(sentence)) for sentence in re.split(r"[.!?]\s|\n", text)),
    }
    distinct_bigrams = set(doc_bigrams)
    for name, template, template_len in TEMPLATE_FEATURES:
        n_shared = len(template & distinct_bigrams)
        if 2 * n_shared / (n_shared + len(template)) < min_dice:
            continue
        max_span_len = int(template_len * (2 - min_dice) / min_dice + 1e-6)
        for start in range(len(doc_bigrams)):
            for stop in range(
                start + 1, min(start + max_span_len, len(doc_bigrams)) + 1
            ):
                if stop - start == template_len or (
                    start in boundaries and stop + 1 in boundaries
                ):
                    span = set(doc_bigrams[start:stop])
                    if (
                        dice := 2 * len(span & template) / (len(span) + len(template))
                    ) >= min_dice:
                        candidates.append(((-dice, name), set(range(start, stop))))
    return [
        match
        for match, positions in candidates
        if not any(
            other < match and 2 * len(positions & other_positions) > len(positions)
            for other, other_positions in candidates
        )
    ]


def brute_force_template_matches(rows, min_dice):
    templates = [(license_id, bigrams(text)) for license_id, text in TEMPLATES]
    vocabulary = set().union(*(template for _, template in templates))
    for doc_id, text in rows:
        delimiters = (r"\Z", r"\n[^\w\n]*\n", r"\n", r"[.!?]\s|\n")
        spans = [
            bigrams(passage)
            for sep in delimiters
            for passage in re.split(sep, text or "")
        ]
        candidates = [
            min(
                (-2 * len(span & template) / (len(span) + len(template)), name)
                for name, template in templates
            )
            for span in spans
            if span & vocabulary
        ]
        candidates += span_matches(text or "", min_dice)
        matches = sorted(match for match in candidates if -match[0] >= min_dice)
        best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        yield doc_id, *best_match, sorted({name for _, name in matches})


def test_detects_common_license_formats(spark):
    """The copyright holder is fictitious."""
    commented_header = APACHE_HEADER.replace("\n", "\n# ")
    texts = {
        "MIT": f"MIT Licence\n\nCopyright (c) 2020 Some One\n{MIT_TEXT.replace('. ', '.\n\n')}",
        "Apache-2.0": f"#!/bin/sh\n#{commented_header}\n{prose(300, 0)}",
        "CC-BY-NC-4.0": f"{prose(50, 1)} LICENSED UNDER CC BY-NC 4.0. {prose(50, 2)}",
        "GPL-2.0": "This work is licensed under the GNU General Public Licence, version 2.",
        "LicenseRef-All-Rights-Reserved": "© 2021 Some One, all rights reserved",
        None: "A driving license is released under conditions, and rights are reserved for all.",
    }
    actual = scan_licenses(
        make_dataframe(spark, list(enumerate(texts.values())))
    ).orderBy("doc_id")
    assert [row.license_id for row in actual.collect()] == list(texts)


def test_detects_multi_paragraph_licenses_in_long_documents(spark):
    mit, gpl2, gpl3 = (
        text.replace(". ", ".\n\n")
        for text in (MIT_TEXT, *map(GPL_HEADER.format, (2, 3)))
    )
    unpunctuated = " ".join(words(prose(300, 2)))
    cases = [
        (mit, ["MIT"]),
        (gpl2.replace("\n", "\n * "), ["GPL-2.0"]),
        (gpl3, ["GPL-3.0"]),
        (gpl3 + mit, ["GPL-3.0", "MIT"]),
        (f"{unpunctuated} {' '.join(words(mit))} {unpunctuated}", ["MIT"]),
        (mit.replace("\n\n", f"\n\n{prose(50, 3)}\n\n", 1), ["MIT"]),
        (
            mit.replace("\n\n", "\n\nAll rights reserved.\n\n", 1),
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
    ]
    texts = [f"{prose(300, 0)}\n\n{text}\n\n{prose(300, 1)}" for text, _ in cases]
    actual = (
        scan_licenses(make_dataframe(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license_ids for row in actual] == [
        license_ids for _, license_ids in cases
    ]
    assert [row.dice for row in actual[:5]] == [1.0] * 5


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(0)
    texts = [
        replace_random_words(text, rng.randint(0, 1 + len(text) // 100), text)
        for _, text in TEMPLATES
    ]
    texts += [
        "Licensed under the GNU General Public License, version",
        "\n".join(texts[::9]),
    ]
    rows = [
        (n, f"{prose(n, n)}\n{text}") for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    rows += [(None, MIT_TEXT), (500, MIT_TEXT), (500, MIT_TEXT), (500, "none")]
    actual = scan_licenses(make_dataframe(spark, rows), min_dice=min_dice)
    assert to_multiset(actual.collect()) == to_multiset(
        brute_force_template_matches(rows, min_dice)
    )


def test_empty_table(spark):
    assert scan_licenses(make_dataframe(spark, [])).collect() == []


def test_license_report_on_sample_corpus(spark, corpus_dir, corpus):
    actual = jobs.license_report(spark, corpus_dir).collect()
    assert to_multiset(actual) == to_multiset(brute_force_template_matches(corpus, 0.8))
    assert {"MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0"} <= {
        row.license_id for row in actual
    }
