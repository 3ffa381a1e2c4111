"""Tests for secret detection and redaction. All credentials in this file are fake test data."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col

from merloom.llm import jobs
from merloom.llm.kernels import convnet
from merloom.llm.secret_examples import generate_example_findings
from merloom.llm.secret_model import fit_secret_model, starter_model
from merloom.llm.secret_scan import find_secrets, redacted
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, to_multiset, make_dataframe, prose

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


def base_spans(text: str | None, *, whole: bool = False) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_rules_handle_edge_cases(spark):
    texts = [
        f"𝔘 é ApI_KeY' :  'AKIA{'A1' * 6} and AKIA{'A' * 11}",
        f'token="{"ab12" * 8}" {"f" * 31} {"0" * 9000}',
        "token=secret= abcdefgh password:1234567 toKen=abcdefghij passwd=\nabcdefghij",
        f"{prose(30_000, 0)} secret=atTheVeryEnd",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1]), *EDGE_CASE_ROWS]
    results = find_secrets(make_dataframe(spark, rows)).collect()
    rule_findings = [
        (row.doc_id, [f[:3] for f in row.findings if f.kind != "model"])
        for row in results
    ]
    assert to_multiset(rule_findings) == to_multiset(
        (doc_id, base_spans(text)) for doc_id, text in rows
    )


def test_model_classifies_values_by_format_and_context(spark):
    secrets = [
        f"then push with ghp_{random_string(36)} from home",
        f"curl -H 'Authorization: Bearer {random_string(40)}' localhost",
        f"connect to postgres://admin:{random_string(14)}@db.example.com/main",
        f"DB_PWD={random_string(20)}",
        f'**Token**: "{random_string(32)}"',
        f"-----BEGIN EC PRIVATE KEY-----\n{random_string(64)}\n{random_string(63)}\n-----END EC PRIVATE KEY-----",
    ]
    non_secrets = [
        f"the request_id: {random_string(40)} was slow",
        "call getUserAccountBalanceForRegion twice",
        "password: <password>",
        f"-----BEGIN CERTIFICATE-----\n{random_string(64)}\n-----END CERTIFICATE-----",
        "see report-2021-07_final and 123e4567-e89b-12d3-a456-426614174000",
        prose(2000, "clean"),
    ]
    findings_df = find_secrets(
        make_dataframe(spark, list(enumerate(secrets + non_secrets)))
    ).orderBy("doc_id")
    kinds = [
        {finding.kind for finding in row.findings} for row in findings_df.collect()
    ]
    assert kinds == [{"model"}] * len(secrets) + [set()] * len(non_secrets)


def test_recall_and_calibration_on_held_out_findings():
    model = starter_model()
    findings = generate_example_findings(4000, seed=1)
    probs = model.chances([finding[:3] for finding in findings])
    labels = np.array([finding.is_secret for finding in findings])
    assert (probs[labels] >= model.threshold).mean() >= 0.97
    assert labels[probs >= model.threshold].mean() >= 0.95
    for bin_mask in (probs < 0.1, (probs >= 0.1) & (probs < 0.9), probs >= 0.9):
        error = abs(probs[bin_mask].mean() - labels[bin_mask].mean())
        assert error < 0.01 + 1 / np.sqrt(bin_mask.sum())


def test_redacts_password_after_keyword_and_space(spark):
    prefixes = [
        "login --password ",
        "password ",
        "the secret password ",
        "**Pwd:** ",
        "token =",
    ]
    docs_df = make_dataframe(
        spark, [(n, f"{prefix}r7Q&1wf%Bv2 now") for n, prefix in enumerate(prefixes)]
    )
    masked = [
        row[0]
        for row in docs_df.orderBy("doc_id").select(redacted(col("text"))).collect()
    ]
    assert masked == [f"{prefix}[REDACTED] now" for prefix in prefixes]


def test_recall_on_full_documents(spark):
    secrets = [
        finding
        for finding in generate_example_findings(4000, seed=1)
        if finding.is_secret
    ]
    docs_df = make_dataframe(
        spark, [(n, "".join(secret[:3])) for n, secret in enumerate(secrets)]
    )
    n_covered = 0
    for row in find_secrets(docs_df).collect():
        prefix, value, *_ = secrets[row.doc_id]
        start, end = len(prefix), len(prefix + value)
        n_covered += any(
            finding.start <= start and end <= finding.end for finding in row.findings
        )
    assert n_covered >= 0.97 * len(secrets)


def test_fits_model_on_custom_findings(spark):
    """The model learns user-supplied labels, even when they invert the starter labels."""
    rows = [
        (*finding[:3], not finding.is_secret)
        for finding in generate_example_findings(1500)
    ]
    rows += [(None, None, None, True), ("a", "b", "c", None)]
    findings_df = spark.createDataFrame(rows, ["before", "value", "after", "is_secret"])
    model = fit_secret_model(findings_df, max_findings=1400, min_recall=0.95)
    assert model.recall >= 0.88
    assert (
        model.chances([("token = ", f"ghp_{random_string(36)}", "")])[0]
        < model.threshold
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float) for name, weight in convnet.init_weights(rng).items()
    }
    codes = rng.integers(128, size=(3, 108))
    labels = np.array([1, 0, 1])

    def compute_loss(name, step):
        logits = convnet.compute_logits(weights | {name: weights[name] + step}, codes)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in convnet.compute_gradients(weights, codes, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_redaction_masks_values_only(spark):
    texts = [f'é token = "{"ab12" * 8}" and AKIA{"A1" * 8}.', "nothing here", "", None]
    docs_df = make_dataframe(spark, list(enumerate(texts))).orderBy("doc_id")
    masked = [row[0] for row in docs_df.select(redacted(col("text"))).collect()]
    assert masked == ['é token = "[REDACTED]" and [REDACTED].', *texts[1:]]


def test_empty_table(spark):
    assert find_secrets(make_dataframe(spark, [])).collect() == []


def test_secret_report_matches_reference_on_corpus(spark, corpus_dir, corpus):
    report = {
        row.doc_id: row for row in jobs.secret_report(spark, corpus_dir).collect()
    }
    assert len(report) == len(corpus)
    for doc_id, text in corpus:
        spans = [":".join(map(str, span)) for span in base_spans(text, whole=True)]
        row = report[doc_id]
        counts = [",".join(spans).count(kind) for kind in ("assign", "access", "hex")]
        assert list(row[1:5]) == [*counts, brute_force.sha256(",".join(spans))]
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9A-Za-z]{32}|AKIA", text)


def test_reported_assignment_span_includes_key_name(spark, tmp_path):
    docs_df = make_dataframe(spark, [(1, f'𝔘 token = "{"ab12" * 8}"')])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = jobs.secret_report(spark, str(tmp_path)).collect()
    spans = "assign:2:43,hex:11:43"
    assert tuple(row) == (1, 1, 0, 1, brute_force.sha256(spans), spans)
