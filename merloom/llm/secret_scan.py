"""Secret detection and redaction in a single pass, without a shuffle.

Matches of the three base rules are always reported. Broader patterns generate additional
candidates, which a character-level network scores in context; only likely secrets are reported.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8

from merloom.llm.corpus import select_texts
from merloom.llm.kernels.batches import BATCH_TEXT_BYTES, balanced_slices
from merloom.llm.kernels.convnet import AFTER_CHARS, BEFORE_CHARS
from merloom.llm.secret_model import SecretModel, starter_model

# Base rules: a regex whose capture group is the secret value, and the value's minimum length.
BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Candidates: values after a secret keyword, URL passwords, PEM blocks, and long mixed tokens.
SECRET_NAME_PATTERN = (
    r"(?i:pass|password|passwd|passphrase|pwd|secret|token|key|auth|credentials?)"
)
SECRET_VALUE_PATTERN = r"([!#-&(-~]{8,})"
PUNCTUATION_PATTERN = r"[!-/:-@\[-`{-~]"
NAMED_VALUE = rf"""(?i:{SECRET_NAME_PATTERN}(?:["']? *[:=] *| is )["']?|bearer |basic ){SECRET_VALUE_PATTERN}"""
# Covers command lines, and markup that leaves extra punctuation after the keyword and separator.
SPACED_VALUE = rf"""{SECRET_NAME_PATTERN}{PUNCTUATION_PATTERN}*[ \t]+(?:[:=](?:{PUNCTUATION_PATTERN}*[ \t]+)?)?["']?{SECRET_VALUE_PATTERN}"""
URL_PASSWORD = r"://[^\s/:@]+:([!-.0-?A-~]{4,})@"
PEM_BODY = r"-----BEGIN [A-Z ]+-----\s([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])"
CONTEXT_PATTERNS = (NAMED_VALUE, SPACED_VALUE, URL_PASSWORD, PEM_BODY)
LONG_TOKEN_PATTERN = r"([A-Za-z0-9+/_-]{16,}=*)"
MIXED_CHARS_PATTERN = r"[A-Za-z][+/_-]*[0-9]|[0-9][+/_-]*[A-Za-z]|[a-z][A-Z]"

FINDING_KINDS = [*BASE_RULES, "model"]
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, chance: double, match_start: bigint>>"


class Span(NamedTuple):
    """A value's code point offsets (end exclusive) and the rule or model that detected it.

    ``match_start`` is the start of a rule's full match; for an assignment, that is the keyword.
    """

    kind: str
    start: int
    end: int
    chance: float
    match_start: int


def find_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then ``FINDING_KINDS`` order.

    A finding has the fields of ``Span``; ``chance`` is the calibrated probability from ``model``,
    which defaults to the starter model. Candidates covered by a base rule finding are skipped.

    Null and empty texts have no findings. Null ids and duplicate rows are scanned normally,
    extra columns are ignored, and empty input returns no rows.
    """
    model = model or starter_model()
    offset_fields = dict.fromkeys(("start", "end"), pa.int64())
    span_type = pa.struct(
        {
            "kind": pa.string(),
            **offset_fields,
            "chance": pa.float64(),
            "match_start": pa.int64(),
        }
    )

    @arrow_udf(FINDINGS_TYPE)
    def scan_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_by_bytes(columns):
            findings = _scan_column(batch, model)
            yield pa.array(
                [findings.get(row, []) for row in range(len(batch))],
                pa.list_(span_type),
            )

    return select_texts(docs).select("doc_id", scan_udf("text").alias("findings"))


def redacted(
    text: Column, model: SecretModel | None = None, mask: str = "[REDACTED]"
) -> Column:
    """Replace each finding in ``text`` with ``mask``; overlapping findings share one mask.

    Nulls and texts without findings are returned unchanged.
    """
    model = model or starter_model()

    @arrow_udf("string")
    def redact_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_by_bytes(columns):
            masked_texts = [None] * len(batch)
            for row, spans in _scan_column(batch, model).items():
                masked_texts[row] = _mask_spans(batch[row].as_py(), spans, mask)
            yield pa.array(masked_texts, pa.string())

    return coalesce(redact_udf(make_valid_utf8(text)), text)


def _slice_by_bytes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            column[row_slice] for row_slice in balanced_slices(sizes, BATCH_TEXT_BYTES)
        )


def _scan_column(column: pa.Array, model: SecretModel) -> dict[int, list[Span]]:
    """Return findings by row index, omitting rows with none. A regex prefilter skips most rows."""
    patterns = [
        *(pattern for pattern, _ in BASE_RULES.values()),
        *CONTEXT_PATTERNS,
        MIXED_CHARS_PATTERN,
    ]
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(column, "|".join(patterns))
    )
    candidates, contexts = [], []
    for row, text in zip(
        row_indices.to_pylist(), column.take(row_indices).to_pylist(), strict=True
    ):
        for span in _find_candidate_spans(text):
            start, end = span.start, span.end
            prefix = text[max(start - BEFORE_CHARS, 0) : start]
            candidates.append((row, span))
            contexts.append((prefix, text[start:end], text[end : end + AFTER_CHARS]))
    findings = {}
    for (row, span), probability in zip(
        candidates, model.chances(contexts).tolist(), strict=True
    ):
        if span.kind in BASE_RULES or probability >= model.threshold:
            findings.setdefault(row, []).append(span._replace(chance=probability))
    return findings


def _find_candidate_spans(text: str) -> list[Span]:
    spans, rule_coverage = set(), bytearray(len(text))
    for kind, (pattern, min_length) in BASE_RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                spans.add(Span(kind, *match.span(1), 0.0, match.start()))
                rule_coverage[match.start(1) : match.end()] = b"\1" * len(match[1])
    for pattern in (*CONTEXT_PATTERNS, LONG_TOKEN_PATTERN):
        # Use a lookahead because one keyword may follow another, as in "secret password ...".
        search_pattern = f"(?={pattern})" if pattern == SPACED_VALUE else pattern
        for match in re.finditer(search_pattern, text, re.ASCII):
            if pattern == SPACED_VALUE and _is_inside_word(text, match.start()):
                continue
            start, end = match.span(1)
            if 0 in rule_coverage[start:end] and (
                pattern != LONG_TOKEN_PATTERN
                or re.search(MIXED_CHARS_PATTERN, match[1])
            ):
                spans.add(Span("model", start, end, 0.0, start))
    return sorted(
        spans, key=lambda span: (span.start, FINDING_KINDS.index(span.kind), span.end)
    )


def _is_inside_word(text: str, position: int) -> bool:
    """Return True for the "key" in "monkey", but not in "apiKey", "api_key" or "apikey"."""
    prefix = text[max(position - 3, 0) : position]
    return (
        prefix[-1:].isalpha() and text[position].islower() and prefix.lower() != "api"
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
