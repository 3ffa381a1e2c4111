"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter

from tests.llm.made_up import Rows


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text: str | None) -> tuple:
    """Return the quality counts for ``text`` and whether it fails the base checks.

    The counts are words, word characters, symbols, duplicate lines and words in repeated 8-grams.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    n_chars = sum(map(len, tokens))
    return (
        len(tokens),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def jaccard_components(rows: Rows, width: int, threshold_pct: int) -> list[tuple]:
    """Return the document id, shingle count, component id and link count for each row."""
    docs = [words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(doc, min(width, len(doc)))) if doc else set()
        for doc in docs
    ]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            n_shared = len(left & right)
            if n_shared and 100 * n_shared >= threshold_pct * (
                len(left) + len(right) - n_shared
            ):
                n_links.update((a, b))
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), min(member_ids[i], default=None), n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def contamination(rows: Rows, benchmark_items: Rows, width: int) -> list[tuple]:
    """Return the document id, word count, matched word count and matched item ids for each row."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index, result = {}, []
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(
            tokenize(text), max(min(width, len(tokenize(text))), 1)
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start, ngram in enumerate(sliding_windows(tokenize(text), size)):
                if ngram in ngram_index:
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= ngram_index[ngram] - {None}
        result.append(
            (
                doc_id,
                len(tokenize(text)),
                len(matched_positions),
                sorted(map(str, matched_ids)),
            )
        )
    return result


def remove_repeated_spans(rows: Rows, width: int) -> list[tuple]:
    """Return the document id, word count, removed word count and remaining text for each row."""
    min_id_by_ngram, result = {}, []
    for doc_id, text in rows:
        for ngram in sliding_windows(words(text), width) if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        tokens, removed_positions = words(text), set()
        for start, ngram in enumerate(sliding_windows(tokens, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions |= set(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        result.append((doc_id, len(tokens), len(removed_positions), deduped_text))
    return result
