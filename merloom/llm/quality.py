"""Quality filtering by weak supervision, in built-in functions alone.

Every rule accepts a document, rejects it or abstains. How far each rule can be trusted is learnt
from how the rules agree over the whole corpus, and a document stays if it is probably good, even
though a rule or two object.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from merloom import scratch
from merloom.llm.corpus import (
    WORD_PATTERN,
    select_keyed_texts,
    bind_once,
    exclude_docs,
    split_words,
)
from merloom.llm.label_model import ABSTAIN, ACCEPT, REJECT, LabelModel

logger = logging.getLogger(__name__)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as by be this are at from
    de la le et les des en un du une que pour est dans qui au par sur pas avec
    der die und den von zu das sich mit auf für nicht im ist dem ein eine als
    el y los las se del por con no su una es para al
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Accepts where the SQL ``measure`` is at most ``good``, and rejects it above ``bad``."""

    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """The vote on a row of counts. Too few words say nothing, so the rule then abstains."""
        value = when(col("n_words") >= MIN_WORDS, expr(self.measure))
        return (
            when(value > self.bad, REJECT)
            .when(value <= self.good, ACCEPT)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": QualityRule("n_symbols / n_words", 0.03, 0.1),
    "non_letters": QualityRule("n_non_letters / word_chars", 0.09, 0.13),
    "mark_runs": QualityRule("n_mark_runs / n_words", 0.02, 0.1),
    "capitals": QualityRule("n_capitals / word_chars", 0.15, 0.4),
    "odd_words": QualityRule("1 - n_plain_words / n_words", 0.12, 0.25),
    "few_stop_words": QualityRule("1 - n_stop_words / n_words", 0.9, 0.96),
    "word_length": QualityRule("abs(word_chars / n_words - 5.5)", 2.0, 3.0),
    "few_distinct_words": QualityRule("1 - log(n_words, n_distinct_words)", 0.2, 0.3),
    "stutter": QualityRule("n_stutters / n_words", 0.05, 0.2),
    "repeated_pairs": QualityRule("1 - n_distinct_pairs / n_words", 0.3, 0.55),
    "repeated_lines": QualityRule("n_dup_lines / n_lines", 0.1, 0.3),
    "repeated_windows": QualityRule("n_repeat_words / n_words", 0.15, 0.3),
}


def score_quality(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Return each row's key ``doc``, ``doc_id``, counts, ``votes``, ``quality`` and verdicts.

    ``quality`` is the posterior probability that the document is good. ``base_failed`` marks those
    with under 20 words or over 30% of them in repeated windows, and ``kept`` the others whose
    quality reaches ``min_quality``. The texts are read once. Only the number of documents with each
    pattern of votes is collected, which is at most 3 ** 12 rows for any corpus.

    Null and empty texts have no words and fail. Null ids are scored like any others, and a repeated
    row counts and comes back each time. Further columns are ignored; no rows give no rows.
    """
    votes = array(*(rule.vote() for rule in RULES.values()))
    counted = scratch.stage(_with_text_stats(select_keyed_texts(docs))).withColumn(
        "votes", votes
    )
    patterns = {
        tuple(votes): n for votes, n in counted.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(patterns, len(RULES))
    logger.info(
        "rule accuracies: %s", dict(zip(RULES, model.accuracies(), strict=True))
    )

    n_words = col("n_words")
    quality = model.chance_column(col("votes"))
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counted.withColumns(
        {
            "doc_id": col("doc.doc_id"),
            "quality": quality,
            "base_failed": failed,
            "kept": ~failed & (quality >= min_quality),
        }
    )


def drop_low_quality(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that ``score_quality`` keeps."""
    return exclude_docs(docs, score_quality(docs, min_quality).filter(~col("kept")))


def _with_text_stats(rows: DataFrame) -> DataFrame:
    text, words, lines, hashes = map(col, ("text", "words", "lines", "hashes"))

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": matches(r"[#*$%&|<>]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, col("pairs")),
        "n_non_letters": matches(r"[^a-z\s\p{L}\p{M}]"),
        "n_mark_runs": matches(r"[!?#*$%&|<>]{2,}"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_plain_words": matches(
            r"(?<!\S)[(\"']?\p{L}[\p{L}\p{M}'’-]*+[)\"']?[.,;:!?]?(?!\S)"
        ),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_distinct_words": size(array_distinct(hashes)),
        "n_distinct_pairs": size(array_distinct("pairs")),
        "n_stutters": size(
            F.filter(hashes, lambda own, at: own == get(hashes, at + 1))
        ),
    }
    with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    pairs = transform(hashes, lambda own, at: xxhash64(own, get(hashes, at + 1)))
    return (
        rows.withColumns({"words": split_words(text), "lines": with_words})
        .withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("pairs", pairs)
        .select(
            "doc", *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
    )


def _count_repeated_words(words: Column, pairs: Column) -> Column:
    """The number of words in repeated windows. The hashed ``pairs`` rule out most texts."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            neighbours = (get(ordered, place + step)["text"] for step in (-1, 1))
            return entry["text"].isin(*neighbours)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, place: get(starts, place + 1) - start)
        return aggregate(
            gaps, lit(0), lambda n, gap: n + least(gap, lit(REPEAT_WINDOW))
        )

    def entry_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_windows - 1)
    steps = range(0, REPEAT_WINDOW, 2)
    hashes = transform(
        starts, lambda start: xxhash64(*(pairs[start + n] for n in steps))
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(transform(starts, entry_at)), repeated_starts),
                covered,
            )
        )
    )
