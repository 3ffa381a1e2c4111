"""Licence detection by the Dice coefficient of word bigrams, using only Spark built-in functions.

A licence may be a whole file, a header or one sentence, so the whole text, its paragraphs, its
lines and its sentences are each compared with the templates. Two sets of sizes a ≤ b have a
coefficient of at most 2a / (a + b), which rules out most templates for a passage by size alone.

A licence may also cross passage boundaries, so each template is compared with spans too: every
sliding window of the template's length, and every run of sentences or lines up to the length that
this bound allows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from merloom.llm.corpus import select_keyed_texts, bind_once
from merloom.llm.license_templates import TEMPLATES

# The templates are broadcast. All published licences combined take about half of this limit.
MAX_TEMPLATE_CHARS = 10_000_000
EPSILON = 1e-9

WORD_PATTERN = r"[\p{L}\p{N}]+"
# The copyright holder differs in every copy of a licence. Match to the end of the sentence or line.
COPYRIGHT_NOTICE = (
    r"(?:copyright *(?:\(c\)|©)?|\(c\)|©) *\d{4}(?:(?!all rights)[^.\n]){0,200}"
)
SENTENCE_END = r"[.!?]\s|\n"
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", SENTENCE_END)


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return the key ``doc``, ``passage_no``, ``license_id`` and ``dice`` of each passage's match.

    ``templates`` holds (licence id, text) pairs. A passage matches its most similar template if the
    score reaches ``min_dice``, with ties broken by the smallest id. A span match has a null
    ``passage_no``, and is dropped if a higher-scoring span covers most of it.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_ratio = min_dice / (2 - min_dice) - EPSILON
    templates_df = _create_templates_df(docs.sparkSession, templates)
    template_bigrams = templates_df.select(
        "template_no", "license_id", _explode_distinct_bigrams("n_template")
    )
    text = col("text")
    is_candidate = _contains_any_bigram(
        _select_prefilter_bigrams(template_bigrams, min_ratio)
    )
    normalised = select_keyed_texts(docs).withColumn("text", _normalise_text(text))
    candidates = normalised.filter(is_candidate).distinct()
    passage_texts = concat(
        array(text), *(split(text, sep) for sep in PASSAGE_DELIMITERS)
    )
    passages = posexplode(array_distinct(passage_texts)).alias("passage_no", "text")
    passages_df = candidates.select("doc", passages).filter(is_candidate)
    passages_df = passages_df.select(
        "doc", "passage_no", _explode_distinct_bigrams("n_own")
    )

    n_passage = col("n_own")
    n_template = col("n_template")
    dice = 2 * count("*") / (n_passage + n_template)
    scored = (
        passages_df.join(broadcast(template_bigrams), "bigram")
        .filter(
            least(n_passage, n_template) >= min_ratio * greatest(n_passage, n_template)
        )
        .groupBy(
            "doc", "passage_no", "template_no", "license_id", n_passage, n_template
        )
        .agg(dice.alias("dice"))
        .filter(col("dice") >= min_dice)
    )
    best_license = min_by("license_id", struct(-col("dice"), "license_id"))
    passage_matches = scored.groupBy("doc", "passage_no").agg(
        best_license.alias("license_id"), F.max("dice").alias("dice")
    )

    constraints = _span_constraints(templates_df, min_ratio)
    spans = _score_spans(candidates, template_bigrams, constraints).filter(
        col("dice") >= min_dice
    )
    span_matches = _suppress_overlapping_spans(
        spans, constraints.agg(F.max("reach")).first()[0]
    )
    return passage_matches.unionByName(span_matches, allowMissingColumns=True)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, its best ``license_id`` and ``dice``, and all ``license_ids``.

    An unmatched row, such as one with null or empty text, gets two nulls and an empty list. Ties go
    to the smallest id. Null ids and duplicate rows each get their own result, extra columns are
    ignored, and empty input returns no rows.
    """
    best_license = min_by("license_id", struct(-col("dice"), "license_id"))
    doc_matches = (
        find_license_matches(docs, templates, min_dice)
        .groupBy("doc")
        .agg(
            best_license.alias("license_id"),
            F.max("dice").alias("dice"),
            sort_array(collect_set("license_id")).alias("license_ids"),
        )
    )
    license_ids = coalesce("license_ids", array().cast("array<string>")).alias(
        "license_ids"
    )
    joined = select_keyed_texts(docs).select("doc").join(doc_matches, "doc", "left")
    return joined.select("doc.doc_id", "license_id", "dice", license_ids)


def _span_constraints(templates_df: DataFrame, min_ratio: float) -> DataFrame:
    """Return each template's bigrams (``wanted``) and the bounds on a matching span.

    A span must share at least ``n_needed`` of these bigrams and be at most ``reach`` bigrams long.
    """
    bigrams = col("wanted")
    return templates_df.select(
        "template_no", "license_id", _bigrams().alias("wanted")
    ).withColumns(
        {
            "n_needed": greatest(
                ceil(size(array_distinct(bigrams)) * min_ratio), lit(1)
            ),
            "reach": floor(size(bigrams) / max(min_ratio, EPSILON)),
        }
    )


def _score_spans(
    candidates: DataFrame, template_bigrams: DataFrame, constraints: DataFrame
) -> DataFrame:
    """Compute ``dice`` for each candidate span, from bigram ``start`` to ``stop`` (exclusive)."""
    hits = (
        candidates.select("doc", posexplode(_bigrams()).alias("place", "bigram"))
        .join(broadcast(template_bigrams), "bigram")
        .groupBy("doc", "template_no")
        .agg(
            sort_array(collect_list("place")).alias("places"),
            size(collect_set("bigram")).alias("n_shared"),
        )
        .join(broadcast(constraints), "template_no")
        .filter(col("n_shared") >= col("n_needed"))
    )
    tokenised = candidates.select(
        "doc", _bigrams().alias("pairs"), _sentence_starts().alias("opens")
    )
    positions, doc_bigrams, is_boundary, target_bigrams = map(
        col, ("places", "pairs", "opens", "wanted")
    )

    def candidate_starts(pos: Column, hit_index: Column) -> Column:
        """Return starts of spans with a first hit at ``pos`` and enough hits within ``reach``."""
        last_required = get(positions, (hit_index + col("n_needed") - 1).cast("int"))
        min_start = (
            greatest(
                get(positions, hit_index - 1), last_required - col("reach"), lit(-1)
            )
            + 1
        )
        return when(
            last_required.isNotNull() & (min_start <= pos), sequence(min_start, pos)
        )

    def score_spans_from(start: Column) -> Column:
        def is_valid_stop(stop: Column) -> Column:
            return (stop - start == size(target_bigrams)) | (
                is_boundary[start] & is_boundary[stop + 1]
            )

        def score_span(stop: Column) -> Column:
            span_bigrams = F.slice(
                doc_bigrams, (start + 1).cast("int"), (stop - start).cast("int")
            )
            total_size = size(array_distinct(span_bigrams)) + size(
                array_distinct(target_bigrams)
            )
            dice = 2 * size(array_intersect(span_bigrams, target_bigrams)) / total_size
            return struct(start.alias("start"), stop.alias("stop"), dice.alias("dice"))

        stops = sequence(start + 1, least(start + col("reach"), size(doc_bigrams)))
        return transform(F.filter(stops, is_valid_stop), score_span)

    span_starts = flatten(array_compact(transform(positions, candidate_starts)))
    scored_spans = inline(flatten(transform(span_starts, score_spans_from)))
    return hits.join(tokenised.hint("merge"), "doc").select(
        "doc", "license_id", scored_spans
    )


def _suppress_overlapping_spans(spans: DataFrame, max_length: int) -> DataFrame:
    """Drop spans mostly covered by a higher-scoring span. No span may exceed ``max_length``.

    Otherwise a licence would also be reported as similar licences, such as its other versions.
    """
    start, stop = col("start"), col("stop")
    rank = struct((-col("dice")).alias("distance"), "license_id")
    window = (
        Window.partitionBy("doc").orderBy("start").rangeBetween(-max_length, max_length)
    )
    neighbours = collect_list(struct(start, stop, rank.alias("rank"))).over(window)

    def is_suppressed_by(other: Column) -> Column:
        overlap = least(stop, other["stop"]) - greatest(start, other["start"])
        return (other["rank"] < rank) & (2 * overlap > stop - start)

    best_spans = spans.withColumn("rivals", neighbours).filter(
        ~exists("rivals", is_suppressed_by)
    )
    return best_spans.select("doc", "license_id", "dice")


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, standardise the spelling of "license" and strip copyright notices."""
    standardised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_replace(standardised, COPYRIGHT_NOTICE, " ")


def _words() -> Column:
    return regexp_extract_all("text", lit(WORD_PATTERN), 0)


def _contains_any_bigram(bigrams: list[str]) -> Column:
    """Return whether ``text`` contains any of ``bigrams``."""
    first_words = sorted({bigram.split(" ")[0] for bigram in bigrams})

    def has_match(words: Column) -> Column:
        def starts_bigram(word: Column, pos: Column) -> Column:
            return word.isin(first_words) & concat_ws(
                " ", word, get(words, pos + 1)
            ).isin(bigrams)

        return size(F.filter(words, starts_bigram)) > 0

    return bind_once(_words(), has_match)


def _sentence_starts() -> Column:
    """Flag each word of ``text`` that starts a sentence or line, and append a True end sentinel."""

    def flag_first_word(sentence: Column) -> Column:
        words = regexp_extract_all(sentence, lit(WORD_PATTERN), 0)
        return transform(words, lambda _, pos: pos == 0)

    return array_append(
        flatten(transform(split("text", SENTENCE_END), flag_first_word)), True
    )


def _bigrams() -> Column:
    """Return the bigrams of ``text`` in order, including duplicates."""

    def build_bigrams(words: Column) -> Column:
        next_words = transform(words, lambda _, pos: get(words, pos + 1))
        bigrams = zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
        return array_compact(bigrams)

    return bind_once(_words(), build_bigrams)


def _explode_distinct_bigrams(count_col: str) -> Column:
    """Explode ``text`` into one row per distinct ``bigram``, with their count in ``count_col``."""

    def with_count(bigrams: Column) -> Column:
        return transform(
            bigrams, lambda x: struct(x.alias("bigram"), size(bigrams).alias(count_col))
        )

    return inline(bind_once(array_distinct(_bigrams()), with_count))


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    pairs_df = spark.sql(
        "SELECT posexplode(from_json(:pairs, 'array<array<string>>')) AS (template_no, pair)",
        {"pairs": json.dumps(list(templates))},
    )
    license_id = col("pair")[0].alias("license_id")
    text = _normalise_text(col("pair")[1])
    return pairs_df.select("template_no", license_id, text.alias("text"))


def _select_prefilter_bigrams(
    template_bigrams: DataFrame, min_ratio: float
) -> list[str]:
    """Select bigrams for prefix filtering: a text that contains none of them can be skipped.

    A match shares at least ``min_ratio`` of a template's bigrams, so it must contain one from any
    subset larger than the remainder. The longest are chosen, as the least likely in unrelated text.
    """
    longest_first = Window.partitionBy("template_no").orderBy(
        length("bigram").desc(), "bigram"
    )
    ranked = template_bigrams.withColumn("rank", row_number().over(longest_first))
    selected = ranked.filter(col("rank") <= col("n_template") * (1 - min_ratio) + 1)
    return sorted(row.bigram for row in selected.select("bigram").distinct().collect())
