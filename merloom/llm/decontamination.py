"""Detect benchmark contamination in training documents by phrase search in a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from merloom import scratch
from merloom.llm.corpus import text_or_empty, exclude_docs
from merloom.llm.postings import PositionalIndex, extract_index_words, build_postings
from merloom.operators.joins import Lookup


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and return its ``contamination_report``."""
    with scratch.scope(docs.sparkSession) as keep_result:
        index = PositionalIndex(scratch.stage(build_postings(docs)))
        return keep_result(contamination_report(index, benchmark, window, slop))


def contamination_report(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Search ``index`` for every ``window``-word n-gram in the ``text`` of each ``item_id``.

    Return one row per indexed row, with the ``doc`` key, ``doc_id``, ``n_words``, ``n_hit`` (the
    number of words covered by a match), the matched ``item_ids`` sorted as strings, and
    ``contaminated``. ``slop`` allows matched words to be displaced by up to that many positions.

    An item shorter than ``window`` yields one n-gram; a null or empty item yields none. Item ids
    are deduplicated, and an item with a null id counts toward ``n_hit`` but is not listed. Null and
    empty documents are never contaminated. Null document ids and duplicate rows each get their own
    result. Extra columns are ignored. An empty benchmark flags no rows, and an empty index returns
    an empty result.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    phrases = scratch.stage(_benchmark_phrases(benchmark, window))
    phrase_metadata = phrases.select(
        "phrase_id", "item_ids", size("words").alias("n_terms")
    )
    matches = Lookup(phrase_metadata, ["phrase_id"]).attach(index.search(phrases, slop))
    matched_positions = sequence("start", col("start") + col("n_terms") - 1)
    hits = matches.groupBy("row_no").agg(
        array_distinct(flatten(collect_set(matched_positions))).alias("positions"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    valid_positions = F.filter(
        "positions", lambda pos: pos.between(0, col("n_words") - 1)
    )
    n_hit = coalesce(array_size(valid_positions), lit(0)).cast("bigint")
    return (
        index.documents()
        .join(hits, "row_no", "left")
        .select(
            "doc",
            "doc.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark n-gram, preserving all columns."""
    return exclude_docs(
        docs, find_contamination(docs, benchmark, window).filter("contaminated")
    )


def _benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct n-grams as phrases, each with the ``item_ids`` that contain it."""
    terms = col("terms")
    items = benchmark.select(
        col("item_id").cast("string"),
        extract_index_words(text_or_empty()).alias("terms"),
    ).filter(size(terms) > 0)
    starts = sequence(lit(1), greatest(size(terms) - window + 1, lit(1)))
    ngrams = explode(transform(starts, lambda start: F.slice(terms, start, window)))
    return (
        items.select("item_id", ngrams.alias("words"))
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", monotonically_increasing_id())
    )
