"""A positional inverted index with phrase and proximity search, using only Spark built-ins.

The index is partitioned by document: each task sorts the postings of its own documents by term and
writes them as one segment. Building it needs no shuffle, so even very frequent terms cause no
skew. Terms are stored as 64-bit hashes.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    rank,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from merloom import scratch
from merloom.llm.corpus import select_keyed_texts, to_char_class
from merloom.operators.joins import Lookup, hint_shuffle_join

SEPARATORS = [
    character for character in map(chr, range(128)) if not character.isalnum()
]
WORD = f"[^{to_char_class(SEPARATORS)}]+"


def extract_index_words(text: Column) -> Column:
    """Tokenise ``text`` into runs of digits, letters and non-ASCII characters."""
    return regexp_extract_all(text, lit(WORD), 0)


def hash_term(word: Column) -> Column:
    """Hash ``word`` after lowercasing only A-Z, with a fast path for pure ASCII words."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = length(word) == octet_length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(translated))


def build_postings(docs: DataFrame) -> DataFrame:
    """Return the ``term``, ``row_no`` and ``position`` of every word, ready to be written.

    Each row of ``docs`` ends with a sentinel posting that has a null term and the key ``doc``.
    """
    with_sentinel = array_append(
        extract_index_words(col("text")), lit(None).cast("string")
    )
    numbered = select_keyed_texts(docs).withColumn(
        "row_no", monotonically_increasing_id()
    )
    words = numbered.select(
        "doc", "row_no", posexplode(with_sentinel).alias("position", "word")
    )
    is_word = col("word").isNotNull()
    return words.select(
        when(is_word, hash_term(col("word"))).alias("term"),
        "row_no",
        "position",
        when(~is_word, col("doc")).alias("doc"),
    ).sortWithinPartitions("term")


class PositionalIndex:
    """A searchable index over the stored output of ``build_postings``."""

    def __init__(self, postings: DataFrame):
        self._postings = postings

    @classmethod
    def save(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Write a reusable index of ``docs`` to the new directory ``path`` and open it."""
        build_postings(docs).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Open a saved index."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``row_no``, the key ``doc`` and ``n_words`` of each indexed row."""
        n_words = col("position").cast("bigint").alias("n_words")
        return self._postings.filter(col("term").isNull()).select(
            "row_no", "doc", n_words
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``row_no``, ``start`` and ``distance`` of every match.

        ``phrases`` has a unique ``phrase_id`` and its ``words``. A phrase's rarest word anchors
        ``start``; every other word must be within ``slop`` of its expected position. ``distance``
        is the sum of their absolute shifts, so it is 0 for an exact match.

        The postings of the rarest word generate the candidates, and the second rarest prunes nearly
        all false positives. Longer posting lists are then read only for the remaining documents.
        """
        terms = self._by_rarity(phrases)
        match_key = ["phrase_id", "row_no", "start", "n_terms"]
        postings = self._postings.select("term", "row_no", "position")
        start = (col("position") - col("offset")).alias("start")
        term_phrases = collect_list(struct("phrase_id", "offset", "n_terms")).alias(
            "phrases"
        )
        rarest = (
            terms.filter(col("rank") == 1).groupBy("term", "count").agg(term_phrases)
        )
        hits = Lookup(rarest, ["term"], load=col("count") * size("phrases")).attach(
            postings
        )
        candidates = hits.select("row_no", "position", inline("phrases"))
        candidates = candidates.select("phrase_id", "row_no", start, "n_terms")

        second_rarest = terms.filter(col("rank") == least(lit(2), "n_terms"))
        pruned = (
            _match_phrase_terms(candidates, second_rarest, postings, slop)
            .select(match_key)
            .distinct()
        )
        pruned = scratch.stage(pruned)
        pruned_postings = Lookup(pruned.select("row_no").distinct(), ["row_no"]).attach(
            postings, "left_semi"
        )
        return (
            _match_phrase_terms(pruned, terms, pruned_postings, slop)
            .groupBy(*match_key, "offset")
            .agg(F.min(F.abs("shift")).alias("off_by"))
            .groupBy(match_key)
            .agg(count("*").alias("n_found"), F.sum("off_by").alias("distance"))
            .filter(col("n_found") == col("n_terms"))
            .select("phrase_id", "row_no", "start", "distance")
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase ``term`` with its ``offset``, corpus ``count`` and rarity ``rank``."""
        n_terms = size("words").alias("n_terms")
        words = posexplode("words")
        terms = phrases.select("phrase_id", n_terms, words.alias("offset", "word"))
        terms = scratch.stage(
            terms.withColumn("term", hash_term(col("word"))).drop("word")
        )
        lookup = Lookup(terms.select("term").distinct(), ["term"])
        # Never shuffle postings by term: if the lookup is too large to filter by, count all terms.
        postings = self._postings.select("term")
        counts = (
            (lookup.attach(postings) if lookup.is_small else postings)
            .groupBy("term")
            .count()
        )
        rarest_first = Window.partitionBy("phrase_id").orderBy("count", "offset")
        ranked = terms.join(counts, "term", "left").withColumn(
            "rank", rank().over(rarest_first)
        )
        return scratch.stage(ranked)


def _match_phrase_terms(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return one row per candidate, phrase term and ``shift`` that has a match in ``postings``."""
    lookup = Lookup(terms.select("phrase_id", "term", "offset"), ["phrase_id"])
    positions = (
        lookup.attach(candidates)
        .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
        .withColumn("position", col("start") + col("offset") + col("shift"))
    )
    term_counts = terms.select("term", "count").distinct()
    term_postings = Lookup(term_counts, ["term"], load=col("count")).attach(
        postings, "left_semi"
    )
    return positions.join(
        hint_shuffle_join(term_postings), ["row_no", "position", "term"], "left_semi"
    )
