"""Shared helpers for the corpus operators: document projections and row-level filters."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from merloom.operators.joins import Lookup

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Distinguishes rows even when ids are null or duplicated. Struct equality is null-safe per field.
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Several copies of each batch (64 MB by default) are held outside the executor's heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * 2**20)


def text_or_empty(column: str = "text") -> Column:
    """Return ``column``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def to_char_class(characters: Iterable[str]) -> str:
    """Escape each of the ASCII ``characters`` for use inside a regex character class.

    Java matches an enumerated class with one table lookup. It tests ranges sequentially, which is
    many times slower.
    """
    return "".join(f"\\x{ord(character):02X}" for character in characters)


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and a non-null ``text``."""
    return docs.select(_doc_key(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(_doc_key(), struct("*").alias("row"))


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the ``doc`` key, preserving all columns."""
    rejected_keys = Lookup(rejected.select("doc").distinct(), ["doc"])
    return rejected_keys.attach(select_keyed_rows(docs), "left_anti").select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


class WorkerSingleton[T]:
    """An object built once per Python worker from a broadcast model and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *model: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"model": model})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["model"])
        return cache["built"]


def _doc_key() -> Column:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("doc")
