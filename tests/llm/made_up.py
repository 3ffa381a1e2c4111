"""Synthetic test documents, including edge-case rows that every operator must accept."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "an ble ción er eau ing ka lo mi ne ön ré sch ta th ung".split()
FUNCTION_WORDS = "the of and to in is".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row row_no words size offset start count kept _0 _load _salt".split()
)


def prose(n_words: int, seed: object) -> str:
    """Generate sentences of synthetic words, with about 40 words per line."""
    rng, words = random.Random(str(seed)), []
    for i in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + (".\n" if i % 40 == 0 else ". " if i % 10 == 0 else " "))
    return "".join(words).strip()


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(4)}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "x"),
    (
        9005,
        "Ünï  cödé　 𝔘𝔫𝔦 梦梦 ΟΔΟΣ é İ \x00 \x1c  it's <|endoftext|> a  <|endoftext|>",
    ),
    (9006, prose(30_000, "very long")),
    (9007, prose(70, "repeated row")),
    (9007, prose(70, "repeated row")),
    (9008, prose(70, "one id")),
    (9008, prose(70, "two texts")),
    (None, prose(70, "no id")),
    (None, prose(70, "repeated row")),
    (None, None),
    (-5, "z" * 3000),
]


def make_dataframe(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, adding ``CONFLICTING_COLUMN_NAMES``."""
    ids, texts = ([row[column] for row in rows] for column in range(2))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = {
        name: when(col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def to_multiset(rows: DataFrame | Iterable[Iterable], *columns: str) -> Counter:
    """Count the occurrences of each row, converting lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.select(*columns).collect() if columns else rows)
    )
