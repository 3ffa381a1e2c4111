"""Exact Jaccard similarity join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A @ A.T contains all pairwise overlaps. Rows of A are
deduplicated, rows likely to overlap are grouped into blocks, and a task multiplies one pair of
blocks (a tile) at a time. It returns link counts and a spanning forest, never the pairs themselves.

Tiles are pruned by length and prefix filtering. At threshold t, a set of n shingles can only match
sets of size t*n to n/t, and must share at least t*n shingles with them. Under any global shingle
order, the first k shared shingles therefore fall within its first n - t*n + k (its prefix). A tile
is computed only if the prefixes of its two blocks share k shingles. Rare shingles sort first, which
affects the cost but never the result. Shingles are compared by 64-bit hash, sets by 128-bit hash.

When link counts are not needed, a tile is also skipped if both blocks are already in the same
connected component. A large cluster of near-duplicates is first connected using one tile per block,
and its remaining tiles are skipped, so its cost is linear rather than quadratic in its size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from merloom import scratch
from merloom.llm.corpus import (
    DOC_KEY_TYPE,
    limit_arrow_batch_size,
    select_keyed_rows,
    select_keyed_texts,
)
from merloom.llm.kernels.batches import split_by_text_bytes
from merloom.llm.kernels.shingles import (
    SKETCH_SHAPE,
    Shingles,
    jaccard_match_matrix,
    sketch_costs,
    label_components,
)
from merloom.operators.graphs import ConnectedComponents
from merloom.operators.joins import (
    Lookup,
    block_join,
    build_group_lookup,
    hint_shuffle_join,
)

BLOCK_SHINGLES = 2**20
CROWD_BLOCKS = 8
SKETCH_SLICES = 64
SKETCHES_PER_SUM = 1024
BLOCK_TYPE = "struct<home: bigint, part: bigint>"

GroupKey = tuple[pa.Scalar, ...]


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking shingle sets with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. Return each row's ``doc`` key,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``is_linked`` (has any match) and ``is_first`` (sorts first in its component). ``count_links``
    adds ``n_links``, the number of matching rows, and does not affect the components.

    The threshold is inclusive. A text shorter than ``shingle_words`` has one shingle; null and
    empty texts have none and never match. Matching ignores ids, so duplicate rows match each other.
    Null ids sort last, and ties are broken by text hash. Extra columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, block_sets) < 1:
        raise ValueError("threshold must be in (0, 1], and the sizes must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    bound = Fraction(threshold).limit_denominator(10**6)
    rows = select_keyed_texts(docs)
    with scratch.scope(docs.sparkSession) as keep_result:
        signatures = _with_signatures(rows, shingle_words, bound)
        sets = signatures.filter(col("set_no") == col("row_no"))
        tile_links = _compute_tile_links(
            rows, sets, shingle_words, bound, block_sets, count_links
        )
        labelled = _with_component_labels(signatures, sets, tile_links).withColumn(
            "is_linked", col("n_links") > 0
        )
        return keep_result(labelled if count_links else labelled.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component from ``jaccard_components``, preserving all columns.

    If several rows share that id and text, only one is kept. Rows with no words are always kept.
    """
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    key_counts = components.filter("is_linked").groupBy("doc", "is_first").count()
    n_rows = col("count")
    duplicate_keys = Lookup(
        key_counts.filter(~col("is_first") | (n_rows > 1)), ["doc"], load=n_rows
    )
    deduplicated = duplicate_keys.attach(select_keyed_rows(docs), "left_anti")
    if not duplicate_keys.table.filter("is_first").isEmpty():
        tied_rows = duplicate_keys.attach(select_keyed_rows(docs)).filter("is_first")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("doc").agg(min_by("row", col("row").cast("string")))
        )
    return deduplicated.select("row.*")


def _with_signatures(rows: DataFrame, width: int, bound: Fraction) -> DataFrame:
    """Compute each row's prefix and its set's ``set_no``, ``n_copies`` and ``first`` document."""
    costs = rows.sparkSession.sparkContext.broadcast(
        sketch_costs(_build_frequency_sketch(rows, width))
    )
    schema = f"doc {DOC_KEY_TYPE}, digest binary, size bigint, needed bigint, prefix array<bigint>"
    signatures = rows.mapInArrow(
        partial(_compute_signatures, costs, width, bound), schema
    )
    signatures = scratch.stage(
        signatures.withColumn("row_no", monotonically_increasing_id())
    )
    sort_key = struct(isnull("doc.doc_id").alias("is_null"), "doc")
    by_digest = signatures.filter(col("size") > 0).groupBy("digest")
    set_stats = by_digest.agg(
        F.min("row_no").alias("set_no"),
        count("*").alias("n_copies"),
        F.min(sort_key).alias("first"),
    )
    duplicate_sets = Lookup(
        set_stats.filter(col("n_copies") > 1), ["digest"], col("n_copies")
    )
    defaults = {"set_no": col("row_no"), "n_copies": lit(1), "first": sort_key}
    return duplicate_sets.attach(signatures, "left").withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _build_frequency_sketch(rows: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size sketch of word and shingle frequencies, aggregated by slice."""
    schema = "team bigint, slice bigint, counts binary"

    def serialize_slice(
        group_id: int, slice_id: int, counts: np.ndarray
    ) -> pa.RecordBatch:
        payload = counts.astype(np.min_scalar_type(counts.max())).tobytes()
        return pa.record_batch(
            {"team": [group_id], "slice": [slice_id], "counts": [payload]}
        )

    def deserialize_counts(payload: bytes) -> np.ndarray:
        itemsize = len(payload) * SKETCH_SLICES // math.prod(SKETCH_SHAPE)
        return np.frombuffer(payload, f"u{itemsize}").astype(np.int64)

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH_SHAPE, np.int64)
        for batch in split_by_text_bytes(batches):
            Shingles(batch["text"], width).count_into(sketch)
        for slice_id, counts in enumerate(sketch.reshape(SKETCH_SLICES, -1)):
            if counts.any():
                yield serialize_slice(
                    TaskContext.get().partitionId() // SKETCHES_PER_SUM,
                    slice_id,
                    counts,
                )

    def sum_slices(
        key: GroupKey, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            deserialize_counts(payload.as_py())
            for batch in batches
            for payload in batch["counts"]
        )
        yield serialize_slice(0, key[0].as_py(), total)

    slices = rows.select("text").mapInArrow(sketch_partition, schema)
    partial_sums = slices.groupBy("slice", "team").applyInArrow(sum_slices, schema)
    sketch = np.zeros(SKETCH_SHAPE, np.int64)
    for row in partial_sums.groupBy("slice").applyInArrow(sum_slices, schema).collect():
        sketch.reshape(SKETCH_SLICES, -1)[row["slice"]] = deserialize_counts(
            row["counts"]
        )
    return sketch


def _compute_signatures(
    costs: Broadcast, width: int, bound: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * bound.numerator // bound.denominator)

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        """Return the prefix filter's k, which grows with set size because chance overlap does."""
        return np.minimum(min_overlap(sizes), 4 + sizes // 64)

    for batch in split_by_text_bytes(batches):
        sets = list(Shingles(batch["text"], width).rarest_first(costs.value))
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes - min_overlap(sizes) + min_prefix_overlap(sizes)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": sizes,
                "needed": min_prefix_overlap(min_overlap(sizes)),
                "prefix": [
                    shingles[:length]
                    for shingles, length in zip(sets, prefix_lengths, strict=True)
                ],
            }
        )


def _compute_tile_links(
    rows: DataFrame,
    sets: DataFrame,
    width: int,
    bound: Fraction,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Multiply all candidate tiles if ``count_links``, otherwise enough to find the components."""
    members, shared_postings = _assign_buckets(sets)
    block_assignments, pairs = _plan_blocks_and_pairs(
        members, shared_postings, bound, block_sets
    )
    large_bucket_pairs = pairs.filter(least("a.n_parts", "b.n_parts") > CROWD_BLOCKS)
    if count_links or large_bucket_pairs.isEmpty():
        return scratch.stage(
            _multiply(rows, block_assignments, _all_tiles(pairs), width, bound)
        )
    spanning_links = scratch.stage(
        _multiply(
            rows, block_assignments, _spanning_tiles(large_bucket_pairs), width, bound
        )
    )
    members = _rebucket_large_components(members, spanning_links, block_sets)
    block_assignments, pairs = _plan_blocks_and_pairs(
        members, shared_postings, bound, block_sets
    )
    return spanning_links.union(
        scratch.stage(
            _multiply(rows, block_assignments, _all_tiles(pairs), width, bound)
        )
    )


def _assign_buckets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each candidate set's bucket (``home``) and the postings of shared prefix shingles.

    Sets are bucketed by size range and by the most frequent shingle in their prefix, so comparing
    near-duplicates takes few tiles.
    """
    postings = sets.select("set_no", explode("prefix").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(count("*").alias("n_holders"))
    shared_shingles = Lookup(
        shingle_counts.filter(col("n_holders") > 1), ["shingle"], col("n_holders")
    )
    shared_postings = scratch.stage(shared_shingles.attach_by_shuffle(postings))
    anchors = shared_postings.groupBy("set_no").agg(
        count("*").alias("n_shared"),
        F.max(struct("n_holders", "shingle")).alias("anchor"),
    )
    bucket = xxhash64("anchor", floor(2 * log2("size"))).alias("home")
    candidates = sets.join(hint_shuffle_join(anchors), "set_no").filter(
        col("n_shared") >= col("needed")
    )
    members = scratch.stage(
        candidates.select("doc", "set_no", "n_copies", "size", "needed", bucket)
    )
    return members.withColumn("crowd", lit(None).cast("bigint")), shared_postings


def _rebucket_large_components(
    members: DataFrame, tile_links: DataFrame, block_sets: int
) -> DataFrame:
    """Move each multi-block component to its own buckets, storing its root in ``crowd``."""
    labelled = scratch.stage(
        _build_components(tile_links).label(members, "set_no", "root")
    )
    with_block_counts = build_group_lookup(
        labelled, ["root"], n_parts=_block_count(block_sets)
    ).attach(labelled)
    large_component_id = when(col("n_parts") > 1, col("root"))
    rebucketed = with_block_counts.withColumns(
        {"crowd": large_component_id, "home": xxhash64("home", large_component_id)}
    )
    return scratch.stage(rebucketed.select(members.columns))


def _block_count(block_sets: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs."""
    fractional_blocks = greatest(
        count("*") / block_sets, F.sum("size") / BLOCK_SHINGLES
    )
    return least(ceil(fractional_blocks), count("*"))


def _plan_blocks_and_pairs(
    members: DataFrame, shared_postings: DataFrame, bound: Fraction, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``block`` in its bucket, and the candidate bucket pairs (``a``, ``b``).

    Pairs already known to be in the same large component are excluded.
    """
    buckets = build_group_lookup(
        members,
        ["home"],
        crowd=F.min("crowd"),
        n_sets=count("*"),
        n_parts=_block_count(block_sets),
        smallest=F.min("size"),
        largest=F.max("size"),
        fewest=F.min("needed"),
    )
    bucket_postings = (
        shared_postings.join(hint_shuffle_join(members), "set_no")
        .select("shingle", "home")
        .distinct()
    )
    bucket_stats = struct(*buckets.table.columns)
    bucket_postings = scratch.stage(
        buckets.attach(bucket_postings).select("shingle", bucket_stats.alias("a"))
    )
    a, b = col("a"), col("b")
    lower_size = greatest(a.smallest, b.smallest)
    upper_size = least(a.largest, b.largest)
    cross_pairs = (
        block_join(bucket_postings, bucket_postings.toDF("shingle", "b"), ["shingle"])
        .filter(
            (a.home < b.home)
            & (upper_size * bound.denominator >= lower_size * bound.numerator)
        )
        .groupBy(a, b)
        .count()
        .filter(col("count") >= greatest(a.fewest, b.fewest))
        .drop("count")
    )
    self_pairs = buckets.table.filter(col("n_sets") > 1).select(
        bucket_stats, bucket_stats
    )
    pairs = cross_pairs.union(self_pairs).filter(
        coalesce(a.crowd != b.crowd, lit(True))
    )
    block = struct("home", pmod(xxhash64("set_no"), "n_parts").alias("part"))
    block_assignments = buckets.attach(members).select(
        "doc", "set_no", "n_copies", block.alias("block")
    )
    return block_assignments, scratch.stage(pairs)


def _all_tiles(pairs: DataFrame) -> DataFrame:
    """Expand each bucket pair into all of its tiles, as ``left`` and ``right`` blocks."""
    tiles = pairs
    for name, bucket in (("left", col("a")), ("right", col("b"))):
        parts = tiles.withColumn("part", explode(sequence(lit(0), bucket.n_parts - 1)))
        tiles = parts.withColumn(name, struct(bucket.home.alias("home"), "part"))
    return scratch.stage(
        tiles.select("left", "right").filter(col("left") <= col("right"))
    )


def _spanning_tiles(pairs: DataFrame) -> DataFrame:
    """Return tiles linking each bucket's blocks as a binary tree, and paired buckets by root."""
    last_part = when(col("a.home") == col("b.home"), col("a.n_parts") - 1).otherwise(0)
    parts = pairs.withColumn("part", explode(sequence(lit(0), last_part)))
    left = struct("a.home", shiftright("part", 1).alias("part"))
    return parts.select(left.alias("left"), struct("b.home", "part").alias("right"))


def _multiply(
    rows: DataFrame, members: DataFrame, tiles: DataFrame, width: int, bound: Fraction
) -> DataFrame:
    """Return each linked set's ``n_links`` and ``root`` (smallest reachable set) per tile."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches):
            sets = pa.array(Shingles(batch["text"], width).sets())
            yield batch.drop_columns("text").append_column("shingles", sets)

    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    required_sets = Lookup(
        members.join(tile_blocks.select("block").distinct(), "block", "left_semi"),
        ["doc"],
    )
    texts = (
        required_sets.attach(rows)
        .select("block", "set_no", "n_copies", "text")
        .distinct()
    )
    schema = (
        f"block {BLOCK_TYPE}, set_no bigint, n_copies bigint, shingles array<bigint>"
    )
    return (
        Lookup(tile_blocks, ["block"])
        .attach(texts.mapInArrow(compute_shingles, schema))
        .withColumn("block", col("block") == col("left"))
        .withColumnRenamed("block", "is_left")
        .groupBy("left", "right")
        .applyInArrow(
            _make_tile_multiplier(bound), "set_no bigint, root bigint, n_links bigint"
        )
    )


def _make_tile_multiplier(bound: Fraction) -> Callable[[GroupKey, pa.Table], pa.Table]:
    def multiply_tile(blocks: GroupKey, tile: pa.Table) -> pa.Table:
        set_ids = tile["set_no"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        is_left = tile["is_left"].to_numpy()
        sets = tile["shingles"].combine_chunks()
        is_diagonal = blocks[0] == blocks[1]
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_left == is_diagonal)
        links = jaccard_match_matrix(sets.take(left), sets.take(right), bound)
        links = np.triu(links, 1) if is_diagonal else links
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += links @ n_copies[right]
        n_links[right] += n_copies[left] @ links
        rows, columns = np.nonzero(links)
        roots = label_components(np.array([left[rows], right[columns]]), len(tile))
        result = pa.table(
            {"set_no": set_ids, "root": set_ids[roots], "n_links": n_links}
        )
        return result.filter(n_links > 0)

    return multiply_tile


def _build_components(tile_links: DataFrame) -> ConnectedComponents:
    return ConnectedComponents(
        tile_links.select(col("set_no").alias("a"), col("root").alias("b"))
    )


def _with_component_labels(
    signatures: DataFrame, sets: DataFrame, tile_links: DataFrame
) -> DataFrame:
    linked_sets = tile_links.groupBy("set_no").agg(F.sum("n_links").alias("n_others"))
    linked_sets = linked_sets.join(sets.select("set_no", "n_copies", "first"), "set_no")
    linked_sets = scratch.stage(
        _build_components(tile_links).label(linked_sets, "set_no", "root")
    )
    with_canonical_doc = build_group_lookup(
        linked_sets, ["root"], leader=F.min("first")
    ).attach(linked_sets)
    set_lookup = Lookup(
        with_canonical_doc.select("set_no", "n_others", "leader"), ["set_no"]
    )
    canonical_doc = coalesce("leader", "first")["doc"]
    return set_lookup.attach(signatures.drop("prefix"), "left").select(
        "doc",
        "doc.doc_id",
        col("size").alias("n_shingles"),
        canonical_doc["doc_id"].alias("component_id"),
        (col("n_copies") - 1 + coalesce("n_others", lit(0))).alias("n_links"),
        (canonical_doc == col("doc")).alias("is_first"),
    )
