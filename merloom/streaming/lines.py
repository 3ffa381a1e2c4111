"""Count k-mers in a stream of genome file lines. Each line must arrive once, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    inline,
    lit,
    struct,
)

from merloom.functions import text
from merloom.operators.index import KmerIndex
from merloom.operators.joins import Lookup
from merloom.operators.lines import clean_lines
from merloom.operators.ordered import with_lead
from merloom.operators.segments import line_partition_key, sequence_segments
from merloom.plans.corpus import FILE_KEYS
from merloom.scratch import stage
from merloom.session import estimate_tasks_for_rows
from merloom.sources.store import IncrementalStore, KmerStore, TableWriter, sum_deltas

_REGION_KEYS = (*FILE_KEYS, "region")
_LINE_ENDS_SCHEMA = (
    "file_id bigint, region bigint, line_no bigint, head string, tail string"
)


class LineCountStore(KmerStore, IncrementalStore):
    """Running k-mer counts per file, always equal to a batch count of the lines received so far.

    When a line arrives between two others, the k-mers spanning their line break are retracted. To
    support this, ``ends`` stores the prefix and suffix of every sequence line, and ``edges`` stores
    those of the first and last line per batch and region. A batch reads ``edges`` for its files,
    and ``ends`` for its regions from only the commits that contain them.
    """

    TABLES = {
        "counts": "file_id bigint, kmers string, kmer_count bigint",
        "ends": _LINE_ENDS_SCHEMA,
        "edges": _LINE_ENDS_SCHEMA,
    }

    def counts(self) -> DataFrame:
        """Return the current counts. Each task sums a bounded number of stored deltas."""
        deltas_df = self.rows("counts")
        n_tasks = estimate_tasks_for_rows(self.spark, deltas_df.count())
        return sum_deltas(
            deltas_df.repartition(n_tasks, *FILE_KEYS, "kmers"), "kmer_count"
        )

    def _apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        lines_df = clean_lines(batch_df).withColumn(
            "region", line_partition_key("line_no")
        )
        line = col("line_text")
        end_cols = {
            "head": text.head(line, self.k - 1),
            "tail": text.tail(line, self.k - 1),
        }
        new_ends_df = write("ends", lines_df.withColumns(end_cols))
        neighbours_df = stage(
            self._near(write("edges", _get_region_boundary_lines(new_ends_df)))
        )

        # Add the line breaks as of this batch and retract the previous ones. Most cancel out.
        additions_df = neighbours_df.union(new_ends_df).withColumn("sign", lit(1))
        signed_ends_df = additions_df.union(neighbours_df.withColumn("sign", lit(-1)))
        line_pairs_df = with_lead(
            signed_ends_df, [*FILE_KEYS, "sign"], "line_no", following=col("head")
        ).dropna()
        breaks_df = line_pairs_df.select(
            *_REGION_KEYS, concat("tail", "following").alias("line_text"), "sign"
        )
        sequences_df = sum_deltas(breaks_df, "sign").union(
            lines_df.select(*_REGION_KEYS, line, lit(1))
        )
        segments_df = sequence_segments(
            sequences_df, [*_REGION_KEYS, "sign"], line, self.k
        )
        counts_df = KmerIndex(segments_df, [*FILE_KEYS, "sign"], self.k).counts()
        write(
            "counts",
            counts_df.withColumn("kmer_count", col("sign") * col("kmer_count")),
        )

    def _near(self, new_edges_df: DataFrame) -> DataFrame:
        """Return stored line ends that include the neighbours of all lines in the given regions."""
        file_lookup = Lookup(new_edges_df.select(*FILE_KEYS).distinct(), FILE_KEYS)
        region_lookup = Lookup(
            new_edges_df.select(*_REGION_KEYS).distinct(), _REGION_KEYS
        )
        ends_df = self.rows("ends", self.commits_with("edges", region_lookup))
        other_edges_df = region_lookup.attach(
            file_lookup.attach(self.rows("edges"), "left_semi"), "left_anti"
        )
        return region_lookup.attach(ends_df, "left_semi").unionByName(other_edges_df)

    def _condensed(self) -> dict[str, DataFrame]:
        return {
            "counts": self.counts(),
            "edges": _get_region_boundary_lines(self.rows("edges")),
        }


def _get_region_boundary_lines(ends_df: DataFrame) -> DataFrame:
    line = struct("line_no", "head", "tail")
    boundary_lines = array_distinct(array(F.min(line), F.max(line))).alias("lines")
    return (
        ends_df.groupBy(*_REGION_KEYS)
        .agg(boundary_lines)
        .select(*_REGION_KEYS, inline("lines"))
    )
