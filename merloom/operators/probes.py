"""Search for a panel of short DNA probes of different lengths, on both strands, in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
)

from merloom.functions import dna, text
from merloom.operators.joins import Lookup
from merloom.operators.kmers import extract_text_kmers
from merloom.operators.segments import SEGMENT_COLUMNS


class ProbePanel:
    """A case-insensitive panel of probes (``probe_id``, ``bases``). Invalid DNA is ignored.

    Every position is joined to the probes on a seed as long as the shortest probe, and only seed
    matches are compared in full. Build the segments to be searched with k set to ``longest``.
    """

    def __init__(self, probes: DataFrame):
        bases = lower("bases")
        strands = posexplode(array(bases, dna.reverse_complement(bases)))
        patterns = probes.filter(dna.is_valid_dna(bases)).select(
            "probe_id", strands.alias("strand", "pattern")
        )
        length = F.length("pattern")
        length_bounds = patterns.agg(F.min(length), F.max(length)).first()
        self._seed, self.longest = (bound or 1 for bound in length_bounds)
        seeded = patterns.withColumn("kmers", text.head(col("pattern"), self._seed))
        self._patterns = Lookup(seeded, ["kmers"])

    def hits(self, segments: DataFrame) -> DataFrame:
        """Return one row per match, with the segments' keys, ``probe_id`` and ``is_reverse``."""
        keys = segments.drop(*SEGMENT_COLUMNS).columns
        # Plain ASCII is quick to slice, and the padding gives the last positions a full window.
        ascii_text = regexp_replace("text", dna.NON_BASE_PATTERN, "n")
        padded = segments.withColumn(
            "text", concat(ascii_text, lit("n" * self.longest))
        )
        seeds = extract_text_kmers(padded, self.longest).withColumns(
            {"ahead": col("kmers"), "kmers": text.head(col("kmers"), self._seed)}
        )
        return (
            self._patterns.attach(seeds)
            .filter(col("ahead").startswith(col("pattern")))
            .select(*keys, "probe_id", (col("strand") == 1).alias("is_reverse"))
        )
