"""Similarity and search stay exact in a corpus with many duplicates and near-duplicates."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from merloom import session
from merloom.operators.index import KmerKind
from merloom.plans.corpus import build_genome_index
from merloom.scratch import stage
from tests import made_up
from tests.comparison import rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write genomes of six genes from a small pool. All share one gene, and a third are identical."""
    rng = Random(11)
    shared_gene, *genes = (made_up.random_sequence(rng, 60) for _ in range(12))
    gene_sets = [genes[:5]] * 20 + [rng.sample(genes, 5) for _ in range(40)]
    rng.shuffle(gene_sets)
    files = {
        file_id: ["n".join([shared_gene, *gene_set])]
        for file_id, gene_set in enumerate(gene_sets)
    }
    queries = map(
        "n".join,
        [[shared_gene], genes[:2], [shared_gene, genes[7], genes[9]], genes[3:]],
    )
    return made_up.write(
        tmp_path_factory.mktemp("crowded"),
        genome_lines=made_up.to_line_rows(files),
        fasta_uploads=[
            (upload_id, "q", made_up.timestamp_for_day(0), query)
            for upload_id, query in enumerate(queries)
        ],
    )


def test_index_entries_merge_kmers_found_in_the_same_genomes(spark, crowded_dir):
    index = build_genome_index(spark, crowded_dir, 21, KmerKind.CANONICAL)
    merged_df = index.entries("kmers", "count_shared", "n_alike")
    unmerged_df = index.entries("kmers", "count_shared").withColumn("n_alike", lit(1))
    assert 5 * merged_df.count() < unmerged_df.count()
    totals = [
        rows(
            df.groupBy("file_id", "count_shared").agg(F.min("kmers"), F.sum("n_alike"))
        )
        for df in (merged_df, unmerged_df)
    ]
    assert totals[0] == totals[1]
