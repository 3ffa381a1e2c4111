"""Tests for held-out accuracy, absence of label leakage and model persistence."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from merloom.plans import models, topics
from tests import brute_force, made_up
from tests.comparison import rows


def evaluation(spark, output_dir) -> float:
    return spark.read.parquet(f"{output_dir}/_reports/evaluation").first()[1]


@pytest.mark.parametrize(
    ("job", "least"),
    [(models.taxon_classifier, 0.75), (models.protein_family_classifier, 0.85)],
)
def test_held_out_accuracy(spark, sample_data, tmp_path, job, least):
    predictions = rows(job(spark, f"{sample_data}/sf0.1", output_dir=str(tmp_path)))
    accuracy = np.mean(
        [label == pred for _, split, label, pred in predictions if split == "test"]
    )
    assert accuracy >= least
    assert evaluation(spark, tmp_path) == pytest.approx(accuracy)


def test_held_out_roc_auc(spark, sample_data, tmp_path):
    predictions = models.sample_cohort_classifier(
        spark, f"{sample_data}/sf0.1", output_dir=str(tmp_path)
    )
    scores = defaultdict(list)
    for _, split, cohort, score in rows(predictions):
        scores[split, cohort].append(score)
    score_diffs = np.subtract.outer(scores["test", "case"], scores["test", "control"])
    auc = np.mean(np.sign(score_diffs) + 1) / 2
    assert auc >= 0.75
    assert evaluation(spark, tmp_path) == pytest.approx(auc)


@pytest.mark.parametrize(
    ("job", "table", "column", "wrong_label"),
    [
        (models.taxon_classifier, "genome_files", 3, 555),
        (models.protein_family_classifier, "protein_records", 3, "unheard of"),
        (models.sample_cohort_classifier, "read_samples", 2, "case"),
    ],
    ids=["taxa", "families", "cohorts"],
)
def test_predictions_ignore_test_labels_and_match_after_model_reload(
    spark, data_dir, tables, tmp_path, job, table, column, wrong_label
):
    baseline = rows(job(spark, data_dir, output_dir=f"{tmp_path}/saved"))
    assert {row[1] for row in baseline} == {"train", "test", "unlabelled"}
    assert (
        rows(job(spark, data_dir, output_dir=f"{tmp_path}/saved", retrain=False))
        == baseline
    )

    relabelled = [
        row if row[0] % 5 else (*row[:column], wrong_label, *row[column + 1 :])
        for row in tables[table]
    ]
    actual = rows(
        job(spark, made_up.write(tmp_path / "tables", **{**tables, table: relabelled}))
    )
    assert [(row[0], row[3]) for row in actual] == [
        (row[0], row[3]) for row in baseline
    ]


def test_predictions_are_neutral_without_usable_training_data(spark, tables, tmp_path):
    labels = {"genome_files": [], "read_samples": [(1, "", "case"), (5, "", "control")]}
    data_dir = made_up.write(tmp_path, **{**tables, **labels})
    assert {row[3] for row in rows(models.taxon_classifier(spark, data_dir))} == {None}
    assert {
        row[3] for row in rows(models.sample_cohort_classifier(spark, data_dir))
    } == {0.5}


def test_label_of_single_training_row_is_always_predicted(spark, tables, tmp_path):
    data_dir = made_up.write(
        tmp_path,
        genome_lines=tables["genome_lines"],
        genome_files=[(1, "g.fa", None, 10, made_up.timestamp_for_day(0), None)],
        protein_records=[(1, "", "MKVLA", "porin"), (2, "", "QQQQ", None)],
    )
    assert {row[3] for row in rows(models.taxon_classifier(spark, data_dir))} == {10}
    assert {
        row[3] for row in rows(models.protein_family_classifier(spark, data_dir))
    } == {"porin"}


def test_topics_recover_the_mixture_of_two_sources(spark, tmp_path):
    rng = Random(6)
    sources = [made_up.random_sequence(rng, 120) for _ in range(2)]
    mixtures = {sample_id: sample_id % 11 for sample_id in range(33)}
    reads = [
        (
            10 * sample_id + i,
            sample_id,
            None,
            made_up.timestamp_for_day(0),
            sources[i < tenths],
        )
        for sample_id, tenths in mixtures.items()
        for i in range(10)
    ]
    data_dir = made_up.write(tmp_path, sample_reads=reads)
    result = topics.sample_kmer_topics(
        spark, data_dir, n_topics=2, output_dir=f"{tmp_path}/saved"
    )
    topic_weights = np.reshape([row[2] for row in rows(result)], (-1, 2))
    np.testing.assert_allclose(topic_weights.sum(axis=1), 1)
    assert abs(np.corrcoef(topic_weights[:, 0], list(mixtures.values()))[0, 1]) > 0.95
    totals = (
        spark.read.parquet(f"{tmp_path}/saved/topics")
        .groupBy("topic_no")
        .sum("probability")
    )
    assert dict(rows(totals)) == pytest.approx({0: 1, 1: 1})


def test_topic_model_trains_on_all_samples(spark, tmp_path):
    """With one topic, the fitted probabilities equal the k-mer frequencies across all reads."""
    rng = Random(8)
    reads = [
        (n, n, None, made_up.timestamp_for_day(0), made_up.random_sequence(rng, 4))
        for n in range(1500)
    ]
    data_dir = made_up.write(tmp_path, sample_reads=reads)
    output_dir = f"{tmp_path}/saved"
    topics.sample_kmer_topics(
        spark, data_dir, k=4, n_topics=1, n_passes=1, output_dir=output_dir
    )
    counts = Counter(brute_force.canonical(read[-1] for read in reads))
    probabilities = dict(
        rows(spark.read.parquet(f"{output_dir}/topics").select("kmers", "probability"))
    )
    assert {kmer: round(probabilities[kmer] * len(reads)) for kmer in counts} == counts
