"""Jobs that train, evaluate and apply classifiers on k-mer features.

Each job holds out the labelled rows whose id is divisible by 5 as the ``test`` split, and fits
feature selection, IDF and the model on the rest. The fitted model is saved as ``model`` and the
test metrics as the ``evaluation`` report. With ``retrain=False``, a job loads the model that a
previous run saved in ``output_dir``.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    IndexToString,
    Normalizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc_nulls_last,
    lit,
    when,
)

from merloom import scratch
from merloom.functions import dna, weights
from merloom.operators.centroids import fit_centroids, predict_nearest_centroid
from merloom.operators.index import KmerIndex
from merloom.operators.joins import Lookup, hint_shuffle_join
from merloom.operators.kmers import extract_dna_kmers, decode_kmers
from merloom.operators.vectors import count_vectors, ml_vector
from merloom.plans.corpus import (
    FILE_KEYS,
    PROTEIN_KEYS,
    SAMPLE_KEYS,
    load_distinct_reads,
    load_file_labels,
    load_genome_segments,
    segment_proteins,
    load_sample_segments,
)
from merloom.plans.reads import COHORTS, contrast_cohorts
from merloom.sources.outputs import write_report, save_table
from merloom.sources.tables import read_table

_TEST_SPLIT_MODULUS = 5


def taxon_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 6,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict each genome's taxon from its k-mer TF-IDF using logistic regression."""
    output_dir = scratch.resolve_output_folder(spark, output_dir, "taxon_classifier")
    vectors = count_vectors(load_genome_segments(spark, data_dir, k), FILE_KEYS, k)
    examples = _build_labelled_examples(
        vectors.select(*FILE_KEYS, ml_vector().alias("counts")),
        load_file_labels(spark, data_dir, "taxon_id"),
        col("taxon_id"),
    )
    if retrain and _filter_training_rows(examples).isEmpty():
        predictions = examples.withColumn("predicted", lit(None).cast("string"))
    else:
        classifier = LogisticRegression(family="multinomial", regParam=0.5, maxIter=20)
        predictions = _model(examples, classifier, output_dir, retrain).transform(
            examples
        )
    predictions = scratch.stage(
        predictions.select(*FILE_KEYS, "data_split", "label", "predicted")
    )
    _report_accuracy(predictions, output_dir)
    return predictions.select(
        *FILE_KEYS,
        "data_split",
        col("label").cast("bigint").alias("label_taxon"),
        col("predicted").cast("bigint").alias("predicted_taxon"),
    )


def protein_family_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict each protein's family with a nearest-centroid classifier on peptide TF-IDF."""
    output_dir = scratch.resolve_output_folder(
        spark, output_dir, "protein_family_classifier"
    )
    proteins = read_table(spark, data_dir, "protein_records")
    family = col("family_name")
    split = _split("protein_id", family).alias("data_split")
    labels = proteins.select(*PROTEIN_KEYS, split, family.alias("label"))
    # Set member only for training proteins, so total_members is the training document frequency.
    index = KmerIndex(
        segment_proteins(proteins, k), PROTEIN_KEYS, k, member=when(split == "train", 0)
    )
    if retrain:
        idf = weights.idf(lit(index.n_members), col("total_members"), smooth=True)
        entries = index.entries("kmers", "kmer_count", "total_members").withColumn(
            "idf", idf
        )
        train_entries = Lookup(_filter_training_rows(labels), PROTEIN_KEYS).attach(
            entries
        )
        save_table(fit_centroids(train_entries, "protein_id"), f"{output_dir}/model")
    model = spark.read.parquet(f"{output_dir}/model")
    nearest_centroids = predict_nearest_centroid(index.counts(), "protein_id", model)
    predictions = scratch.stage(
        labels.join(hint_shuffle_join(nearest_centroids), "protein_id")
    )
    _report_accuracy(predictions, output_dir)
    return predictions.withColumnsRenamed(
        {"label": "family_name", "predicted": "predicted_family"}
    )


def sample_cohort_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    n_features: int = 1000,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score each sample from 0 (control) to 1 (case) using only the k-mers in its reads.

    The k-mers with the highest chi-square between cohorts are saved as ``features`` and used as
    binary presence features. If the training split is missing a cohort, no model is fitted and
    all scores are 0.5.
    """
    output_dir = scratch.resolve_output_folder(
        spark, output_dir, "sample_cohort_classifier"
    )
    cohorts = read_table(spark, data_dir, "read_samples").select("sample_id", "cohort")
    label = when(col("cohort").isin(*COHORTS), col("cohort"))
    if retrain:
        train_samples = cohorts.filter(_split("sample_id", label) == "train")
        contrast = contrast_cohorts(
            load_distinct_reads(spark, data_dir), train_samples, k
        )
        top_kmers = contrast.orderBy(desc_nulls_last("chi_square"), "kmers").limit(
            n_features
        )
        save_table(decode_kmers(top_kmers, k), f"{output_dir}/features")
    features = spark.read.parquet(f"{output_dir}/features")
    vectors = _build_presence_vectors(
        load_sample_segments(spark, data_dir, k), features, k
    )
    examples = _build_labelled_examples(vectors, cohorts, label)

    if retrain and _filter_training_rows(examples).select(
        "label"
    ).distinct().count() < len(COHORTS):
        predictions = examples.withColumn("case_score", lit(0.5))
    else:
        model = _model(
            examples, LogisticRegression(regParam=1.0, maxIter=20), output_dir, retrain
        )
        case_index = model.stages[-1].getLabels().index("case")
        probability = vector_to_array(col("probability"))[case_index]
        # Round because the last digits depend on the order in which task gradients are aggregated.
        predictions = model.transform(examples).withColumn(
            "case_score", F.round(probability, 6)
        )
    _report_area_under_roc(predictions, output_dir)
    return predictions.select("sample_id", "data_split", "cohort", "case_score")


def _build_presence_vectors(
    segments: DataFrame, features: DataFrame, k: int
) -> DataFrame:
    """Build a binary ``counts`` vector over ``features`` for each sample with at least one k-mer.

    ``features`` is collected to the driver, so it must be small.
    """
    feature_lookup = features.select(dna.pack(col("kmers")), "kmers").toDF(
        "kmers", "feature"
    )
    joined = Lookup(feature_lookup, ["kmers"]).attach(
        extract_dna_kmers(segments, SAMPLE_KEYS, k), "left"
    )
    by_sample = joined.select(*SAMPLE_KEYS, "feature").distinct().groupBy(*SAMPLE_KEYS)
    vocabulary = sorted(features.select("kmers").toArrow()["kmers"].to_pylist()) or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="held", outputCol="counts"
    )
    return vectorizer.transform(
        by_sample.agg(collect_list("feature").alias("held"))
    ).drop("held")


def _split(id_col: str, label: Column) -> Column:
    is_held_out = col(id_col) % _TEST_SPLIT_MODULUS == 0
    return (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def _build_labelled_examples(
    vectors: DataFrame, labels: DataFrame, label: Column
) -> DataFrame:
    """Left-join ``labels`` on the first column of ``vectors``; add ``label`` and ``data_split``."""
    join_key = vectors.columns[0]
    new_columns = {"label": label.cast("string"), "data_split": _split(join_key, label)}
    return scratch.stage(
        vectors.join(labels, join_key, "left").withColumns(new_columns)
    )


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("data_split") == "train")


def _model(
    examples: DataFrame, classifier: LogisticRegression, output_dir: str, retrain: bool
) -> PipelineModel:
    """Return the pipeline that maps the ``counts`` vector to a ``predicted`` label.

    Fit and save it if ``retrain`` is set; otherwise load it from ``output_dir``.
    """
    path = f"{output_dir}/model"
    if not retrain:
        return PipelineModel.load(path)
    train_examples = _filter_training_rows(examples)
    indexer = StringIndexer(
        inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_examples)
    stages = [
        IDF(inputCol="counts", outputCol="tf_idf"),
        Normalizer(inputCol="tf_idf", outputCol="features"),
        classifier.setLabelCol("label_no"),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer_model.transform(train_examples))
    model.write().overwrite().save(path)
    return model


def _report_accuracy(predictions: DataFrame, output_dir: str) -> None:
    is_correct = col("predicted") == col("label")
    metrics = predictions.filter(col("data_split") == "test").agg(
        count("*").alias("test_rows"), avg(is_correct.cast("double")).alias("accuracy")
    )
    write_report(metrics, output_dir, "evaluation", logging.INFO)


def _report_area_under_roc(predictions: DataFrame, output_dir: str) -> None:
    """Report ROC AUC on the test split, or null if the split is missing a cohort."""
    is_case = (col("label") == "case").cast("double").alias("label")
    test_scores = scratch.stage(
        predictions.filter(col("data_split") == "test").select("case_score", is_case)
    )
    auc = None
    if test_scores.select("label").distinct().count() == len(COHORTS):
        auc = BinaryClassificationEvaluator(rawPredictionCol="case_score").evaluate(
            test_scores
        )
    metrics = test_scores.agg(
        count("*").alias("test_rows"), lit(auc).cast("double").alias("area_under_roc")
    )
    write_report(metrics, output_dir, "evaluation", logging.INFO)
