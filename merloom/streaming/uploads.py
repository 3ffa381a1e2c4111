"""Stream FASTA uploads as they arrive, without dropping late data.

``UploadTfStore`` and ``UploadIdfStore`` deduplicate internally, so ``follow`` can pass them the
stream unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length
from pyspark.sql.streaming import StreamingQuery

from merloom.operators.joins import Lookup, hint_shuffle_join
from merloom.operators.kmers import extract_text_kmers
from merloom.operators.segments import file_segments
from merloom.operators.tfidf import count_documents, document_frequencies, add_idf
from merloom.plans.incremental import UploadTfStore
from merloom.sources.outputs import save_table
from merloom.sources.store import IncrementalStore, KmerStore, TableWriter, sum_deltas
from merloom.streaming.runner import follow


class UploadIdfStore(UploadTfStore):
    """An ``UploadTfStore`` that also maintains document frequencies.

    A new version increments the count of each of its k-mers and decrements those of the version
    it replaces. Only the commits that added the replaced versions are scanned for their k-mers.
    """

    TABLES = {
        **UploadTfStore.TABLES,
        "frequencies": "kmers string, count_shared bigint",
        "corpus": "n_docs bigint",
    }

    def idf(self) -> DataFrame:
        """Return the IDF table for the current documents."""
        n_docs = self.rows("corpus").agg(F.sum("n_docs")).first()[0] or 0
        return add_idf(sum_deltas(self.rows("frequencies"), "count_shared"), n_docs)

    def _replace(self, uploads: DataFrame, write: TableWriter) -> DataFrame:
        replaced_versions = self.versions().join(uploads, "id_file", "left_semi")
        replaced_ids = Lookup(replaced_versions.select("upload_id"), ["upload_id"])
        stored_tf = self.rows("tf", self.commits_with("versions", replaced_ids))
        removed_tf = replaced_ids.attach(stored_tf, "left_semi")
        added_tf = super()._replace(uploads, write)
        deltas = added_tf.selectExpr("upload_id", "kmers", "1 AS count_shared").union(
            removed_tf.selectExpr("upload_id", "kmers", "-1")
        )
        write("frequencies", sum_deltas(deltas.drop("upload_id"), "count_shared"))
        write(
            "corpus",
            deltas.drop("kmers").distinct().agg(F.sum("count_shared").alias("n_docs")),
        )
        return added_tf

    def _condensed(self) -> dict[str, DataFrame]:
        return {
            **super()._condensed(),
            "frequencies": sum_deltas(self.rows("frequencies"), "count_shared"),
            "corpus": sum_deltas(self.rows("corpus"), "n_docs"),
        }


def save_idf_model(tf: DataFrame, k: int, model_dir: str) -> DataFrame:
    """Save the IDF of length-``k`` k-mers from stored term frequencies, ignoring duplicates."""
    doc_kmers = tf.filter(length("kmers") == k).select("id_file", "kmers").distinct()
    n_docs = count_documents(doc_kmers, ["id_file"])
    return save_table(add_idf(document_frequencies(doc_kmers), n_docs), model_dir)


class UploadScoreStore(KmerStore, IncrementalStore):
    """Per-upload anomaly scores against the model that ``save_idf_model`` wrote to ``model_dir``.

    ``score`` is the summed TF-IDF; ``unknown_count`` counts out-of-vocabulary k-mer occurrences.
    """

    TABLES = {
        "scores": "upload_id bigint, kmers_doc bigint, unknown_count bigint, score double"
    }

    def __init__(self, spark: SparkSession, root: str, k: int, model_dir: str):
        super().__init__(spark, root, k)
        self._model = Lookup(
            spark.read.parquet(model_dir).select("kmers", "idf"), ["kmers"]
        )

    def scores(self) -> DataFrame:
        """Return one row of scores for each upload that has content."""
        return self.rows("scores")

    def _apply(self, batch: DataFrame, write: TableWriter) -> None:
        occurrences = extract_text_kmers(
            file_segments(batch, ["upload_id"], "file_text", self.k), self.k
        )
        scores = (
            self._model.attach(occurrences, "left")
            .groupBy("upload_id")
            .agg(
                count("*").alias("kmers_doc"),
                count_if(col("idf").isNull()).alias("unknown_count"),
                (F.sum("idf") / count("*")).alias("score"),
            )
        )
        write(
            "scores",
            batch.join(hint_shuffle_join(scores), "upload_id", "left").fillna(0),
        )


def follow_scores(
    uploads: DataFrame, store: UploadScoreStore, interval: str | None = None
) -> StreamingQuery:
    """Score uploads with non-null content, deduplicating by ``upload_id`` regardless of path."""
    texts = uploads.filter(col("file_text").isNotNull()).select(
        "upload_id", "file_text"
    )
    return follow(texts.dropDuplicates(["upload_id"]), store, interval)
