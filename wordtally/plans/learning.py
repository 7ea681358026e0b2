"""Learning queries over the current corpus: topic labels, clusters and topic mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import learning as L
from wordtally.operators.counts import word_count
from wordtally.plans.corpus import corpus_tables
from wordtally.session import checkpoint_root, scratch_path
from wordtally.sources.corpus import current_files, current_lines

HOLDOUT_MODULUS = 5  # labelled files with file_id % 5 == 0 are held out for evaluation
TASK_TEXT = 8 << 20  # bytes of text whose words one task counts


def _file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, word, cnt)`` of the current files; a task's words take the same memory however large the corpus is."""
    checkpoint_root(spark)
    files, lines = corpus_tables(spark, tables_dir)
    size = lines.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return word_count(current_lines(files, lines, parts=L.parts_for(spark, size, TASK_TEXT)), by=["file_id"])


def topic_classifier_naive_bayes(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Label the unlabelled current files with a naive Bayes model trained on the labelled ones.

    Stores the model (``classes``, ``words``), the hold-out evaluation
    (``metrics``: files, accuracy) and the predictions under ``model_dir``;
    returns the stored predictions ``(file_id, topic)``.
    """
    dst = model_dir or scratch_path(spark, "naive-bayes")
    files, _ = corpus_tables(spark, tables_dir)
    counts = _file_counts(spark, tables_dir).checkpoint(eager=True)
    labelled = current_files(files).where(F.col("topic").isNotNull()).select("file_id", "topic")
    held_out = F.col("file_id") % HOLDOUT_MODULUS == 0
    classes, words = L.naive_bayes_fit(counts, labelled.where(~held_out))
    classes.write.mode("overwrite").parquet(f"{dst}/classes")
    words.write.mode("overwrite").parquet(f"{dst}/words")
    classes, words = spark.read.parquet(f"{dst}/classes"), spark.read.parquet(f"{dst}/words")
    holdout = labelled.where(held_out)
    holdout_pred = L.naive_bayes_predict(counts.join(holdout.select("file_id"), "file_id"), classes, words)
    L.accuracy(holdout_pred, holdout).write.mode("overwrite").parquet(f"{dst}/metrics")
    unlabelled = current_files(files).where(F.col("topic").isNull()).select("file_id")
    predictions = L.naive_bayes_predict(counts.join(unlabelled, "file_id"), classes, words)
    predictions.write.mode("overwrite").parquet(f"{dst}/predictions")
    return spark.read.parquet(f"{dst}/predictions")


def file_kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Cluster current files into ``k`` groups by their TF-IDF word vectors: ``(file_id, cluster)``."""
    return L.kmeans_clusters(_file_counts(spark, tables_dir).checkpoint(eager=True), k)


def topic_model_lda(spark: SparkSession, tables_dir: str, k: int = 6, out_dir: str | None = None) -> DataFrame:
    """Latent topics of the current corpus: per-file mixtures ``(file_id, topic, weight)``.

    The topics' heaviest words are stored under ``out_dir`` as ``topics``.
    """
    dst = out_dir or scratch_path(spark, "lda")
    mixtures, topics = L.lda_mixtures(_file_counts(spark, tables_dir).checkpoint(eager=True), k)
    topics.write.mode("overwrite").parquet(f"{dst}/topics")
    mixtures.write.mode("overwrite").parquet(f"{dst}/mixtures")
    return spark.read.parquet(f"{dst}/mixtures")
