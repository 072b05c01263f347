"""Shared classifier utilities: bounded sampling of labelled data, featurization and score reports."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from macrofeeds.llm import ragged
from macrofeeds.llm.texts import select_id_and_text, apply_text_udf
from macrofeeds.session import materialize

MAX_TRAINING_ROWS = 50_000
DECISION_THRESHOLD = 0.5

_SAMPLING_BUCKETS = 1 << 40


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled documents, returning `doc_id`, `text` and `label`.

    Sampling is based on a hash of the id, so it is deterministic. Null ids and labels are dropped.
    Ids are deduplicated by taking the maximum label and the minimum text.
    """
    deduped_labels = materialize(
        labels.select(
            col("doc_id").cast("long"), (col(label_col) > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    # Downsample first so that the final sort and limit only see on the order of `max_rows` rows.
    downsampled = deduped_labels.where(
        hash_bucket / _SAMPLING_BUCKETS * deduped_labels.count() < 2 * max_rows + 100
    )
    sampled_labels = downsampled.orderBy(hash_bucket, "doc_id").limit(max_rows)
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def featurize_sample(
    sample_df: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Replace each text in a labelled sample with the feature vector computed by `feature_fn`."""

    def compute_feature_vectors(texts: pa.Array) -> pa.Array:
        matrix = feature_fn(texts)
        return ragged.to_arrow(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    return sample_df.select(
        "doc_id",
        "label",
        apply_text_udf(compute_feature_vectors, "array<float>").alias("features"),
    )


def collect_training_arrays(
    features_df: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's feature matrix and labels to the driver, ordered by `doc_id`."""
    table = features_df.toArrow().sort_by("doc_id")
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, num_features), table["label"].to_numpy()


def build_score_report(
    docs: DataFrame, score: Column, is_held_out: Column
) -> DataFrame:
    """Return the `doc_id`, `held_out` flag, `score` and `predicted` label of each row."""
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
