"""A classifier that predicts a capture's feed from its body."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    transform,
    translate,
)

from macrofeeds.operators.keyed import ensure_parallelism
from macrofeeds.plans.feeds.collector import deduplicate_captures
from macrofeeds.plans.monitoring.polling import has_content
from macrofeeds.session import materialize
from macrofeeds.workspace import Workspace

# Matches tag names, attribute values such as classes, and JSON field names. These stay stable
# within a feed even as its text changes.
MARKUP_TERM_PATTERN = r"""[<"'][A-Za-z][\w-]*+"""
HOLDOUT_MODULUS = 5


def with_terms(captures: DataFrame) -> DataFrame:
    """Replace `body` with the model input `terms`: the distinct markup tokens in the whole body."""
    matches = array_distinct(regexp_extract_all("body", lit(MARKUP_TERM_PATTERN), 0))
    terms = transform(matches, lambda term: translate(lower(term), "'", '"'))
    return ensure_parallelism(captures, "body").withColumn("terms", terms).drop("body")


def capture_feed_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the feed of unlabelled captures and of a 20% holdout set used for validation.

    The naive Bayes model is fitted on all other captures with content, in one pass, and saved.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    captures = (
        workspace.read("captures").where(has_content()).select("doc_id", "feed", "body")
    )
    documents = materialize(deduplicate_captures(with_terms(captures)))
    if documents.isEmpty():
        return documents.select("doc_id", "feed", col("feed").alias("predicted_feed"))
    is_training = isnotnull("feed") & (col("doc_id") % HOLDOUT_MODULUS != 0)
    train_df = documents.where(is_training)
    label_indexer = StringIndexer(inputCol="feed", outputCol="label").fit(train_df)
    if not label_indexer.labels:
        raise ValueError("There are no captures with a feed and content to learn from.")
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True
        ),
        NaiveBayes(modelType="bernoulli", smoothing=0.001),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_feed",
            labels=label_indexer.labels,
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    workspace.save_model("capture_feed_classifier", model)
    return model.transform(documents.where(~is_training)).select(
        "doc_id", "feed", "predicted_feed"
    )


JOBS = (capture_feed_classifier,)
