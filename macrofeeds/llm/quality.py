"""Text quality classifier using gradient-boosted trees over document-level statistics.

Scoring takes a single pass over the texts and requires no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from macrofeeds.llm import ragged
from macrofeeds.llm.boosting import BoostingParams, Forest, fit_forest, sigmoid
from macrofeeds.llm.tables import read_corpus_table, read_documents
from macrofeeds.llm.texts import (
    WHITESPACE_ALPHABET,
    TokenizedTexts,
    byte_histograms,
    apply_text_udf,
)
from macrofeeds.llm.training import (
    MAX_TRAINING_ROWS,
    is_in_fold,
    sample_labelled_documents,
    build_score_report,
    collect_training_arrays,
    featurize_sample,
)

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = (
    "the of and to in is that it for with as was on be "
    "der die und das den von zu mit ist nicht ein "
    "le la les de des et un une du est que pour "
    "el los las y en del por con se "
    "o os do da em um não para"
).split()

# Character classes whose fraction of the text is used as a feature.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "sentence_ends": ".!?",
    "pauses": ",;:",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+=@\\^_`|~/",
}


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named character, word and line statistics per text. All are 0 for an empty text."""
    return {
        **_compute_character_statistics(texts),
        **_compute_word_statistics(texts),
        **_compute_line_statistics(texts),
    }


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = byte_histograms(texts)
    n_bytes = histograms.sum(axis=1)
    frequencies = histograms / np.maximum(n_bytes, 1)[:, None]
    return {
        "bytes": n_bytes,
        "entropy": -(frequencies * np.log2(np.where(histograms, frequencies, 1))).sum(
            axis=1
        ),
        "non_ascii": frequencies[:, 128:].sum(axis=1),
        **{
            name: frequencies[:, list(chars.encode())].sum(axis=1)
            for name, chars in CHARACTER_CLASSES.items()
        },
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_ALPHABET)
    n_words = np.maximum(words.sizes, 1)
    mean_length = ragged.segment_sums(words.lengths, words.bounds) / n_words
    first_bytes = words.source[words.starts]
    distinct_starts = ragged.find_run_starts(
        ragged.sort_segments(words.hashes, words.bounds), words.bounds
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        words.owners[distinct_starts],
        np.diff(distinct_starts, append=len(words.hashes)),
    )
    n_runs = np.diff(
        np.searchsorted(
            ragged.find_run_starts(words.hashes, words.bounds), words.bounds
        )
    )
    return {
        "words": words.sizes,
        "word_length": mean_length,
        "word_length_variance": ragged.segment_sums(words.lengths**2, words.bounds)
        / n_words
        - mean_length**2,
        "single_characters": words.count(words.lengths == 1) / n_words,
        "short_words": words.count(words.lengths <= 3) / n_words,
        "long_words": words.count(words.lengths > 20) / n_words,
        "capitalized": words.count(
            (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
        )
        / n_words,
        "stop_words": words.count(words.among(STOP_WORDS)) / n_words,
        "distinct_words": np.diff(np.searchsorted(distinct_starts, words.bounds))
        / n_words,
        "commonest_word": top_word_counts / n_words,
        "stutters": (words.sizes - n_runs) / n_words,
        "repeated_pairs": _duplicate_ratio(*words.shingles(2)),
        "repeated_phrases": _duplicate_ratio(*words.shingles(5)),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_empty = pc.binary_length(lines).to_numpy() > 0
    n_lines = ragged.segment_counts(is_non_empty, line_lists.offsets.to_numpy())
    lines = lines.filter(is_non_empty)
    bounds = ragged.sizes_to_bounds(n_lines)
    lengths = pc.binary_length(lines).to_numpy()
    has_end_punctuation = pc.match_substring_regex(lines, r"[.!?\"]\s*$").to_numpy(
        zero_copy_only=False
    )
    line_weight = 1 / np.maximum(n_lines, 1)
    return {
        "lines": n_lines,
        "line_length": ragged.segment_sums(lengths, bounds) * line_weight,
        "short_lines": ragged.segment_counts(lengths < 30, bounds) * line_weight,
        "closed_lines": ragged.segment_counts(has_end_punctuation, bounds)
        * line_weight,
        "repeated_lines": _duplicate_ratio(
            lines.dictionary_encode().indices.to_numpy(), bounds
        ),
    }


def _duplicate_ratio(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sizes = np.diff(bounds)
    return (sizes - np.diff(ragged.distinct(values, bounds)[1])) / np.maximum(sizes, 1)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float32
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for the 0/1 column `label_col` of `labels` on up to `max_rows` documents.

    Rows with a null id or label are ignored, and duplicate ids count once. With no labelled
    documents, the model scores every text 0.5.
    """
    features = featurize_sample(
        sample_labelled_documents(docs, labels, label_col, max_rows),
        _build_feature_matrix,
    )
    return fit_forest(
        *collect_training_arrays(features, _build_feature_matrix(pa.array([""])).size),
        boosting_params
    )


def quality_score(forest: Forest, text: Column | str = "text") -> Column:
    """Return the probability that a text of any length is high quality. Null is scored as empty.

    The score depends only on the text, so identical texts tie and other columns are ignored.
    """
    return apply_text_udf(
        lambda texts: sigmoid(forest.margins(_build_feature_matrix(texts))),
        "double",
        text,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the ids from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = is_in_fold(1, 3)
    forest = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return build_score_report(docs, quality_score(forest), is_held_out)
