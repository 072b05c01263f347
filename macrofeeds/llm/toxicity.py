"""A toxicity classifier: calibrated gradient-boosted trees over dense document-level features.

The features are lexicon densities, the proximity of abusive words to second-person pronouns, and
the rates of capitals, punctuation and obfuscation. The built-in English lexicons are supplemented
with lexicons learned from the labels, so the classifier adapts to the languages of the corpus.
Scoring is a single pass over the texts with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

from macrofeeds.llm import ragged
from macrofeeds.llm.boosting import (
    BoostingParams,
    Calibration,
    Forest,
    fit_calibration,
    fit_forest,
    predict_out_of_fold_margins,
)
from macrofeeds.llm.tables import read_corpus_table, read_documents
from macrofeeds.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    build_alphabet,
    byte_histograms,
    is_in_vocabulary,
    apply_text_udf,
    slice_batches,
)
from macrofeeds.llm.training import (
    DECISION_THRESHOLD,
    MAX_TRAINING_ROWS,
    is_in_fold,
    sample_labelled_documents,
    build_score_report,
    collect_training_arrays,
    featurize_sample,
)
from macrofeeds.session import materialize

# Abusive English words, by category.
BUILT_IN_LEXICONS = {
    "insults": "clown creep cretin disgusting dumb fool freak idiot idiotic idiots imbecile jerk "
    "loser losers moron morons pathetic scum stupid trash ugly useless vermin worthless".split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn fuck fucking piss shit".split(),
    "threats": "choke destroy hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French, Spanish and Portuguese.
SECOND_PERSON_WORDS = (
    "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted ustedes você"
).split()
# Leetspeak digits and symbols that replace letters in obfuscated words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

PROXIMITY_WINDOW_WORDS = 5
STEM_LENGTH = 5
# A labelled text gives a term one vote per distinct word that maps to it, capped at this value.
MAX_VOTES = 8
# Minimum Wilson lift per tier: the lower bound of a term's toxic rate, scaled from base rate to 1.
LEARNED_TIER_THRESHOLDS = {"leaning": 0.3, "telling": 0.6, "certain": 0.9}

_LEET_ALPHABET = build_alphabet(NOT_ALPHANUMERIC, LEET_SUBSTITUTIONS)


class _TermIndex:
    """Dictionary encoding of tokens as words or stems. Token i maps to `vocabulary[entry[i]]`."""

    def __init__(
        self, words: TokenizedTexts, encoded_words: pa.DictionaryArray, use_stems: bool
    ) -> None:
        self._words = words
        self._spellings = encoded_words.indices.to_numpy()
        self.vocabulary = encoded_words.dictionary
        self._term_of = np.arange(len(encoded_words.dictionary))
        if use_stems:
            stems = pc.utf8_slice_codeunits(
                self.vocabulary, 0, STEM_LENGTH
            ).dictionary_encode()
            self.vocabulary = stems.dictionary
            self._term_of = np.array(stems.indices, np.intp)
        self.entry = self._term_of[self._spellings]

    @cached_property
    def _ballots(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted (text, term) pairs, each encoded as one integer key, and their vote counts."""
        word_ids, bounds = ragged.distinct(self._spellings, self._words.bounds)
        pair_keys = (
            ragged.owners(bounds) * len(self.vocabulary) + self._term_of[word_ids]
        )
        pair_keys, votes = np.unique(pair_keys, return_counts=True)
        return pair_keys, np.minimum(votes, MAX_VOTES)

    def tally(self, text_mask: np.ndarray) -> np.ndarray:
        """Sum each term's votes over the texts selected by `text_mask`."""
        pair_keys, votes = self._ballots
        text_ids, term_ids = np.divmod(pair_keys, max(len(self.vocabulary), 1))
        return np.bincount(
            term_ids, votes * text_mask[text_ids], len(self.vocabulary)
        ).astype(np.int64)

    def own_votes(self, positions: np.ndarray) -> np.ndarray:
        """For each token position, return the votes that the token's own text gives its term."""
        pair_keys, votes = self._ballots
        lookup_keys = (
            self._words.owners[positions] * len(self.vocabulary) + self.entry[positions]
        )
        return votes[np.searchsorted(pair_keys, lookup_keys)]


def _index_words_and_stems(words: TokenizedTexts) -> dict[bool, _TermIndex]:
    encoded_words = words.strings.dictionary_encode()
    return {
        use_stems: _TermIndex(words, encoded_words, use_stems)
        for use_stems in (False, True)
    }


@dataclass(frozen=True)
class Lexicon:
    """A list of whole words, or of stems that match words by prefix."""

    terms: list[str]
    of_stems: bool = False

    def hits(self, term_index: _TermIndex) -> np.ndarray:
        """Return a mask of the tokens that match the lexicon."""
        return is_in_vocabulary(term_index.vocabulary, self.terms)[term_index.entry]


@dataclass(frozen=True, kw_only=True)
class _LeaveOneOutLexicon(Lexicon):
    """A learned lexicon that excludes each training text's own votes when matching that text.

    `stays[i, v]` is true if term i is still selected after removing v of its votes. This prevents
    target leakage: the trees cannot rely on terms selected only because of the text being scored.
    """

    stays: np.ndarray

    def hits(self, term_index: _TermIndex) -> np.ndarray:
        lexicon_terms = pa.array(self.terms, term_index.vocabulary.type)
        term_ids = (
            pc.index_in(term_index.vocabulary, lexicon_terms)
            .fill_null(-1)
            .to_numpy()[term_index.entry]
        )
        hits = term_ids >= 0
        hits[hits] = self.stays[
            term_ids[hits], term_index.own_votes(np.flatnonzero(hits))
        ]
        return hits


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by the sample's vocabulary and the forest's size."""

    lexicons: dict[str, Lexicon]
    forest: Forest
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        return self.calibration.probabilities(
            self.forest.margins(_build_feature_matrix(self.lexicons, texts))
        )


def extract_toxicity_features(
    lexicons: dict[str, Lexicon], texts: pa.Array
) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by name. All features are 0 for an empty text."""
    words = TokenizedTexts(texts, _LEET_ALPHABET)
    inv_word_count = 1 / np.maximum(words.sizes, 1)
    term_indexes = _index_words_and_stems(words)
    features = {}
    is_abusive = np.zeros(len(words.starts), bool)
    for name, lexicon in lexicons.items():
        hits = lexicon.hits(term_indexes[lexicon.of_stems])
        features[f"{name}_density"] = words.count(hits) * inv_word_count
        is_abusive |= hits
    is_second_person = Lexicon(SECOND_PERSON_WORDS).hits(term_indexes[False])
    return {
        **features,
        "abusive_words": words.count(is_abusive),
        "abuse_density": words.count(is_abusive) * inv_word_count,
        "second_person_density": words.count(is_second_person) * inv_word_count,
        **_extract_proximity_features(words, is_abusive, is_second_person),
        **_extract_emphasis_features(texts),
        **{
            name: counts * inv_word_count
            for name, counts in _extract_obfuscation_features(words).items()
        },
    }


def _extract_proximity_features(
    words: TokenizedTexts, is_abusive: np.ndarray, is_second_person: np.ndarray
) -> dict[str, np.ndarray]:
    """Count abusive words near a second-person pronoun and score the closest pair's proximity."""
    # Offset each text by a large gap so that a pronoun in another text never counts as nearby.
    text_gap = 1 << 32
    positions = np.arange(len(is_abusive)) + 2 * text_gap * words.owners
    abuse_pos = positions[is_abusive]
    text_ids = words.owners[is_abusive]
    pronoun_pos = np.concatenate(
        [
            [-text_gap],
            positions[is_second_person],
            [2 * text_gap * (len(words.sizes) + 1)],
        ]
    )
    next_idx = np.searchsorted(pronoun_pos, abuse_pos)
    distances = np.minimum(
        pronoun_pos[next_idx] - abuse_pos, abuse_pos - pronoun_pos[next_idx - 1]
    )
    proximity = np.zeros(len(words.sizes))
    np.maximum.at(
        proximity, text_ids, np.where(distances < text_gap, 1 / (1 + distances), 0)
    )
    targeted_counts = np.bincount(
        text_ids[distances <= PROXIMITY_WINDOW_WORDS], minlength=len(proximity)
    )
    return {"aimed_abuse": targeted_counts, "second_person_nearness": proximity}


def _extract_emphasis_features(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = byte_histograms(texts)

    def count_chars(characters: str) -> np.ndarray:
        return histograms[:, list(characters.encode())].sum(axis=1)

    num_bytes = np.maximum(histograms.sum(axis=1), 1)
    return {
        "capitals": count_chars(string.ascii_uppercase)
        / np.maximum(count_chars(string.ascii_letters), 1),
        "exclamations": count_chars("!") / num_bytes,
        "questions": count_chars("?") / num_bytes,
        "punctuation": count_chars(string.punctuation) / num_bytes,
    }


def _extract_obfuscation_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count symbols between letters (id1ot), repeated letters (sooo) and s p a c e d letters."""
    lowercased = words.source | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_masked = (
        is_letter[:-2]
        & ~is_letter[1:-1]
        & is_letter[2:]
        & (words.source[1:-1] > ord(" "))
    )
    is_masked[is_masked] = np.isin(
        words.source[1:-1][is_masked], [*map(ord, LEET_SUBSTITUTIONS), *b"*#!"]
    )
    is_repeated = (
        is_letter[2:]
        & (lowercased[2:] == lowercased[1:-1])
        & (lowercased[2:] == lowercased[:-2])
    )
    is_single_char = words.lengths == 1
    is_spaced = (
        is_single_char[2:]
        & is_single_char[1:-1]
        & is_single_char[:-2]
        & (words.owners[2:] == words.owners[:-2])
    )
    return {
        "masked_letters": ragged.segment_counts(is_masked, words.source_bounds),
        "drawn_out_letters": ragged.segment_counts(is_repeated, words.source_bounds),
        "spaced_letters": words.count(is_spaced),
    }


def _build_feature_matrix(lexicons: dict[str, Lexicon], texts: pa.Array) -> np.ndarray:
    return np.column_stack(
        list(extract_toxicity_features(lexicons, texts).values())
    ).astype(np.float32)


def _count_term_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean vote counts for every slice of labelled texts."""
    for batch in slice_batches(batches, 4 << 20):
        words = TokenizedTexts(batch["text"], _LEET_ALPHABET)
        is_toxic = batch["label"].to_numpy() == 1
        for is_stem, term_index in _index_words_and_stems(words).items():
            yield pa.record_batch(
                {
                    "term": term_index.vocabulary.cast(pa.string()),
                    "is_stem": np.full(len(term_index.vocabulary), is_stem),
                    "toxic": term_index.tally(is_toxic),
                    "clean": term_index.tally(~is_toxic),
                }
            )


def _wilson_lift[Votes: (Column, np.ndarray)](
    toxic: Votes, clean: Votes, base_rate: float
) -> Votes:
    """Return the Wilson lower bound (z = 2) of the toxic rate, rescaled from [base_rate, 1] to [0, 1]."""
    total = toxic + clean
    spread = (toxic * clean / (total + 1e-9) + 1) ** 0.5
    return ((toxic + 2 - 2 * spread) / (total + 4) - base_rate) / max(
        1 - base_rate, 1e-9
    )


def _select_predictive_terms(sample_df: DataFrame, base_rate: float) -> pa.Table:
    """Collect vote counts for terms that reach the lowest tier, or would without one clean text."""
    toxic, clean = col("toxic"), col("clean")
    min_clean = greatest(clean - when(col("is_stem"), MAX_VOTES).otherwise(1), lit(0))
    return (
        sample_df.mapInArrow(
            _count_term_votes, "term string, is_stem boolean, toxic long, clean long"
        )
        .groupBy("term", "is_stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(
            _wilson_lift(toxic, min_clean, base_rate)
            >= min(LEARNED_TIER_THRESHOLDS.values())
        )
        .toArrow()
        .sort_by("term")
    )


def _build_lexicons(
    term_votes: pa.Table, base_rate: float, left_out: int | None = None
) -> dict[str, Lexicon]:
    """Build all lexicons for inference, or leave-one-out for training texts labelled `left_out`."""
    lexicons = {name: Lexicon(words) for name, words in BUILT_IN_LEXICONS.items()}
    removed_votes = np.arange(MAX_VOTES + 1)
    for term_type, use_stems in (("words", False), ("stems", True)):
        candidates = term_votes.filter(pc.field("is_stem") == use_stems)
        clean, toxic = (
            np.maximum(
                candidates[col_name].to_numpy()[:, None]
                - removed_votes * (label == left_out),
                0,
            )
            for label, col_name in enumerate(["clean", "toxic"])
        )
        for tier, threshold in LEARNED_TIER_THRESHOLDS.items():
            meets_threshold = _wilson_lift(toxic, clean, base_rate) >= threshold
            is_selected = meets_threshold.any(axis=1)
            selected_terms = (
                candidates["term"].filter(pa.array(is_selected, pa.bool_())).to_pylist()
            )
            lexicons[f"{tier}_{term_type}"] = (
                Lexicon(selected_terms, use_stems)
                if left_out is None
                else _LeaveOneOutLexicon(
                    selected_terms, use_stems, stays=meets_threshold[is_selected]
                )
            )
    return lexicons


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(trees=40, depth=3, learning_rate=0.3),
) -> ToxicityModel:
    """Fit a classifier for the binary column `label` of `labels` on at most `max_rows` documents.

    Rows with a null id or label are ignored, and ids are deduplicated. If there are no labelled
    documents, the model scores every text 0.5.
    """
    sample_df = materialize(sample_labelled_documents(docs, labels, label, max_rows))
    base_rate = sample_df.agg(avg("label")).first()[0] or 0.0
    term_votes = _select_predictive_terms(sample_df, base_rate)
    clean_df, toxic_df = (
        featurize_sample(
            sample_df.where(col("label") == label_value),
            partial(
                _build_feature_matrix,
                _build_lexicons(term_votes, base_rate, left_out=label_value),
            ),
        )
        for label_value in (0, 1)
    )
    lexicons = _build_lexicons(term_votes, base_rate)
    features, targets = collect_training_arrays(
        clean_df.union(toxic_df), _build_feature_matrix(lexicons, pa.array([""])).size
    )
    calibration = fit_calibration(
        predict_out_of_fold_margins(features, targets, boosting), targets
    )
    return ToxicityModel(lexicons, fit_forest(features, targets, boosting), calibration)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text of any length is toxic. Null is scored as empty text.

    The score depends only on the text, so identical texts get identical scores.
    """
    return apply_text_udf(model.scores, "double", text)


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows scoring below 0.5, with all columns. A model fitted without labels keeps all rows."""
    if not len(model.calibration.margins):
        return docs
    return docs.where(toxicity_score(model) < DECISION_THRESHOLD)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set that the jobs use for evaluation."""
    return is_in_fold(0, 5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out 20% of the ids from training."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )
    return build_score_report(docs, toxicity_score(model), held_out())
