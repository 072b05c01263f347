"""Test the classifiers against pure-Python features and tree inference. Toxic text is synthetic."""

import math
import re
import string
from collections import Counter
from random import Random
from statistics import fmean, pvariance

import numpy as np
import pyarrow as pa
import pytest

from macrofeeds.llm import quality, toxicity
from macrofeeds.llm.boosting import Forest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    spaced_words,
)

EXTRA_TOKENS = [
    "The",
    "you",
    "1d10t",
    "sooo",
    "b a d",
    "zorgle",
    "zorgled",
    "é!",
    "ok.\n",
    "\n",
    "(#7)?",
]


def share(count: float, items) -> float:
    return count / max(len(items), 1)


def char_ratio(characters: str, data: bytes) -> float:
    return share(sum(map(data.count, characters.encode())), data)


def duplicate_ratio(items: list) -> float:
    return share(len(items) - len(set(items)), items)


def plain_statistics(text: str) -> list[float]:
    def ngrams(size: int) -> list[tuple]:
        return [
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        ]

    data, words = text.encode(), spaced_words(text)
    lengths = [len(word.encode()) for word in words]
    lines = [*filter(None, data.split(b"\n"))]
    word_counts = [
        lengths.count(1),
        sum(length <= 3 for length in lengths),
        sum(length > 20 for length in lengths),
        sum(word[:1].isupper() for word in data.split()),
        sum(word in quality.STOP_WORDS for word in words),
        len(set(words)),
        max(Counter(words).values(), default=0),
        sum(map(str.__eq__, words, words[1:])),
    ]
    line_counts = [
        sum(map(len, lines)),
        sum(len(line) < 30 for line in lines),
        sum(line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines),
    ]
    return [
        len(data),
        -sum(
            share(n, data) * math.log2(share(n, data)) for n in Counter(data).values()
        ),
        share(sum(byte > 127 for byte in data), data),
        *[char_ratio(chars, data) for chars in quality.CHARACTER_CLASSES.values()],
        *[len(words), fmean(lengths or [0]), pvariance(lengths or [0])],
        *[share(count, words) for count in word_counts],
        *[duplicate_ratio(ngrams(2)), duplicate_ratio(ngrams(5)), len(lines)],
        *[share(count, lines) for count in line_counts],
        duplicate_ratio(lines),
    ]


def reference_toxicity_features(lexicons: dict, text: str) -> list[float]:
    def find_positions(terms: list[str], prefix_length: int | None = None) -> set[int]:
        return {n for n, word in enumerate(words) if word[:prefix_length] in terms}

    words = plain_words(text.translate(str.maketrans(toxicity.LEET_SUBSTITUTIONS)))
    hits = [
        find_positions(lex.terms, 5 if lex.of_stems else None)
        for lex in lexicons.values()
    ]
    toxic_hits = set().union(*hits)
    pronoun_hits = find_positions(toxicity.SECOND_PERSON_WORDS)
    distances = [
        min(abs(n - pos) for pos in pronoun_hits) for n in toxic_hits if pronoun_hits
    ]
    single_char_mask = "".join(
        "1" if len(word.encode()) == 1 else "0" for word in words
    )
    obfuscations = [
        re.findall("(?=[a-z][013457@$*#!][a-z])", text, re.IGNORECASE | re.ASCII),
        re.findall(r"(?=([a-z])\1\1)", text, re.IGNORECASE | re.ASCII),
        re.findall("(?=111)", single_char_mask),
    ]
    return [
        *[share(len(positions), words) for positions in hits],
        *[
            len(toxic_hits),
            share(len(toxic_hits), words),
            share(len(pronoun_hits), words),
        ],
        sum(distance <= 5 for distance in distances),
        1 / (1 + min(distances, default=math.inf)),
        share(len(re.findall("[A-Z]", text)), re.findall("[A-Za-z]", text)),
        *[char_ratio(chars, text.encode()) for chars in ("!", "?", string.punctuation)],
        *[share(len(matches), words) for matches in obfuscations],
    ]


def reference_margin(forest: Forest, row: list[float]) -> float:
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if np.float32(row[features[node]]) > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    return margin


@pytest.fixture(scope="module")
def corpus(spark):
    """Return texts, their DataFrame, and noisy labels that make the trees use many features."""
    rng = Random(6)
    word_lists = [
        generate_text(rng, n % 40).split() + rng.choices(EXTRA_TOKENS, k=n % 9)
        for n in range(300)
    ]
    texts = [
        " ".join(rng.sample(words, len(words))) for words in word_lists
    ] + EDGE_CASE_TEXTS
    labels = [
        (n, int(("zorgl" in texts[n]) != (rng.random() < 0.2))) for n in range(250)
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    return [text or "" for text in texts], documents(spark, enumerate(texts)), labels_df


def collect_scores(docs, score_col) -> list[float]:
    return [score for _, score in sorted(docs.select("doc_id", score_col).collect())]


def test_quality_scores_match_python_reference(corpus):
    texts, docs, labels = corpus
    forest = quality.fit_quality_model(docs, labels, "label")
    rows = [*map(plain_statistics, texts)]
    statistics = np.column_stack(
        [*quality.compute_document_statistics(pa.array(texts)).values()]
    )
    np.testing.assert_allclose(statistics, rows, atol=1e-9)
    expected = [1 / (1 + math.exp(-reference_margin(forest, row))) for row in rows]
    assert collect_scores(docs, quality.quality_score(forest)) == pytest.approx(
        expected
    )


def test_toxicity_scores_match_python_reference(corpus):
    texts, docs, labels = corpus
    model = toxicity.fit_toxicity_model(docs, labels, "label")
    rows = [reference_toxicity_features(model.lexicons, text) for text in texts]
    features = toxicity.extract_toxicity_features(model.lexicons, pa.array(texts))
    np.testing.assert_allclose(np.column_stack([*features.values()]), rows, atol=1e-9)
    margins = np.array([reference_margin(model.forest, row) for row in rows])
    expected = model.calibration.probabilities(margins)
    assert collect_scores(docs, toxicity.toxicity_score(model)) == pytest.approx(
        expected
    )
