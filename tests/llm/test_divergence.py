"""Test source divergence against a dense integer reference and the equivalent SQL query."""

import re
import string
from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from macrofeeds.llm.divergence import (
    DIVERGENCE_REPORT_SQL,
    SourceDivergence,
    _smoothed_probability,
    divergence_report,
)
from macrofeeds.llm.run_lengths import Runs, clustered, run_length_encode
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored
from tests.support import assert_rows, get_physical_plan, sample_dir

SCHEMA = "lang string, source string, text string"
CONFLICTING_COLUMNS = "term n n_docs p q total block panel rank value".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return docs.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "doc_id"], lit(1)))


def brute_force_divergence(rows, min_documents=30, top_k=50):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER)
        )
        term_freqs[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_probabilities(counts, vocab):
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    def rank(values):
        return enumerate(
            sorted(values.items(), key=lambda item: (-item[1], item[0].encode())), 1
        )

    for lang, sources in term_freqs.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = smoothed_probabilities(sum(sources.values(), Counter()), vocab)
        probs = {
            source: smoothed_probabilities(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in probs.items():
            pairs = {
                o: sum(abs(p[t] - probs[o][t]) for t in vocab)
                for o in probs
                if o != source
            }
            terms = {
                t: p[t] - q[t] for t in vocab if sources[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, len(pairs)),
                ("term", terms, top_k),
            ):
                yield from (
                    (lang, source, part, *v, n) for n, v in rank(values) if n <= limit
                )


def make_corpus():
    rng = Random(11)
    sources = ["big"] * 8 + ["a", "b", "é", "😀", "～", "Z", "", None]
    rows = [
        (
            rng.choice(["en", "en", None, ""]),
            rng.choice(sources),
            generate_text(rng, 60) + " ÄB9ab_AB",
        )
        for _ in range(500)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS]
    rows += [
        ("en", "twin", "ba de"),
        ("en", "other twin", "de ba"),
        ("en", "silent", None),
    ]
    return (
        rows
        + rows[:20]
        + [("xx", "a", "rare"), ("xx", "b", None), ("alone", "a", "ba")]
    )


def test_report_matches_brute_force_on_edge_cases(spark, tmp_path, as_on_a_cluster):
    report = divergence_report(
        spark, stored(tmp_path, documents=table(spark, make_corpus()))
    )
    expected = list(brute_force_divergence(make_corpus()))
    assert ("xx", "a", "pair", "b", 0, 1) in expected
    assert max(row[-1] for row in expected if row[2] == "term") == 50
    assert_rows(report, expected)
    assert "WindowGroupLimit" in get_physical_plan(
        report
    ) and "Cartesian" not in get_physical_plan(report)


def test_small_block_and_panel_sizes_do_not_change_distances(spark):
    divergence = SourceDivergence(
        table(spark, make_corpus()), 200, block_cells=9, panel_sources=3
    )
    expected = [
        row[:2] + row[3:]
        for row in brute_force_divergence(make_corpus(), 200)
        if row[2] == "pair"
    ]
    assert_rows(divergence.distances(), expected)
    assert (
        not divergence.columns().where("array_size(ends) = 0 AND lang = 'en'").isEmpty()
    )


def test_terms_are_filtered_by_document_frequency_not_term_frequency(spark):
    rows = [("en", "a", "often " * 99 + "thrice"), ("en", "b", "thrice twice also")] * 2
    rows += [("en", "b", "also")]
    terms = SourceDivergence(table(spark, rows), min_documents=3).typical_terms()
    assert_rows(
        terms.select("source", "term", "n"), [("a", "thrice", 2), ("b", "also", 3)]
    )


def test_empty_input_returns_no_rows_and_zero_smoothing_raises(spark, tmp_path):
    assert (
        divergence_report(spark, stored(tmp_path, documents=table(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        SourceDivergence(table(spark, []), smoothing=0)


def test_probabilities_are_exact_for_counts_in_the_trillions(spark):
    term_count = 2_999_999_999_994
    total = 8_999_999_999_990
    df = spark.createDataFrame(
        [(term_count, total, 2)], "n long, total long, n_terms long"
    )
    assert_rows(
        df.select(_smoothed_probability(5, col("n"), "total")), [(333_333_334,)]
    )


def test_report_matches_reference_sql_on_sample_data(spark):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir()}/documents.parquet").create_view("documents")
        expected = conn.execute(DIVERGENCE_REPORT_SQL).fetchall()
    assert_rows(divergence_report(spark, sample_dir()), expected)


def to_run_length_columns(dense, reorder=clustered):
    """Run-length encode each column of a dense matrix, replacing 0 in column c with default -c."""
    rows, columns = np.nonzero(dense)
    values = dense[rows, columns]
    defaults = -np.arange(dense.shape[1])
    runs, bounds = run_length_encode(
        reorder(rows, columns, values), columns, values, defaults
    )
    return [Runs(runs.ends[a:b], runs.values[a:b]) for a, b in zip(bounds, bounds[1:])]


@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(0, 3)
    )
)
def test_run_length_distance_matches_dense_l1_distance(dense):
    dense[~dense.any(axis=1), 0] = 1
    columns = to_run_length_columns(dense)
    filled = np.where(dense == 0, -np.arange(3), dense)
    for left, right in ((0, 1), (0, 2), (1, 2)):
        expected = np.abs(filled[:, left] - filled[:, right]).sum()
        assert columns[left].distance(columns[right]) == expected
    assert all((np.diff(column.values) != 0).all() for column in columns)


def test_row_reordering_reduces_run_count():
    dense = np.random.default_rng(1).poisson(1, (5000, 4)) + [1, 0, 0, 0]
    reordered = to_run_length_columns(dense)
    original = to_run_length_columns(dense, lambda rows, *_: rows)
    assert 10 * sum(len(runs.ends) for runs in reordered) < sum(
        len(runs.ends) for runs in original
    )
