"""Check that winnowing finds the same overlaps as an exhaustive n-gram comparison."""

from random import Random

import duckdb
import pytest

from macrofeeds.llm.decontamination import (
    CONTAMINATION_REPORT_SQL,
    find_benchmark_overlap,
    contamination_report,
    remove_contaminated,
)
from tests.llm.support import documents, plain_words, generate_text, with_edge_case_rows
from tests.support import assert_rows, get_physical_plan, sample_dir

BENCHMARK_SCHEMA = "item_id long, text string"


def expected_overlap(
    doc_id: int | None, text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words, matched, item_ids = plain_words(text), set(), set()
    for item_id, item in ((item_id, plain_words(item)) for item_id, item in items):
        length = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                matched |= set(range(start, start + length))
                item_ids |= {str(item_id)} - {"None"}
    starts, ends = (
        sorted(pos for pos in matched if pos + step not in matched) for step in (-1, 1)
    )
    spans = [(start, last + 1) for start, last in zip(starts, ends)]
    return (
        doc_id,
        len(words),
        len(matched),
        spans,
        sorted(item_ids),
        0 < len(words) <= 20 * len(matched),
    )


@pytest.mark.parametrize("size", [13, 5, 1])
def test_overlap_matches_brute_force_across_passage_and_item_lengths(
    spark, as_on_a_cluster, size
):
    rng = Random(size)
    items = [(n, generate_text(rng, n)) for n in range(1, 31)]
    items += [
        (40, "la " * 30),
        (41, " ".join(rng.choices("ab", k=60))),
        (42, None),
        (43, "?!"),
    ]
    items += [
        items[20],
        (9, generate_text(rng, 20)),
        (None, generate_text(rng, 15)),
        (100, items[25][1]),
    ]
    texts = ["la " * 13, "la " * 12, " ".join(rng.choices("ab", k=900))]
    for _ in range(150):
        fragments = []
        for _, item in rng.sample(items, 3):
            words = plain_words(item)[rng.choice([0, 0, 1, 5]) :][
                : rng.choice([12, 13, 14, 99])
            ]
            fragments += [
                rng.choice([" ", ", "]).join(words).title(),
                generate_text(rng, rng.randrange(3)),
            ]
        texts.append(" ".join(fragments))
    rows = [*with_edge_case_rows(texts), (3, texts[4])]
    overlap = find_benchmark_overlap(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA), size
    )
    assert_rows(overlap, [expected_overlap(*row, items, size) for row in rows])


def test_removes_only_documents_with_at_least_five_percent_overlap(spark):
    passage = " ".join(f"p{n}" for n in range(13))
    texts = ["x " * 247 + passage, "x " * 248 + passage, "x " * 900_000 + passage, None]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (1, texts[1]), (None, passage)]
    )
    overlap = find_benchmark_overlap(
        docs, spark.createDataFrame([(1, passage)], BENCHMARK_SCHEMA)
    )
    assert_rows(overlap.where("doc_id = 2").select("spans"), [([(900_000, 900_013)],)])
    assert_rows(remove_contaminated(docs, overlap), docs.where("doc_id > 0").collect())


def test_frequent_passage_is_salted_without_losing_matches(spark, as_on_a_cluster):
    rng = Random(7)
    passage = generate_text(rng, 20)
    items = [(1, passage), (2, f"{passage} {generate_text(rng, 5)}")]
    rows = [
        (n, f"{generate_text(rng, 9)} {passage if n % 3 == 0 else ''}")
        for n in range(1800)
    ]
    overlap = find_benchmark_overlap(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows(overlap, [expected_overlap(*row, items, 13) for row in rows])
    assert "_salt" in get_physical_plan(overlap)


def test_empty_tables(spark):
    empty_df, single_item_df = (
        spark.createDataFrame(items, BENCHMARK_SCHEMA) for items in ([], [(1, "a")])
    )
    assert_rows(
        find_benchmark_overlap(documents(spark, [(1, "a")]), empty_df),
        [(1, 1, 0, [], [], False)],
    )
    assert_rows(find_benchmark_overlap(documents(spark, []), single_item_df), [])


def test_report_matches_reference_sql_on_sample_data(spark):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir()}/{table}.parquet'"
            )
        expected = conn.sql(CONTAMINATION_REPORT_SQL)
        report = contamination_report(spark, sample_dir())
        assert (
            report.columns == expected.columns
            and not report.where("contaminated").isEmpty()
        )
        assert_rows(report, expected.fetchall())
