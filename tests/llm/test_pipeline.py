"""Test that each pipeline stage is applied. The toxic text and email address are synthetic."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from macrofeeds.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, stored


def write_corpus(spark, base_dir, rows, labels, benchmark_items) -> str:
    return stored(
        base_dir / "data",
        documents=documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        labels=spark.createDataFrame(labels, "doc_id long, toxic int"),
        benchmark=spark.createDataFrame(benchmark_items, "item_id long, text string"),
    )


def test_filters_injected_cases_and_keeps_clean_documents(spark, tmp_path, monkeypatch):
    rng = Random(1)
    benchmark_text = generate_text(rng, 20)
    texts = {
        n: generate_text(rng, 100) + (" you idiot" if n % 5 == 0 else "")
        for n in range(150)
    }
    texts |= {
        150: texts[1],
        151: f"{texts[2]} more",
        152: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts |= {
        153: "write to jo [at] mail [dot] example",
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows = [*texts.items(), (3, texts[3]), (None, "no id")]
    labels = [(n, int(n % 5 == 0)) for n in range(120)]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    chunks = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    remaining = set(dict(rows))
    schema = spark.read.parquet(f"{data_dir}/documents.parquet").schema
    dropped_by_stage = [set(range(0, 150, 5)), {150, 151}, {152}, set()]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage_df, remaining = (
            spark.read.parquet(f"{tmp_path}/out/{name}/*"),
            remaining - dropped_ids,
        )
        assert (
            stage_df.schema == schema
            and {row.doc_id for row in stage_df.collect()} == remaining
        ), name
    assert stage_df.where("doc_id = 153").first().n_chars == len("write to <EMAIL>")

    token_ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = {n: text or "" for n, text in rows if n in remaining} | {
        153: "write to <EMAIL>"
    }
    assert {n: tokenizer.decode(ids[:-1]) for n, ids in token_ids.items()} == expected

    stub_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == len(
        chunks
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_changed_inputs_or_parameters_invalidate_stage_outputs(
    spark, tmp_path, monkeypatch
):
    def get_packed_ids() -> set[int]:
        return {
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, str(out_dir)).collect()
        }

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    data_dir = write_corpus(spark, tmp_path, [(1, "a")], [], [])
    out_dir = tmp_path / "o[3]x"
    assert get_packed_ids() == get_packed_ids() == {1}
    documents_path = f"{data_dir}/documents.parquet"
    new_docs = spark.read.parquet(documents_path).withColumn(
        "doc_id", col("doc_id") + 1
    )
    new_docs.write.mode("append").parquet(documents_path)
    assert get_packed_ids() == {1, 2}
    monkeypatch.setitem(corpus_pipeline.PARAMETERS, "toxicity", {"max_rows": 9})
    assert get_packed_ids() == {1, 2} and len(list((out_dir / "pii").iterdir())) == 3


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_arbitrary_column_names(
    spark, tmp_path, name, stage
):
    benchmark_text = generate_text(Random(2), 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
        (21, benchmark_text),
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [], [(1, benchmark_text)])
    columns = [
        "_sieve_word",
        "_SIEVE_BITS",
        "_sieve_word_",
        "_salt",
        "a`b",
        "a.b",
        "component_id",
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("*", *[lit(column).alias(column) for column in columns])
    result = stage(spark, docs, data_dir)
    dropped_ids = {"near_duplicates": [20], "decontamination": [21]}.get(name, [])
    retained_df = result.where("start = 0") if name == "packing" else result
    assert Counter(
        dropped_ids + [row.doc_id for row in retained_df.collect()]
    ) == Counter(n for n, _ in rows)
    assert name == "packing" or set(result.collect()) <= set(docs.collect())
