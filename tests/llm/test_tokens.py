"""Test that encoding, token files and sequence packing preserve the tokenizer's exact ids."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from macrofeeds.llm.packing import (
    PackingConfig,
    attention_cost,
    pack,
    packed_pieces,
    plan_steps,
    repack_partial_steps,
)
from macrofeeds.llm.token_files import (
    read_token_files,
    token_file_digests,
    write_token_files,
)
from macrofeeds.llm.tokenizing import Encoder, resolve_tokenizer_path
from macrofeeds.session import materialize
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, get_physical_plan, sample_dir

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *[
        "a",
        "The",
        "it's",
        "'ll",
        "'",
        "12",
        ".",
        ",",
        "!?",
        "%",
        ")",
        "-",
        "<|endoftext|>",
        "\0",
    ],
    *[
        "  ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u1680",
    ],
    *["é", "e\u0301", "\u0338", "Σ", "İ", "😀", "中", "\u200b", "\x7f", " ", " "],
]

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


def reference_token_ids(
    name: str, texts: list[str | None], end_id: int
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


def load_sample_texts() -> list[str]:
    table = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")
    return table.sort_by("doc_id")["text"].to_pylist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("macrofeeds.llm.tokenizing.MAX_REMEMBERED_WORDS", 500)
    rng = Random(1)
    encoder = Encoder(resolve_tokenizer_path(name), 7)
    for n_texts in (8000, 8000, 1):
        texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 10)) for n in range(n_texts)]
        ids, bounds = encoder.encode(pa.array(texts))
        for text, (start, end), expected in zip(
            texts, pairwise(bounds), reference_token_ids(name, texts, 7)
        ):
            assert ids[start:end].tolist() == expected.tolist(), text


def test_token_files_store_all_rows_in_order_and_support_memmap(
    spark, as_on_a_cluster, tmp_path
):
    rng = Random(2)
    rows = with_edge_case_rows(
        [generate_text(rng, rng.randrange(60)) for _ in range(80)]
    )
    rows += [(-5, generate_text(rng, 400_000)), (3, "another text")]
    rng.shuffle(rows)
    out_dir = tmp_path / "a corpus [1]"
    write_token_files(
        documents(spark, rows), str(out_dir), resolve_tokenizer_path(WORDS), 2
    )
    (out_dir / "shard-000000-of-a-lost-attempt.tokens").write_bytes(b"\1\0")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids = reference_token_ids(WORDS, [text for _, text in rows], 2)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (n, start, len(x), x.tobytes()) for (n, _), start, x in zip(rows, starts, ids)
    ]
    assert_rows(read_token_files(spark, str(out_dir)), expected)

    manifest = pq.read_table(out_dir / "manifest").sort_by("position").to_pylist()
    assert len(manifest) > 1
    shards = [
        np.memmap(out_dir / f"{entry['shard']}.tokens", "<u2", "r")
        for entry in manifest
    ]
    assert np.array_equal(np.concatenate(shards), np.concatenate(ids))
    for entry in manifest:
        offsets = (
            np.memmap(out_dir / f"{entry['shard']}.offsets", "<u8", "r")
            + entry["token_base"]
        )
        assert (
            offsets.tolist()
            == starts[entry["document_base"] :][: entry["n_documents"] + 1]
        )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(out_dir), resolve_tokenizer_path(WORDS), 2
        )


def test_supports_32_bit_ids_and_tokenizer_without_whitespace_splitting(
    spark, tmp_path
):
    Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, "?")).save(
        f"{tmp_path}/phrases.json"
    )
    write_token_files(
        documents(spark, [(1, "a b")]), str(tmp_path), f"{tmp_path}/phrases.json", 1
    )
    expected = np.array([70_000, 1], "<u4").tobytes()
    assert_rows(read_token_files(spark, str(tmp_path)), [(1, 0, 2, expected)])


def test_sample_document_digests_match_reference(spark):
    ids = reference_token_ids(WORDS, load_sample_texts(), 2)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (n, starts[n], len(tokens), zlib.crc32(tokens)) for n, tokens in enumerate(ids)
    ]
    assert_rows(token_file_digests(spark, sample_dir("sf0.001")), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 12) | st.integers(1, 150), max_size=60))
def test_every_token_is_packed_once_without_padding(lengths):
    positions = []
    for step in plan_steps(lengths, PackingConfig(contexts=(64, 16, 4), ranks=2)):
        (size,) = {sum(piece.length for piece in sequence) for _, sequence in step}
        assert size <= 64 and size.bit_count() == 1
        assert all(sum(rank == r for r, _ in step) * size <= 64 for rank in (0, 1))
        for piece in (piece for _, sequence in step for piece in sequence):
            assert piece.length > 0
            positions += [
                (piece.document, piece.start + n) for n in range(piece.length)
            ]
    assert sorted(positions) == [
        (d, n) for d, length in enumerate(lengths) for n in range(length)
    ]


def brute_force_pack(
    lengths: list[int], contexts: tuple[int, ...]
) -> list[list[tuple]]:
    """Pack sequences of (length, document, start), scanning all candidates at each step."""

    def free_space(sequence: list[tuple]) -> int:
        return size - sum(piece[0] for piece in sequence)

    pending, packed = [
        (length, document, 0) for document, length in enumerate(lengths)
    ], []
    sizes = [
        *contexts,
        *(contexts[-1] >> n for n in range(1, contexts[-1].bit_length())),
        0,
    ]
    for size, next_size in pairwise(sizes):
        pieces = sorted(
            (min(size, length - offset), document, start + offset)
            for length, document, start in pending
            for offset in range(0, length, size)
        )
        pending, open_bins = [piece for piece in pieces if piece[0] <= next_size], []
        for piece in pieces[len(pending) :][::-1]:
            if not any(free_space(seq) >= piece[0] for seq in open_bins):
                open_bins.append([])
            min(
                (seq for seq in open_bins if free_space(seq) >= piece[0]),
                key=free_space,
            ).append(piece)
        while size <= contexts[-1] and (len(open_bins) + 1) * size <= sum(
            p[0] for p in pieces
        ):
            open_bins.append([])
        open_bins.sort(key=free_space)
        while open_bins:
            if not (gap := free_space(open_bins[0])):
                packed.append(open_bins.pop(0))
            elif not pending:
                pending = sorted(open_bins.pop())
            elif pending[0][0] <= gap:
                open_bins[0].append(max(piece for piece in pending if piece[0] <= gap))
                pending.remove(open_bins[0][-1])
            else:
                length, document, start = pending[0]
                open_bins[0].append((gap, document, start))
                pending[0] = length - gap, document, start + gap
    return packed


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 12) | st.integers(1, 150), max_size=60))
def test_planned_sequences_match_brute_force(lengths):
    steps = plan_steps(lengths, PackingConfig(contexts=(64, 16, 4), ranks=2))
    sequences = [sequence for step in steps for _, sequence in step]
    assert sorted(sequences) == sorted(brute_force_pack(lengths, (64, 16, 4)))


def test_short_documents_fill_long_context_gaps_or_stay_in_their_tier():
    steps = plan_steps([50, 14, 9, 7], PackingConfig(contexts=(64, 16), ranks=1))
    packed = [
        [piece.document for piece in sequence] for step in steps for _, sequence in step
    ]
    assert packed == [[0, 1], [2, 3]]


def test_attention_cost_is_balanced_across_ranks():
    lengths = np.random.default_rng(0).lognormal(6, 1, 5000).astype(int) + 1
    sum_of_maxima = sum_of_means = 0
    for step in plan_steps(lengths.tolist(), PackingConfig()):
        costs = np.bincount(
            [rank for rank, _ in step], [attention_cost(s) for _, s in step], 8
        )
        sum_of_maxima = sum_of_maxima + costs.max()
        sum_of_means = sum_of_means + costs.mean()
    assert sum_of_maxima < 1.02 * sum_of_means


def test_packing_round_trips_edge_case_documents(spark):
    rng = Random(3)
    rows = with_edge_case_rows(
        [generate_text(rng, rng.choice([3, 80, 700])) for _ in range(60)]
    )
    docs_df = documents(spark, rows)
    packed_df = pack(
        docs_df, resolve_tokenizer_path(BYTES), 1, PackingConfig(pool_tokens=1000)
    )
    sequence_lengths, actual = defaultdict(int), []
    for piece in sorted(pieces := packed_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        for n, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        ):
            actual.append((str(piece.doc_id), piece.doc_tokens, n, token))
    assert all(sequence_lengths[piece.sequence_id] == piece.context for piece in pieces)
    ids = reference_token_ids(BYTES, [text for _, text in rows], 1)
    expected = [
        (str(r[0]), len(x), *pair) for r, x in zip(rows, ids) for pair in enumerate(x)
    ]
    assert sorted(actual) == sorted(expected) and "Exchange" not in get_physical_plan(
        packed_df
    )


def test_repacking_leaves_at_most_one_partial_step_per_context_size(spark):
    rng = Random(4)
    config = PackingConfig(contexts=(64, 16), ranks=3)
    docs_df = documents(
        spark, enumerate(generate_text(rng, rng.randrange(40)) for _ in range(400)), 8
    )
    packed_df = materialize(pack(docs_df, resolve_tokenizer_path(BYTES), 1, config))

    def count_partial_steps(pieces_df) -> Counter:
        loads = defaultdict(Counter)
        for piece in pieces_df.collect():
            loads[piece.context, piece.step_id][piece.rank] += piece.length
        assert len({step_id for _, step_id in loads}) == len(loads)
        return Counter(
            size for (size, _), load in loads.items() if load != {0: 64, 1: 64, 2: 64}
        )

    repacked_df = repack_partial_steps(packed_df, config)
    assert (
        max(count_partial_steps(packed_df).values())
        > 1
        == max(count_partial_steps(repacked_df).values())
    )
    assert_rows(
        repacked_df.drop("step_id", "rank"), packed_df.drop("step_id", "rank").collect()
    )


def test_packed_sample_checksums_match_reference(spark):
    ids = reference_token_ids(BYTES, load_sample_texts(), 1)
    pieces = packed_pieces(spark, sample_dir("sf0.001")).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_table_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack(documents(spark, []), resolve_tokenizer_path(BYTES), 1).collect() == []
