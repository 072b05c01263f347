"""Tests for archive scrubbing and file export. All contents and corruption are synthetic."""

from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_size, col, spark_partition_id

from macrofeeds.plans.files.archive import archive_current_files, current_files
from macrofeeds.plans.files.custody import (
    archive_delivery,
    archive_scrub,
    delivered_files_table,
)
from macrofeeds.plans.files.fetching import fetch_with_retry
from macrofeeds.session import materialize
from macrofeeds.sinks.archives import ContentStore
from macrofeeds.sinks.deliveries import (
    NAMES_PER_WRITER,
    join_chunks_to_paths,
    file_path,
)
from macrofeeds.sources.transports import ReplayTransport
from macrofeeds.workspace import Workspace
from tests.support import (
    Inputs,
    assert_rows,
    download,
    sample_dir,
    find_column_shuffles,
    run_reference_sql,
    stop_at_write,
)
from tests.test_content_store import (
    DOWNLOADS,
    ERROR_PAGE,
    FILE_NAMES,
    PDF,
    BASE_URL,
    bodies,
    landed,
    externalize_large_bodies,
)

CURRENT_BODIES = dict(zip(FILE_NAMES, [PDF, PDF, ERROR_PAGE, PDF * 2, b"%PDF"]))


@pytest.fixture
def in_chunks(inputs, monkeypatch) -> Inputs:
    monkeypatch.setattr("macrofeeds.sources.bodies.CHUNK_BYTES", 25)
    return landed(
        inputs, externalize_large_bodies(DOWNLOADS, inputs.out.parent / "large")
    )


def list_pack_files(inputs: Inputs) -> list[Path]:
    return list(Path(current_files(inputs.space).contents.path).glob("packs/*/part-*"))


def corrupt_chunks(inputs: Inputs, transform: Callable[[dict], dict | None]) -> None:
    """Modify or drop stored chunks without triggering a file system checksum error."""
    for file in list_pack_files(inputs):
        table = pq.read_table(file)
        rows = list(filter(None, map(transform, table.to_pylist())))
        pq.write_table(pa.Table.from_pylist(rows, table.schema), file)
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def three_flaws(chunk: dict) -> dict | None:
    if (chunk["n_bytes"], chunk["chunk"]) in ((4, 0), (len(PDF), 3)):
        return chunk | {"bytes": chunk["bytes"][::-1]}
    return None if (chunk["n_bytes"], chunk["chunk"]) == (2 * len(PDF), 7) else chunk


def run_scrub(inputs: Inputs) -> dict[str, tuple]:
    return {
        row.file_name: (row.flaw, row.outcome)
        for row in inputs.run(archive_scrub).collect()
    }


def read_exported_files(workspace: Workspace, *archive: str) -> dict[str, bytes]:
    rows = delivered_files_table(workspace, *archive).read().collect()
    return {
        row.file_name: Path(workspace.path(row.folder), row.path).read_bytes()
        for row in rows
    }


def test_scrub_restores_corrupt_and_missing_chunks(in_chunks):
    in_chunks.run(archive_current_files)
    corrupt_chunks(in_chunks, three_flaws)
    with pytest.raises(Exception, match="is damaged"):
        in_chunks.run(archive_delivery)
    assert read_exported_files(in_chunks.space) == {}
    assert run_scrub(in_chunks) == {
        **dict.fromkeys(
            ["a.pdf", "mirror.pdf", "small.pdf"], ("wrong_digest", "restored")
        ),
        "cut.pdf": ("missing_bytes", "restored"),
        "b.pdf": (None, "intact"),
    }
    assert_rows(
        current_files(in_chunks.space).read().select("file_name", "body"),
        CURRENT_BODIES.items(),
    )
    pack_files = set(list_pack_files(in_chunks))
    assert run_scrub(in_chunks) == dict.fromkeys(CURRENT_BODIES, (None, "intact"))
    assert set(list_pack_files(in_chunks)) == pack_files


def test_scrub_restores_unreadable_pack_from_mirrors_and_queues_lost_files(
    spark, inputs
):
    inputs.add("downloads", [DOWNLOADS[0], DOWNLOADS[5]]).run(archive_current_files)
    for file in list_pack_files(inputs):
        file.write_bytes(b"no Parquet file at all")
    transport = ReplayTransport(inputs.space.read("downloads"))
    inputs.data_dir = Inputs(spark, inputs.out.parent / "later").data_dir
    inputs.add("downloads", [download(9, "https://mirror.example/copy", PDF)])
    with stop_at_write("catalog"):
        inputs.run(archive_scrub)
    assert run_scrub(inputs) == {
        "a.pdf": ("missing_bytes", "restored"),
        "small.pdf": ("missing_bytes", "lost"),
    }
    assert bodies(current_files(inputs.space)) == {"a.pdf": PDF, "small.pdf": None}
    inputs.run(archive_delivery)
    assert read_exported_files(inputs.space) == {"a.pdf": PDF}
    for job in ("archive_scrub", "archive_delivery"):
        assert inputs.reasons(job, "downloads") == {6: "lost_content"}
    queue = "archive_scrub/archive_current_files"
    fetched_df = inputs.run(fetch_with_retry, queue=queue, transport=transport)
    assert_rows(fetched_df.select("url"), [(f"{BASE_URL}/small.pdf",)])
    assert run_scrub(inputs)["small.pdf"] == ("not_stored", "restored")


def test_transient_read_error_does_not_retire_pack(inputs, monkeypatch):
    def drop_chunks_once(store: ContentStore, packs: list[str]):
        monkeypatch.undo()
        return store._salvaged(packs).where("n_bytes > 4")

    inputs.add("downloads", DOWNLOADS).run(archive_current_files)
    pack_files = set(list_pack_files(inputs))
    monkeypatch.setattr(ContentStore, "_salvaged", drop_chunks_once)
    assert run_scrub(inputs) == dict.fromkeys(CURRENT_BODIES, (None, "intact"))
    assert set(list_pack_files(inputs)) == pack_files


def test_scrub_recovers_intact_content_from_retired_pack_without_downloads(
    spark, in_chunks
):
    in_chunks.run(archive_current_files)
    in_chunks.data_dir = Inputs(spark, in_chunks.out.parent / "later").data_dir
    corrupt_chunks(in_chunks, lambda chunk: None if chunk["n_bytes"] == 4 else chunk)
    backup = {file: file.read_bytes() for file in list_pack_files(in_chunks)}
    for file in backup:
        file.write_bytes(b"out of reach")
    assert run_scrub(in_chunks) == dict.fromkeys(
        CURRENT_BODIES, ("missing_bytes", "lost")
    )
    for file, content in backup.items():
        # The second copy simulates a pack left behind by an interrupted run.
        for pack_dir in (file.parent, file.parent.with_name("pack-stopped")):
            pack_dir.mkdir(exist_ok=True)
            (pack_dir / file.name).write_bytes(content)
    restored = dict.fromkeys(CURRENT_BODIES, ("not_stored", "restored"))
    assert run_scrub(in_chunks) == restored | {"small.pdf": ("not_stored", "lost")}
    assert bodies(current_files(in_chunks.space)) == CURRENT_BODIES | {
        "small.pdf": None
    }


def test_read_shuffles_only_skewed_content_and_returns_all_files(
    inputs, as_on_a_cluster
):
    def find_body_shuffles() -> list[str]:
        return find_column_shuffles(current_files(inputs.space).read(), "body")

    inputs.add("downloads", DOWNLOADS).run(archive_current_files)
    assert find_body_shuffles() == []
    corrupt_chunks(inputs, lambda chunk: None if chunk["n_bytes"] == 4 else chunk)
    skewed_bodies = {str(n): b"not found" for n in range(10, 700)}
    inputs.add(
        "downloads",
        [
            download(int(n), f"{BASE_URL}/{n}", body)
            for n, body in skewed_bodies.items()
        ],
    )
    inputs.run(archive_current_files)
    (shuffle,) = find_body_shuffles()
    assert "_salt" in shuffle
    files_df = current_files(inputs.space).read().select("file_name", "body")
    assert_rows(
        files_df, (CURRENT_BODIES | skewed_bodies | {"small.pdf": None}).items()
    )


def test_multi_chunk_files_are_exported_unchanged(in_chunks, as_on_a_cluster):
    in_chunks.run(archive_delivery, archive="treasury_archive")
    assert read_exported_files(in_chunks.space, "treasury_archive") == CURRENT_BODIES
    with pytest.raises(ValueError, match="No archive is named"):
        in_chunks.run(archive_delivery, archive="pmi_series")


def test_export_writes_only_new_or_changed_files(inputs):
    inputs.add(
        "downloads",
        [download(1, f"{BASE_URL}/a", b"one"), download(2, f"{BASE_URL}/b.gz", b"")],
    )
    inputs.run(archive_delivery)
    inputs.add(
        "downloads",
        [download(3, f"{BASE_URL}/a", b"two"), download(4, f"{BASE_URL}/b.gz", b"")],
    )
    inputs.run(archive_current_files)
    for _ in range(2):
        manifest_df = inputs.run(archive_delivery).select("file_name", "delivery")
        assert_rows(manifest_df, [("a", 2), ("b.gz", 1)])
    assert read_exported_files(inputs.space) == {"a": b"two", "b.gz": b""}
    written_files = sorted(inputs.out.glob("archive_delivery/*/deliveries/*/*/*"))
    assert [file.read_bytes() for file in written_files] == [b"one", b"", b"two"]


def test_file_path_prevents_path_traversal_and_collisions(spark):
    safe_names = ["relatório 2024.xlsx", "_a", "x" * 240]
    unsafe_names = [
        "",
        ".",
        "..",
        "../up",
        "a\\b",
        "a\0b",
        "a:b",
        "a.pdf?1",
        "a.pdf?2",
        "?",
        "..?",
        "~a",
    ]
    names = [*safe_names, *unsafe_names, "😀" * 300 + ".png"]
    df = spark.createDataFrame(
        [(source, name) for source in ("", "..") for name in names]
    )
    paths = df.select("_2", file_path(col("_1"), col("_2"))).collect()
    assert len({path for _, path in paths}) == 2 * len(names)
    for name, path in paths:
        segments = path.split("/")
        assert segments[1:] == [name] if name in safe_names else len(segments) == 3
        assert all(
            segment.strip(".") and len(segment.encode()) <= 255 for segment in segments
        )
        assert path.endswith((".pdf", ".png")) == (".p" in name)


def test_export_repartitions_only_skewed_content(spark, inputs, as_on_a_cluster):
    skewed_downloads = [
        download(n, f"{BASE_URL}/{n}", ERROR_PAGE) for n in range(10, 700)
    ]
    inputs.add("downloads", [*skewed_downloads, *DOWNLOADS[:2]]).run(archive_delivery)
    assert list(read_exported_files(inputs.space).values()).count(ERROR_PAGE) == len(
        skewed_downloads
    )
    archive = current_files(inputs.space)
    files_df = materialize(
        archive.files().select("sha256", col("file_name").alias("path"))
    )
    chunks_df = join_chunks_to_paths(files_df, archive.contents)
    (shuffle,) = find_column_shuffles(chunks_df, "bytes")
    assert "NOT (n_groups" in shuffle
    writes = chunks_df.select(spark_partition_id(), array_size("paths")).collect()
    assert len({partition_id for partition_id, _ in writes}) > min(
        spark.sparkContext.defaultParallelism - 1, 2
    )
    assert max(n_paths for _, n_paths in writes) < 2 * NAMES_PER_WRITER


def test_exported_sample_files_match_reference_digests(spark, tmp_path):
    workspace = Workspace(spark, sample_dir(), str(tmp_path / "o[3] x"))
    archive_delivery(spark, workspace.data_dir, workspace.out_dir)
    digests = {
        (row.source, row.file_name): sha256(
            Path(workspace.path(row.folder), row.path).read_bytes()
        )
        for row in delivered_files_table(workspace).read().collect()
    }
    columns, rows = run_reference_sql("archive_current_files", sample_dir())
    expected = {row[:2]: row[columns.index("sha256")] for row in rows}
    assert {key: digest.hexdigest() for key, digest in digests.items()} == expected
