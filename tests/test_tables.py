"""Test table storage: lossless string round trips, idempotent writes and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from macrofeeds.plans.feeds.reservoirs import reservoir_levels
from macrofeeds.session import get_shared_dir
from macrofeeds.sinks.tables import Table
from macrofeeds.workspace import OUTPUT_DIR_CONF_KEY, Workspace
from tests.sample_pages import reservoir_response
from tests.support import assert_rows, capture, get_physical_plan, session_settings

SCHEMA = "text string, key long"
TEXTS = [
    None,
    "",
    " x ",
    "a;b",
    'q"q',
    '""',
    "a\r\nb",
    "\n",
    "\r",
    "\\",
    "#",
    "\ufeffx",
    "\0",
    "é",
]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_strings_round_trip_losslessly(spark, inputs, file_format):
    rows = [(text, key) for key, text in enumerate(TEXTS)]
    table = inputs.space.table("t", SCHEMA, file_format)
    table.append(spark.createDataFrame(rows, SCHEMA))
    assert_rows(table.read(), rows)


def test_append_new_is_idempotent(spark, inputs):
    table = inputs.space.table("t", "id long")
    assert not table.exists() and table.read().collect() == []
    for start in (0, 3, 3):
        table.append_new(spark.range(start, start + 5), ["id"], rising="id")
    table.start_from(spark.range(100))
    assert_rows(table.read(), spark.range(8).collect())
    table.compact()
    assert len(table.parts()) == 1 and table.read().count() == 8


def test_monotonic_key_filter_is_pushed_down_to_table_scan(spark, inputs):
    table = inputs.space.table("t", "id long")
    table.append(spark.range(100))
    missing_df = table.lacking(spark.range(98, 102), ["id"], rising="id")
    assert "GreaterThanOrEqual(id,98)" in get_physical_plan(missing_df)
    assert_rows(missing_df, [(100,), (101,)])


def test_uncommitted_write_leaves_table_unchanged(spark, inputs):
    table = inputs.space.table("t", "id long")
    table.replace(spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().where(assert_true(col("id") < 4, "stopped").isNull())
        )
    writer_without_success_marker = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_success_marker.parquet(
        str(Path(table.path, "000000001-full-unfinished"))
    )
    assert table.read().count() == 5
    table.replace(table.read().where("id > 2"))
    assert_rows(table.read(), [(3,), (4,)])


def test_keyed_table_keeps_latest_row_across_compactions(spark, inputs):
    schema = "key string, version int"
    table = inputs.space.keyed_table("t", schema, ["key"], ["version"], max_parts=2)
    for rows in ([("a", 2), ("a", 1)], [("b", 1)], [("a", 1)], [("b", 3), ("a", 2)]):
        table.upsert(spark.createDataFrame(rows, schema))
    assert len(table.parts()) == 2
    assert_rows(table.read(), [("a", 2), ("b", 3)])
    incoming_df = spark.createDataFrame([("a", 2), ("b", 4), ("c", 0)], schema)
    assert_rows(table.newer(incoming_df), [("b", 4), ("c", 0)])


def test_compaction_limits_part_count_and_empty_append_is_noop(spark, inputs, plans):
    table = Table(spark, inputs.space.path("t"), "id long", max_parts=5)
    for row_id in range(40):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        assert len(table.parts()) <= 5
    assert sum("-since0-" in path for path, _ in plans) <= 4
    part_dirs = sorted(Path(table.path).iterdir())
    table.append_new(spark.range(40), ["id"])
    assert sorted(Path(table.path).iterdir()) == part_dirs
    assert_rows(table.read(), spark.range(40).collect())


def test_output_dir_may_contain_glob_characters(spark, inputs, tmp_path):
    inputs.out = tmp_path / "o[3]x{a,b}"
    inputs.add("captures", [capture(1, "reservoirs", reservoir_response())])
    inputs.add("captures", [capture(2, "reservoirs", "[")])
    for _ in range(2):
        assert inputs.run(reservoir_levels).count() == 4
    assert inputs.reasons("reservoir_levels") == {2: "bad_json"}


def test_persistent_output_dir_uses_dedicated_conf_key(spark):
    with session_settings(spark, {OUTPUT_DIR_CONF_KEY: "lasting"}):
        assert Workspace(spark, "data").out_dir == "lasting"


def stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_dir_is_optional_only_in_local_mode():
    assert (
        get_shared_dir(stub_session("yarn", {"spark.checkpoint.dir": "shared"}))
        == "shared"
    )
    assert Path(get_shared_dir(stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session("yarn", {}))
