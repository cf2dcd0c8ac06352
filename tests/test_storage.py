"""Test result files, batch tables and shared folder resolution."""

import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelens import runtime
from farelens.sources import batch_table, folders
from farelens.sources.batch_table import BatchTable
from farelens.sources.results import read_results, write_results

NAME_STRATEGY = st.none() | st.text(
    st.characters(codec="utf-8", exclude_characters="\uffff"), max_size=12
)
EDGE_CASE_STRINGS = [
    "",
    " ",
    ' a, "b" ',
    "\\",
    '\\"',
    "#x",
    "a\nb",
    "a\r\nb",
    "\r",
    "model",
    "λ",
    "NaN",
]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(NAME_STRATEGY, st.none() | st.floats()), min_size=30, max_size=60
    )
)
@example(rows=[(name, 0.1 + 0.2) for name in EDGE_CASE_STRINGS])
@example(
    rows=[
        (None, value) for value in (None, math.nan, math.inf, -math.inf, -0.0, 5e-324)
    ]
)
@example(rows=[])
def test_results_round_trip_through_csv(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("results"))
    schema = "model string, auc double"
    records = [{"model": model, "auc": auc} for model, auc in rows]
    write_results(
        runtime.create_local_dataframe(spark, records, schema), folder, "results"
    )
    actual_rows = read_results(spark, folder, "results", schema).collect()
    assert sorted(repr(tuple(row)) for row in actual_rows) == sorted(map(repr, rows))


def test_write_results_overwrites_only_target_table(spark, tmp_path):
    folder = tmp_path / "new" / "results"
    write_results(spark.range(100), str(folder), "numbers")
    (folder / "notes.txt").write_text("keep me")
    write_results(spark.range(2, numPartitions=1), str(folder), "numbers")
    assert [part_file.read_text() for part_file in folder.glob("numbers/*.csv")] == [
        "id\n0\n1\n"
    ]
    assert (folder / "notes.txt").exists()


def test_batch_table_reads_committed_batches_exactly_once(spark, tmp_path):
    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    table = BatchTable(spark, str(tmp_path / "a table"), "id bigint")
    assert (
        table.is_empty()
        and collect_ids(table.read()) == []
        and table.next_number() == 0
    )

    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    table.append(spark.range(60), 1)
    # Delete the _SUCCESS marker to simulate an interrupted write.
    Path(next(table.batches()).path, "_SUCCESS").unlink()
    assert collect_ids(table.read()) == [0, 1] and table.next_number() == 1

    table.append(spark.range(2, 3), 1)
    table.replace(spark.range(7, 8), 1)
    table.append(spark.range(8, 9), 2)
    assert collect_ids(table.read()) == [7, 8]
    assert collect_ids(table.read(before=1)) == [0, 1]
    assert [collect_ids(part_df) for part_df in table.read_parts()] == [[7], [8]]


def test_folder_listing_stays_bounded_as_batch_history_grows(
    spark, tmp_path, monkeypatch
):
    listed_paths = []

    def spy_subfolders(spark, folder, *args, **kwargs):
        listed_paths.extend(Path(folder).glob("*"))
        return folders.subfolders(spark, folder, *args, **kwargs)

    def count_listed_folders(batch_id):
        table = BatchTable(spark, str(tmp_path / str(batch_id)), "id bigint")
        for earlier_id in range(batch_id):
            stub_folder = Path(
                table._span_of(earlier_id), f"{earlier_id:010d}.whole.0.table"
            )
            stub_folder.mkdir(parents=True)
            (stub_folder / "_SUCCESS").touch()
        listed_paths.clear()
        table.replace(table.read(before=batch_id), batch_id)
        assert table.next_number() == batch_id + 1
        return len(listed_paths)

    monkeypatch.setattr(batch_table, "SPAN", 10)
    monkeypatch.setattr(batch_table, "subfolders", spy_subfolders)
    assert count_listed_folders(3_455) <= count_listed_folders(99) < 60


def test_appended_batches_are_compacted_per_span(spark, tmp_path, monkeypatch, crash):
    monkeypatch.setattr(batch_table, "SPAN", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(7):
        if batch_id == 2:
            crash(BatchTable, "_write", on_call=2)
            with pytest.raises(RuntimeError, match="killed"):
                table.append_and_merge(spark.range(2, 3), 2)
        for _ in range(2):
            table.append_and_merge(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert sorted(row.id for row in table.read(before=5).collect()) == list(range(5))
    assert len({Path(part_file).parent for part_file in table.read().inputFiles()}) == 3


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda folder: None
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    path = runtime.new_scratch_path(fake_session("yarn", "hdfs:///shared/"), "models")
    assert re.fullmatch("hdfs:///shared/models-[0-9a-f]{32}", path)


def test_shared_folder_falls_back_to_local_disk_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(fake_session("yarn", None))
    assert Path(runtime.get_shared_folder(fake_session("local[2]", None))).is_dir()
