"""Test that writes are atomic and never delete existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from signyard.sources import keyed, spool
from signyard.sources.folders import Folder
from signyard.sources.keyed import KeyedTable
from signyard.sources.published import Journal, Published
from signyard.sources.spool import SpoolWriter, read_spool
from signyard.sources.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_root,
)
from tests.support import values


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    output = Published(spark, tmp_path)
    output.replace(spark.range(3))
    with pytest.raises(PySparkException):
        output.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert ids(output.read()) == [0, 1, 2]

    output.replace(output.read().selectExpr("id + 10 AS id"))
    assert ids(output.read()) == [10, 11, 12]
    assert [Path(version_dir).name[7] for version_dir in output.superseded()] == [
        "1",
        "2",
    ]
    output.clear()
    assert output.current() is None
    assert (tmp_path / "notes.txt").exists()


def test_journal_append_replaces_part_with_same_label(spark, tmp_path):
    journal = Journal(spark, tmp_path, "id long")
    assert ids(journal.read()) == []
    for label, start in [("a", 0), ("b", 10), ("b", 20)]:
        journal.append(spark.range(start, start + 2), label)
    assert ids(journal.read()) == [0, 1, 20, 21]


def test_journal_reads_only_requested_parts(spark, tmp_path):
    journal = Journal(spark, tmp_path / "00000007-outer", "id long")
    assert journal.labelled().columns == ["id", "label"]
    for label, start in [("a", 0), ("b-1", 10), ("b-1", 20), ("c", 30)]:
        journal.append(spark.range(start, start + 1), label)
    assert values(journal.labelled(), "id", "label") == {0: "a", 20: "b-1", 30: "c"}
    labels_df = spark.sql("SELECT explode(array('b-1', 'b-1', 'unknown', NULL))")
    result_df = journal.read(labels_df)
    assert ids(result_df) == [20]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "00000003-b-1"
    }
    assert ids(journal.read(labels_df.limit(0))) == []


def test_keyed_table_compaction_preserves_latest_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id long, step int", ["id"], compact_after=3)
    assert ids(table.read()) == []
    expected = dict.fromkeys(range(5), 0)
    table.seed(spark.range(5).selectExpr("id", "0 AS step"))
    table.seed(spark.range(99).selectExpr("id", "-1 AS step"))
    for step in range(1, 6):
        table.upsert(spark.range(step, step + 2).selectExpr("id", f"{step} AS step"))
        expected |= dict.fromkeys([step, step + 1], step)
        assert values(table.read(), "id", "step") == expected
    files = (Path(uri.removeprefix("file:")) for uri in table.read().inputFiles())
    active_dirs = {str(file.parents[1]) for file in files}
    assert set(table.superseded()) == set(map(str, tmp_path.iterdir())) - active_dirs


def test_small_upserts_avoid_full_rewrite_and_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, "id long, step int", ["id"], compact_after=3)
    reader = KeyedTable(spark, tmp_path, table.schema, table.keys)
    table.seed(spark.range(100_000).selectExpr("id", "0 AS step"))
    assert reader.read().filter("step > 0").isEmpty()

    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        for step in range(1, 7):
            table.upsert(
                spark.range(step, step + 2, 1, 1).selectExpr("id", f"{step} AS step")
            )
    assert len(list(tmp_path.glob("*-full"))) == 1 and len(table.superseded()) == 6
    updated = values(reader.read().filter("step > 0"), "id", "step")
    assert updated == {key: min(key, 6) for key in range(1, 8)}


def test_key_lookup_across_snapshots_with_different_partition_counts(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, "id long, step int", ["id"], compact_after=2)
    keys_df = spark.range(3, 60, 7).selectExpr("int(id) AS id")
    table.seed(spark.range(50).selectExpr("id", "0 AS step"))
    monkeypatch.setattr(keyed, "PARTITION_BYTES", 1000)
    for step in (1, 2, 3):
        table.upsert(spark.range(10 * step, 50).selectExpr("id", f"{step} AS step"))
        expected = {key: min(key // 10, step) for key in range(3, 50, 7)}
        assert values(table.read(keys_df), "id", "step") == expected
    initial_count, final_count = (
        int(path.name.split("-")[1]) for path in sorted(tmp_path.glob("*-full"))
    )
    assert initial_count == keyed.MIN_PARTITIONS < final_count
    assert table.read(keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("can_append", [True, False])
def test_spool_exposes_records_immediately_and_skips_truncated_records(
    spark, tmp_path, monkeypatch, can_append
):
    monkeypatch.setattr(spool, "APPENDABLE", ["local"] * can_append)
    monkeypatch.setattr(spool, "REWRITTEN_FILE_BYTES", 200)
    spool_dir = tmp_path / "spool"
    texts = {n: f"é\r\n{n}" for n in range(40)}
    writer = SpoolWriter(spool_dir.as_uri())
    assert read_spool(spark, str(spool_dir), "id long").isEmpty() and not list(
        writer.earlier()
    )
    for record_id, text in texts.items():
        writer.append({"id": record_id, "text": text})
    assert (len(list(spool_dir.iterdir())) == 1) == can_append
    # Deliberately truncated to simulate a crash mid-write.
    (spool_dir / "torn.json").write_text('{"id": 99, "text": "cu')
    assert (
        values(read_spool(spark, str(spool_dir), "id long, text string"), "id", "text")
        == texts
    )
    assert ids(read_spool(spark, str(spool_dir), "id long")) == list(texts)
    assert {record["id"]: record["text"] for record in writer.earlier()} == texts


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        [scoped_paths] = map(
            get_input_paths,
            run_concurrently(spark, lambda: materialize(spark.range(3))),
        )
    assert outer_paths[0].is_relative_to(get_shared_root(spark).removeprefix("file:"))
    assert outer_paths[0].exists() and not scoped_paths[0].exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_shared_root(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
