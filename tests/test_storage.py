from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aftercast.errors import AftercastError, ConcurrentUpdateError, TableNotFoundError
from aftercast.storage import Store, materialize, materialized
from aftercast.storage.scratch import get_checkpoint_dir
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


@pytest.fixture
def put(build, store):
    def write_partitions(rows, **options):
        with store.update() as update:
            update.write_parts(
                "t", build.frame("k string, v int", rows), F.col("k"), **options
            )

    return write_partitions


def test_overwrites_appends_and_clears_partitions_independently(store, put):
    put([("a", 1), ("b", 2), ("c/d", 3)])
    original_files = store.read("t", ["c/d"]).inputFiles()
    put([("a", 10)], clear=["b"])
    put([("a", 11)], append=True)
    assert collect_sorted_rows(store.read("t")) == [("a", 10), ("a", 11), ("c/d", 3)]
    assert store.read("t", ["c/d"]).inputFiles() == original_files
    assert store.parts("t") == ["a", "b", "c/d"]


def test_earlier_versions_stay_readable(store, put):
    put([("a", 1), ("b", 1)])
    put([("a", 2)])
    assert collect_sorted_rows(store.read("t", version=1)) == [("a", 1), ("b", 1)]
    (replaced_dir,) = store.replaced_folders()
    assert Path(replaced_dir).match("t/v1-*/part=a")


def test_each_commit_increments_version(store):
    for expected in range(19):
        assert (store.version(), store.last_batch("s")) == (expected, expected - 1)
        with store.update() as update:
            update.mark_batch("s", expected)


def test_failed_update_leaves_tables_unchanged(build, store, put):
    put([("a", 1)])
    with pytest.raises(RuntimeError), store.update() as update:
        update.write("t", build.frame("k string, v int", [("a", 2)]), "a")
        update.write("other", build.frame("v int", [(1,)]))
        raise RuntimeError("stopped before the commit")
    assert store.tables() == ["t"]
    assert collect_sorted_rows(store.read("t")) == [("a", 1)]


def test_rejects_concurrent_update(build, store, put):
    with pytest.raises(ConcurrentUpdateError), store.update() as update:
        put([("a", 1)])
        update.write("t", build.frame("k string, v int", [("a", 2)]), "a")
    assert collect_sorted_rows(store.read("t")) == [("a", 1)]


def test_empty_table_preserves_schema(store, put):
    with pytest.raises(TableNotFoundError):
        store.read("t")
    put([])
    assert store.read("t").dtypes == [("k", "string"), ("v", "int")]
    assert store.read("t").isEmpty()


def test_single_write_populates_multiple_tables(build, store):
    df = build.frame("kind string, a int, b int", [("x", 1, 2)])
    with store.update() as update:
        written_df = update.write_tables("t", df, "kind", {"x": ["b"], "y": ["a"]}, "p")
    assert collect_sorted_rows(written_df) == [("x", 1, 2)]
    assert (
        collect_sorted_rows(store.read("t_x")),
        collect_sorted_rows(store.read("t_y")),
    ) == ([(2,)], [])


def test_sorted_partitions_preserve_order_across_files(store, put):
    put(
        [(key, value * 37 % 101) for value in range(101) for key in "ab"],
        order=[F.desc("v")],
    )
    files = sorted(Path(store.folder.root).glob("t/*/part=a/*.parquet"))
    values = [value for file in files for value in pq.read_table(file)["v"].to_pylist()]
    assert values == list(range(100, -1, -1))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 3 and file.exists()
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(AftercastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
