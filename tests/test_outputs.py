from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.rows import assert_same_rows, table
from zonetally.runtime import ScratchSpace, materialize, get_shared_dir
from zonetally.sources.outputs import BatchedOutput, Output
from zonetally.sources.projects import get_project_dir


def test_failed_write_keeps_previous_version_readable(spark, out_dir):
    output = Output(spark, out_dir)
    assert not output.exists()
    output.write(spark.range(2))
    with pytest.raises(PySparkException):
        output.write(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert_same_rows(output.read(), [(0,), (1,)])
    output.write(output.read().selectExpr("id + 5 AS id"))
    assert_same_rows(output.read(), [(5,), (6,)])


def test_csv_preserves_nulls_spaces_quotes_and_leading_zeros(spark, out_dir):
    labels = [
        None,
        "",
        " a ",
        "007",
        "Ñ",
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\\",
        "#",
        "Not Available",
    ]
    rows = [(label, None if label else 0.1 + 0.2) for label in labels]
    assert_same_rows(
        Output(spark, out_dir, "csv").stage(
            table(spark, "label string, ratio double", rows)
        ),
        rows,
    )


def test_empty_worklist_csv_includes_header(spark, out_dir):
    Output(spark, out_dir, "csv").write(table(spark, "geoid10 string, hu double", []))
    assert [file.read_text() for file in Path(out_dir).glob("*/*.csv")] == [
        "geoid10,hu\n"
    ]


def test_batch_writes_are_idempotent_and_snapshots_preserve_totals(spark, out_dir):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    counts = BatchedOutput(spark, out_dir, schema, sum_by_key, fan_in=2)
    assert counts.read().count() == 0
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 6, 7):
        counts.add(
            table(spark, schema, [("all", 10**batch_id), (f"only {batch_id}", 1)]),
            batch_id,
        )
    assert [
        counts.read(before).filter("key = 'all'").first().n
        for before in (1, 2, 4, None)
    ] == [1, 11, 1111, 11111111]
    dirs_read = {Path(file).parents[1].name for file in counts.read().inputFiles()}
    assert dirs_read == {
        "batch-000000000",
        "snapshot-000000004",
        "snapshot-000000006",
        "batch-000000007",
    }


def test_project_names_map_to_unique_dirs_under_output_dir():
    names = ["a b", "a%20b", "../up", "", "a/*", "x" * 500, "x" * 501]
    project_dirs = {Path(get_project_dir("/out", name)) for name in names}
    assert len(project_dirs) == len(names)
    assert all(
        path.parent == Path("/out") and len(path.name) < 255 for path in project_dirs
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.materialize(spark.range(3).repartition(2))
        files = scratch_df.inputFiles()
        result = materialize(scratch_df)
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert result.count() == 3


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster)
