"""Replaced outputs, and tables in buckets that take batches of changed rows."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from consultflow.sources import storage


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files(folder):
    return {p for p in pathlib.Path(folder).rglob("*") if p.is_file()}


def test_a_replaced_output_is_read_alone_and_the_old_one_is_kept(spark, scratch):
    target = f"{scratch}/out"
    for turn in range(3):
        before = {f.read_bytes() for f in files(scratch)}
        # The second output is made from the first one.
        data = spark.range(3) if turn == 0 else spark.read.parquet(target).withColumn("id", F.col("id") + 10)
        storage.replace_output(data, target + "/")
        assert rows(spark.read.parquet(target)) == [(i + 10 * turn,) for i in range(3)]
        assert before <= {f.read_bytes() for f in files(scratch)}
    archive = storage.archive_of(target)
    assert [rows(spark.read.parquet(f"{archive}/{n}"))[0] for n in storage.child_dirs(spark, archive)] == [(0,), (10,)]


def test_only_finished_outputs_are_replaced(spark, scratch):
    kept = pathlib.Path(scratch, "mine", "notes.txt")
    kept.parent.mkdir()
    kept.write_text("not an output")
    with pytest.raises(FileExistsError):
        storage.replace_output(spark.range(1), str(kept.parent))
    assert files(scratch) == {kept}
