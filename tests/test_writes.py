"""Writes that break, run again or go on from an earlier run."""

import json

import pytest
from pyspark.sql import functions as F
from tideline import workspace
from tideline.operators import tables
from tideline.plans import org, sales


@pytest.fixture
def run(spark):
    return workspace.new_run_dir(spark, "test-writes")


def test_broken_overwrite_leaves_the_old_table(spark, run):
    path = f"{run}/t"
    tables.overwrite(spark.range(5), path)
    with pytest.raises(Exception, match="made up"):
        tables.overwrite(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id")), path)
    assert tables.read_table(spark, path).count() == 5
    twice = tables.overwrite(tables.read_table(spark, path).select((F.col("id") * 2).alias("id")), path)  # reads what it replaces
    assert sorted(r.id for r in twice.collect()) == [0, 2, 4, 6, 8]
    assert tables.truncate(spark, path).count() == 0 and tables.read_table(spark, path).columns == ["id"]


def test_identity_batches_keep_their_keys(spark, run):
    def append(batch, *names):
        return org.append_batch(spark.createDataFrame([(n,) for n in names], "name string"), ["name"], "id", f"{run}/loc", batch)

    assert append("a", "x", "y") and append("b", "x", "z", "w")
    assert not append("a", "x", "y")

    def stored():
        return sorted((r.batch, r.id, r.name) for r in spark.read.parquet(f"{run}/loc").collect())

    before = stored()
    assert before == [("a", 1, "x"), ("a", 2, "y"), ("b", 3, "w"), ("b", 4, "x"), ("b", 5, "z")]
    workspace.delete_dir(spark, f"{run}/loc/batch=a")  # as if it broke before its rows were in place
    assert append("a", "x", "y") and stored() == before


def test_damaged_elements_never_join_into_a_valid_file(spark):
    docs = [("a", 0, '{"a":[1'), ("a", 1, "2]}"), ("b", 0, '{"b":1}'), ("b", 1, "5"), ("c", 0, "{}")]
    rows = spark.createDataFrame(docs, "file_name string, doc_index long, doc string").withColumn("file_modified", F.lit(None).cast("timestamp_ntz"))
    found = {r.file_name: r.raw_file and json.loads(r.raw_file.toJson()) for r in sales.whole_arrays(rows).collect()}
    assert found == {"a": None, "b": [{"b": 1}, 5], "c": [{}]}
    elements, counts = sales.array_elements(sales.stage_us(rows))
    assert sorted((r.file_name, r.element_no) for r in elements.collect()) == [("b", 1), ("c", 1)]
    assert sorted(map(tuple, counts.collect())) == [("a", 0, 2), ("b", 1, 1), ("c", 1, 0)]
