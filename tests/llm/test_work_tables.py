"""Work tables leave no files behind that nothing reads any more."""

import os

from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.work_tables import free, stored
from storepulse.session import work_dir


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def _tables(spark) -> set[str]:
    folder = work_dir(spark).removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_stored_tables_free_their_shuffles(spark):
    before = _shuffle_files(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert not _shuffle_files(spark) - before
    assert table.count() == 10
    tables = _tables(spark)
    free(table)
    assert len(tables - _tables(spark)) == 1


def test_components_keep_only_the_last_links(spark):
    before = _tables(spark)
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert len(_tables(spark) - before) == 1
    assert {r.component for r in found.collect()} == {0} and found.count() == 41
