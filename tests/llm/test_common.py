import os

from presence.llm import common


def test_only_own_tables_are_removed(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/other")
    table = common.written(spark.range(5), "numbers")
    (path,) = {os.path.dirname(f).removeprefix("file://").removeprefix("file:") for f in table.inputFiles()}
    assert table.count() == 5 and os.path.isdir(path)
    assert common.remove_written(spark) >= 1 and not os.path.exists(path)
    assert spark.read.parquet(f"{tmp_path}/other").count() == 3 and common.remove_written(spark) == 0
