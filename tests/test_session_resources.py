"""What long jobs leave on disk."""

import time

from linkrank import session


def test_shuffle_files_go_when_their_result_is_dropped(spark):
    files = lambda: {f.getName() for f in _java_list(spark) if f.getName().startswith("shuffle_")}
    before = files()
    spark.range(1000).repartition(5).write.format("noop").mode("overwrite").save()
    made = files() - before
    assert made
    end = time.time() + 20
    while made & files() and time.time() < end:
        session.release_shuffles(spark)
        time.sleep(0.2)
    assert not made & files()


def _java_list(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    found = disk.getAllFiles()
    return [found.apply(i) for i in range(found.size())]
