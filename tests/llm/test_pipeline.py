"""The stages of the corpus pipeline on odd rows, clashing column names and empty tables."""

import os
from urllib.parse import urlparse
from changeflow.llm import sketch_join
from changeflow.session import shared_dir


def test_near_duplicates_free_the_disk_they_no_longer_need(spark, odd_docs):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    runs = f"{urlparse(shared_dir(spark)).path}/runs"
    before, earlier = shuffle_files(), set(os.listdir(runs)) if os.path.isdir(runs) else set()
    assert sketch_join.keep_one_of_each(odd_docs).collect()
    assert not shuffle_files() - before
    (own,) = (name for name in set(os.listdir(runs)) - earlier if name.startswith("similar-documents"))
    assert os.listdir(f"{runs}/{own}") == ["members"]
