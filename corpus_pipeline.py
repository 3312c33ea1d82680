"""A training corpus from raw documents, in five steps.

Documents of low quality go first, then all but one of each group of near-duplicates,
then those that hold benchmark items. What is left is mixed to the sources' target
weights and written in shards of equal size. Every step reads what the one before it has
kept, from a stored table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.decontamination import drop_contaminated
from linkrank.llm.mixing import mix_sources
from linkrank.llm.quality import drop_low_quality
from linkrank.llm.sharding import shard_documents
from linkrank.llm.simhash import keep_one_per_group
from linkrank.session import run_dir
from linkrank.sources.files import read_table

STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each result is stored as
    Parquet in the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
