"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. Null and empty texts are scored like any other, but
never match as near-duplicates or against benchmark items. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pricemart.llm.decontamination import drop_contaminated
from pricemart.llm.mixing import mix_sources
from pricemart.llm.quality import filter_by_quality
from pricemart.llm.queries import SHARDS, SOURCE_WEIGHTS, quality_model, read_table
from pricemart.llm.sharding import shuffle_into_shards
from pricemart.llm.similarity.join import drop_near_duplicates
from pricemart.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no usable labels."""
    return filter_by_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, at 80 percent similarity on five-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Each copy of a document gets a unique position."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the shards of a folder of tables as Parquet, in a new folder for each shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    sorted_df = run(spark, args.input).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
