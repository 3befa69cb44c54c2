"""From raw documents to training shards: drop junk, near duplicates and benchmark leaks, then mix and shard.

Run it as `python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR`, or hand this file to `spark-submit`.
Every stage reads whole texts of any length, passes on all columns whatever their names, and gives no
rows for no rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from arrcast.llm import decontamination, mixing, quality, queries, sharding, simhash
from arrcast.session import get_job_session
from arrcast.sources import files
from arrcast.sources.scratch import RollingMaterializer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labeled documents in `sf_dir`.

    Only the text is scored, with null treated as empty, so duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(
        docs, queries.fit_corpus_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each group of near duplicates.

    Ties are broken by row content. Null texts and texts without words form a single group.
    """
    return simhash.remove_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.remove_contaminated_documents(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight. Upsampled rows are exact copies.

    A null source is treated as a separate source, and a null text has zero words. Rows with the same
    doc_id and text are sampled the same number of times.
    """
    return mixing.mix_documents(docs, queries.TRAINING_MIX)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with those names.

    Identical texts (null is treated as empty) go to the same shard but are spaced far apart, so training
    does not see duplicates back to back. Every row gets a unique slot, regardless of its doc_id.
    """
    return sharding.with_shards(docs, queries.NUM_SHARDS, scatter=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, materializing the results to Parquet between stages."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    materializer = RollingMaterializer()
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materializer.store(docs) if index else docs, sf_dir)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="folder holding documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the result, which gets a subfolder per shard"
    )
    args = parser.parse_args(argv)
    spark = get_job_session([files.join_path(args.corpus, "documents.parquet")])
    run(spark, args.corpus).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(args.output)


if __name__ == "__main__":
    main()
