"""Pipeline that converts raw documents into packed training tokens.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
back as the next stage's ``docs``. ``sf_dir`` contains the documents, labels and benchmark tables.
Every stage except the last preserves its input columns, regardless of their names, and every
stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import decontamination, queries, simhash
from riskloom.llm.documents import join_labels
from riskloom.llm.toxicity import ToxicityModel
from riskloom.session import build_session
from riskloom.sources import files
from riskloom.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and keep rows scoring below the threshold.

    Null and empty texts are kept, as are duplicate rows. Without labels, no rows are dropped.
    """
    model = ToxicityModel.fit(
        join_labels(docs, queries.load(spark, sf_dir, "labels"), "toxic")
    )
    return model.drop_toxic(docs, queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the lowest id. Texts with no words form a cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times based on its source's weight. Drop texts with no words."""
    return queries.standard_mix(docs).documents()


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row as packed token ids and return its location, length and checksum."""
    return queries.pack_and_read_back(
        docs, folder or new_scratch_path(spark, "token-shards")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the output of the final stage.

    Stage outputs are written to ``<stage>/version=N`` and token files to ``shards/version=N``
    under ``output_dir``, which defaults to a new shared scratch directory. A rerun with the same
    directory skips completed stages and retries an interrupted stage under a new version.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.get_latest_version_path(spark, f"{output_dir}/{name}")
        if path is None:
            path = files.get_next_version_path(spark, f"{output_dir}/{name}")
            if stage is pack_tokens:
                stage = partial(
                    stage,
                    folder=files.get_next_version_path(spark, f"{output_dir}/shards"),
                )
            stage(spark, docs, sf_dir).write.options(
                **files.SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
