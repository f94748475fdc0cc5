"""Convert raw documents into packed training sequences, persisting each stage's output before the next reads it."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from corater.llm import stages
from corater.llm.tables import read_table
from corater.session import start_session
from corater.sources import commits, filesystem
from corater.sources.sinks import write_table
from corater.sources.workspace import new_scratch_path, scratch_scope

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("mix_sources", stages.mix_to_weights),
    ("pack_sequences", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed sequence segments.

    If ``output_dir`` is given, each stage's output is kept there under the stage name, and a rerun skips completed
    stages. Use a new directory when the input changes.
    """
    base_dir = filesystem.qualify_path(spark, output_dir or new_scratch_path(spark))
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = filesystem.join(base_dir, name)
        if not commits.is_published(spark, path):
            with scratch_scope(spark):
                write_table(stage(spark, docs_df, sf_dir), path)
        docs_df = spark.read.parquet(path)
    return docs_df


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets a table for each stage")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
