"""Transform raw documents into packed training sequences in five stages.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowgauge.llm import stages
from flowgauge.llm.corpus import read_table
from flowgauge.llm.steps import StepStore, materialize_result
from flowgauge.session import build_session

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("line_dedup", stages.drop_duplicate_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence chunks.

    Each stage is checkpointed as Parquet in the shared directory and read back by the next, so
    losing an executor triggers recomputation within at most one stage.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with StepStore(spark) as step_store:
        for _, stage in cleaning_stages:
            docs = step_store.keep(stage(spark, docs, data_dir))
        return materialize_result(final_stage(spark, docs, data_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
