"""Convert raw documents to token IDs: filter, deduplicate, mask PII, resample and tokenise.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. All but the last preserve the input schema,
so extra columns pass through regardless of name, and empty input produces empty output.
"""

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from milepost.llm import pii, queries, simhash
from milepost.sources import files
from milepost.sources.attempts import Attempts
from milepost.sources.tables import write_table
from milepost.sources.workspace import unique_path, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null and empty texts are scored as usual."""
    return queries.fit_quality_classifier(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with marks, and count ``n_chars`` anew. A null text stays null."""
    n_chars = coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return pii.mask_personal_data(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to approximately its target."""
    return queries.plan_source_mix(docs).take(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = queries.compile_codec(docs).encode(docs)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage to Parquet.

    The final result is written to ``output``, which must not exist and defaults to a path under
    the shared directory. Intermediate results are deleted afterwards unless ``work_dir`` is set.
    In that case they are kept there, and an interrupted run resumes after its last completed
    stage, provided ``sf_dir`` is unchanged.
    """
    output = output or unique_path(spark, "corpus")
    files.require_absent(spark, output)
    docs = queries.read_documents(spark, sf_dir)
    if work_dir:
        files.pin_job_setting(
            spark, work_dir, "source", files.qualify_path(spark, sf_dir)
        )
    *intermediate_stages, (_, final_stage) = STAGES
    with nullcontext(work_dir) if work_dir else scratch_folder(spark) as staging_dir:
        for name, stage in intermediate_stages:
            attempts = Attempts(spark, f"{staging_dir}/{name}")
            if not attempts.latest():
                with attempts.new() as attempt_dir:
                    write_table(stage(spark, docs, sf_dir), f"{attempt_dir}/documents")
            docs = spark.read.schema(docs.schema).parquet(
                f"{attempts.latest()}/documents"
            )
        return write_table(final_stage(spark, docs, sf_dir), output)
