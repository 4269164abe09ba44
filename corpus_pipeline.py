"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output, and the input directory. All stages
except the last preserve their input columns, including extra columns of any name. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidelog.llm import jobs
from tidelog.llm.decontamination import drop_contaminated
from tidelog.llm.jaccard_join import drop_near_duplicates
from tidelog.llm.line_dedup import drop_boilerplate
from tidelog.llm.toxicity import drop_toxic
from tidelog.sources.output import Output
from tidelog.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Each row, including duplicates, is classified on its full text only. Null and empty texts are kept.
    """
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), "toxic", jobs.TOXICITY_THRESHOLD
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source, and recompute `n_chars`.

    No rows are dropped. Duplicate rows and exact or near-duplicate texts don't cause each other's
    lines to count as boilerplate, so the next stage can keep one of them intact. The text is left
    unchanged if it is null or its source is null.
    """
    cleaned = drop_boilerplate(docs, host="source", count_as=None, spare_copies=True)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of exact and near duplicates.

    Repeated rows count as duplicates, as do empty texts. All rows with null text are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item in `sf_dir`.

    Each row, including duplicates, is matched on its full text only. Null and empty texts are kept.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, token count, and digests for verifying the round
    trip. Null and empty texts produce no tokens. All other columns are dropped."""
    return jobs.encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result under its stage name.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    output = Output(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
