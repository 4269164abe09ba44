"""Jobs that run the operators on the tables in an input directory, using production settings.

The directory holds Parquet tables: `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label).
"""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from tidelog.llm import bpe
from tidelog.llm.decontamination import find_benchmark_items
from tidelog.llm.embedding_dedup import find_near_duplicate_vectors
from tidelog.llm.fill_in_middle import fill_in_middle, restore_text
from tidelog.llm.importance_resampling import FeatureConfig, rank_by_importance
from tidelog.llm.jaccard_join import jaccard_join
from tidelog.llm.language_id import identify_languages, train_language_model
from tidelog.llm.line_dedup import drop_boilerplate
from tidelog.llm.sharding import assign_shards, write_shards
from tidelog.llm.token_counts import UnigramCounter, count_tokens
from tidelog.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from tidelog.sources.output import Output
from tidelog.sources.tables import InputTables, ensure_min_partitions

UNIGRAM_VOCABULARY = "piece_bpe_32k.model"
BPE_VOCABULARY = "byte_bpe_50k.json"

TOXICITY_THRESHOLD = 0.5


def read_reference_sql(name: str) -> str:
    """Read the DuckDB query in `sql/` that defines a job's expected result."""
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text()


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return InputTables(spark, input_dir).read(name)


def _read_repartitioned_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, input_dir, "documents"))


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using unigram segmentation, to budget a training mix."""
    counter = UnigramCounter.from_file(
        _vocabulary_path(UNIGRAM_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(
        _read_repartitioned_documents(spark, input_dir), counter
    ).select("doc_id", "n_tokens")


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents to predict `low_quality`, then `toxic`."""
    labels = read_table(spark, input_dir, "labels")
    labels = labels.select(
        "doc_id", (col("quality") == 0).alias("low_quality"), "toxic"
    )
    return train_chain(
        read_table(spark, input_dir, "documents"), labels, ["low_quality", "toxic"]
    )


def flag_toxic_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on the labelled documents, then score all documents and flag the `toxic` ones."""
    scored = score_toxicity(
        _read_repartitioned_documents(spark, input_dir),
        train_toxicity_model(spark, input_dir),
    )
    is_toxic = (col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic")
    return scored.select("doc_id", is_toxic, "p_toxic", "p_low_quality")


def link_similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return jaccard_join(_read_repartitioned_documents(spark, input_dir))


def shard_documents(
    spark: SparkSession, input_dir: str, shards: int = 64, output_dir: str | None = None
) -> DataFrame:
    """Shard the documents by ID, write one directory per shard, and read the output back."""
    sharded = assign_shards(
        read_table(spark, input_dir, "documents"), "doc_id", range(shards)
    )
    return write_shards(sharded, Output(spark, output_dir))


def flag_benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents `contaminated` by benchmark items and report the match locations."""
    benchmark = read_table(spark, input_dir, "benchmark")
    flagged = find_benchmark_items(
        _read_repartitioned_documents(spark, input_dir), benchmark
    )
    return flagged.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% `held_out` split from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_repartitioned_documents(spark, input_dir).withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, token count, and digests of the IDs and decoded text.

    The digests are hex SHA-256 of the comma-separated decimal IDs and of the decoded text in
    UTF-8. Null text is treated as empty.
    """
    vocabulary = bpe.ByteBpe.from_file(_vocabulary_path(BPE_VOCABULARY, tokenizer_dir))
    return bpe.encode_and_decode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenize_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    return encode_and_decode(
        _read_repartitioned_documents(spark, input_dir), tokenizer_dir
    ).drop("token_ids")


def cluster_similar_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster vectors by cosine similarity within each label, and keep the first per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, input_dir, "embeddings"), within="label"
    )


def strip_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are repeated across many documents from the same source."""
    cleaned = drop_boilerplate(read_table(spark, input_dir, "documents"), host="source")
    return cleaned.select("doc_id", "source", "text", "lines_dropped")


def rearrange_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform and return digests of the output and restored text."""
    return fill_in_middle(
        _read_repartitioned_documents(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def draw_documents_like_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute unigram importance weights against the benchmark, and rank the sampled 10%."""
    docs = _read_repartitioned_documents(spark, input_dir)
    target = read_table(spark, input_dir, "benchmark")
    ranked = rank_by_importance(docs, target, FeatureConfig(pairs=False))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
