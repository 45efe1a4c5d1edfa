"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the data folder (for other tables), and returns a
DataFrame with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, jaccard_join, language_crf, line_dedup, piece_tokenizer
from tidemark.llm.frames import read_columns, staged

MIN_LANGUAGE_SHARE = 0.3
CACHED_WORDS = 150_000  # of the tokenizer; workers keep them while other stages run
BATCH_BYTES = 8 << 20  # of the documents that a task hands to Python at once


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose words resemble no
    language more than the others (a share below ``MIN_LANGUAGE_SHARE``)."""
    model = language_crf.learn_languages(read_columns(spark, sf_dir, "documents"))
    names = ("__language", "__language_share", "__language_spans")
    found = language_crf.identify_languages(docs, model, names)
    known = (F.col(names[0]) != language_crf.NO_LANGUAGE) & (F.col(names[1]) >= MIN_LANGUAGE_SHARE)
    return found.filter(known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that came earlier. Documents of which no word is
    left go; ``n_chars`` follows the new texts."""
    left = line_dedup.deduplicate_lines(docs).filter(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    others = staged(jaccard_join.similar_documents(docs).filter(~F.col("kept")).select("doc_id").distinct(), "similar")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.decontaminate(docs, read_columns(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return piece_tokenizer.encode_texts(docs, piece_tokenizer.model_bytes(), CACHED_WORDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and
    read again, so a lost executor costs a reread, not an earlier stage."""
    docs = read_columns(spark, sf_dir, "documents")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
