"""Jobs over the text tables of one folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import embeddings, line_dedup, main_text, mixing, ngram_join, quality, token_files, toxicity, urls, warc
from marketfold.llm.scratch import short_batches
from marketfold.sources.sinks import new_output_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    short_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the size of its shingle set and its group of near-duplicates."""
    return ngram_join.near_duplicates(table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token file and digest each one as read back from it."""
    return training_tokens(spark, table(spark, sf_dir, "documents"))


def tokenizer() -> str:
    """The vocabulary file for token output, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(table(spark, sf_dir, "documents"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return urls.judge_urls(table(spark, sf_dir, "pages"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being junk, then of being toxic, and whether it counts as toxic."""
    return toxicity_scores(spark, table(spark, sf_dir, "documents"), sf_dir)


def toxicity_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score documents by a chain trained on the folder's labels."""
    labels = table(spark, sf_dir, "labels").withColumn("junk", 1 - F.col("quality"))
    return toxicity.score_toxicity(docs, labels, ["junk", "toxic"])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality from its text and its metadata, and whether it is worth keeping."""
    return quality.score_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector with its number of near-duplicates and its group of them."""
    return embeddings.near_duplicate_vectors(table(spark, sf_dir, "embeddings"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's main text."""
    return main_text.extract_main_text(table(spark, sf_dir, "pages"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records, look each one up in the index and read it back."""
    pages, folder = table(spark, sf_dir, "pages"), new_output_dir(spark, "warc")
    warc.write_archive(pages, folder)
    return warc.read_captures(spark, folder, pages)


def training_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents to a token file and digest each one as read back from it."""
    path = new_output_dir(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer())
    return token_files.read_digests(spark, path)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's lines before and after those that other documents repeat are dropped, with a digest."""
    kept = line_dedup.drop_repeated_lines(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
