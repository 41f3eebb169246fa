"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairbook.llm import (
    bpe,
    exact_dedup,
    html_text,
    language,
    lexical,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    vectors,
)
from pairbook.sources.tables import table


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return line_dedup.remove_boilerplate_lines(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and the document that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sixteen shards."""
    return sharding.shard_documents(table(spark, folder, "documents"), 16)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the learned quality verdict of every document."""
    return quality.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), with_ids=False)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_documents(table(spark, folder, "documents"), digests=True)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on the labelled ones."""
    docs = table(spark, folder, "documents")
    return language.identify_languages(docs, language.learn(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model trained on the labelled ones."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn(docs, table(spark, folder, "labels")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    rows = table(spark, folder, "embeddings")
    return vectors.nearest(rows.where("vec_id % 20 = 0"), rows, 20)
