"""Corpus preprocessing pipeline: language filtering, near-deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result is
written to the shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
Empty input produces empty output, and extra columns pass through all stages except the last.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import jobs, language, simhash
from skyledger.sources.dataset import read_table
from skyledger.sources.scratch import IterationStager


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on labelled documents; drop texts that match no language, are null or have no letters."""
    return language.drop_rejected(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mixture. Each appears once or twice, or is dropped if it has no words."""
    return jobs.build_standard_mixture(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids per row, with digests of the ids and the decoded text. Null text yields no ids."""
    return jobs.compute_encoding_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    stager = IterationStager(spark)
    for _, stage_fn in STAGES:
        docs = stager.stage(stage_fn, spark, docs, sf_dir)
    return docs
