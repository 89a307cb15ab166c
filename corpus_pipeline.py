"""From raw documents to training tokens: each stage filters or changes what the one before kept.

A stage takes the session, the documents and the folder of the other tables. ``run`` writes every
stage's result to the shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import bpe, contamination, language, minhash, privacy
from meterlens.llm.files import saved
from meterlens.llm.queries import table, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter; a missing ``lang`` is filled in if there are labelled texts to learn from."""
    found = language.identify(docs, language.train(docs)).where(language.has_letter("text"))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit("und")))).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return minhash.keep_first(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return contamination.mark_contaminated(found).where(~F.col("contaminated")).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = privacy.mask(docs, privacy.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and the text that these ids decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), path, also={"decoded": partial(bpe.join_pieces, tokenizer=path)})
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
