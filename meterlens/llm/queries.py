"""Jobs over the corpus tables, each from a table folder to one result."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import bpe, contamination, language, markov, minhash, privacy, repeats, tokenfiles, toxicity, warc
from meterlens.llm.files import run_folder
from meterlens.llm.text import fold
from meterlens.sources.tables import table_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    folder = run_folder(spark, "page_archives")
    warc.write_archives(table(spark, sf_dir, "pages"), folder, "page_id", "url", "html")
    return warc.read_archives(spark, folder).select(
        F.col("record_key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it comes from."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return contamination.mark_contaminated(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, decode it again, and give digests of both."""
    path = tokenizer_file("byte_bpe_50k.json")
    also = {"ids_sha256": bpe.digests, "decoded": partial(bpe.join_pieces, tokenizer=path)}
    encoded = bpe.encode(table(spark, sf_dir, "documents").select("doc_id", "text"), path, also=also)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the smallest id among its exact and near copies."""
    return minhash.classes(table(spark, sf_dir, "documents"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that saw three quarters of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.train(docs.where(~held_out), table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name every document's language with a network that saw three quarters of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    network = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and place the personal data in every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = privacy.find_personal_data(docs, privacy.train(docs))
    by_pattern = F.filter("spans", lambda s: s.by_pattern)

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *(count(kind) for kind in privacy.KINDS),
        F.sha2(written(by_pattern), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model that saw four fifths of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    return markov.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    folder = run_folder(spark, "token_files")
    docs = table(spark, sf_dir, "documents")
    tokenfiles.write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return tokenfiles.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that also stand elsewhere in the corpus."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
