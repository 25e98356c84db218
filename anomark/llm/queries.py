"""Each corpus operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.llm import byte_bpe, exact_dedup, infill, language, licenses, masked_lm, mixing, personal_data, piece_bpe, quality, ranked_search, simhash, toxicity

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def key_remainder(n: int) -> Column:
    """CRC-32 of the id written as text, modulo ``n``: it marks held-out documents."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    return (mixing.repetitions(documents(spark, folder))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document fit their neighbours."""
    docs = documents(spark, folder)
    return (docs.select("doc_id", masked_lm.score("text", masked_lm.fit(docs)).alias("s"))
            .select("doc_id", "s.n_words", "s.log_probability",
                    (F.col("s.log_probability") / F.greatest("s.n_words", F.lit(1))).alias("per_word")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document, with coverage and span."""
    return licenses.scan(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document: those of the strict patterns, and all."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = personal_data.find(docs, personal_data.fit(docs))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {n})) AS LONG)").alias(f"n_{kind}")
              for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written("base"), 256).alias("base_sha256"),
                        personal_data.written("spans").alias("spans"))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded bytes of every document."""
    vocabulary = byte_bpe.Vocabulary.load(rank_file).on_executors(docs.sparkSession)
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", vocabulary, docs.sparkSession), 256).alias("decoded_sha256"))


def tokenised_documents(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Round trip of every document through the tokenizer in TOKENIZER_DIR."""
    return token_digests(documents(spark, folder), rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of a fifth of them."""
    docs, held_out = documents(spark, folder), key_remainder(5) == 0
    model = toxicity.fit(docs.where(~held_out), labels(spark, folder).where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document's text."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    docs = documents(spark, folder)
    return quality.judge(docs, quality.fit(docs, labels(spark, folder))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw a quarter of them."""
    docs = documents(spark, folder)
    held_out = key_remainder(4) == 2
    model = language.fit(docs.where(~held_out))
    return (docs.withColumn("found", language.identify("text", model))
            .select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"),
                    "found.score", "found.accepted"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    made = documents(spark, folder).select("doc_id", infill.rearranged("text", "doc_id").alias("e"))
    return made.select("doc_id", "e.n", "e.form", "e.prefix_chars", "e.middle_chars", F.sha2("e.output", 256).alias("output_sha256"),
                       F.sha2(infill.restored("e.output", "e.form"), 256).alias("restored_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of every document's piece ids, and of the text decoded from them."""
    model = piece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    made = documents(spark, folder).select("doc_id", piece_bpe.round_trip("text", model, spark).alias("p"))
    return made.select("doc_id", (F.octet_length("p.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("p.ids", 256).alias("ids_sha256"), F.sha2("p.text", 256).alias("decoded_sha256"))
