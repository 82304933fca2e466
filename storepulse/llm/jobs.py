"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import language_model, line_quality, mixing, ngram_join, packing, personal_data, repeated_passages, retrieval_packing, toxicity, url_reputation, vector_join
from storepulse.llm.work_tables import few

LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int) -> Column:
    """A fixed split of documents into ``parts`` folds by their id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def mixed_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the languages reach their target shares of tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    mixed = mixing.mix_documents(docs, docs.withColumnRenamed("lang", "domain"), LANGUAGE_TARGETS)
    return mixed.select("doc_id", "tokens", "member", "rate", "copies")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind_no"] < len(personal_data.BASE_KINDS))
    found = found.select("doc_id", spans, base.alias("base"))
    numbers = [_number_of(kind) for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *numbers, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"), personal_data.span_text(spans).alias("spans"))


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their 5-word shingles."""
    return ngram_join.ngram_components(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS, keep_ids=False)


def related_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences that hold related documents."""
    return retrieval_packing.pack_related(table(spark, tables_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS, keep_ids=False)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rules and host reputation.

    The last number in the path of a url is that of the page's document.  A page is bad when its document is
    labelled as toxic or of low quality.
    """
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.bool_or(bad).alias("bad"))
    number = F.regexp_extract(url_reputation.url_parts(F.col("url"))[1], r"(\d+)\D*$", 1).try_cast("long")
    pages = table(spark, tables_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    return url_reputation.judge_urls(pages.join(few(labels), "doc_id", "left"), URL_RULES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out fold."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(4) == 2
    model = toxicity.fit_toxicity_model(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by count rules and the share of content lines."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_quality.fit_line_model(docs, table(spark, tables_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
    return line_quality.judge_quality(docs, model).select(*columns)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vector_join.near_vectors(table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under models that never saw the held-out fold."""
    held_out = fold(5) == 1
    scores = language_model.score_texts(table(spark, tables_dir, "documents"), ~held_out, tokenizer_file())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    kept = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
