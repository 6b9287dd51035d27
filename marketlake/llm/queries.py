"""Named reports of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import infill, language_model, leaks, nearest, packing, personal, quality, repeats, resampling, similar, subwords, toxicity
from marketlake.llm.common import held_out
from marketlake.session import prepare
from marketlake.sources.tables import load


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product of components in 1/64 steps."""
    prepare(spark)
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = load(spark, data_dir, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    top = nearest.top_matches(vectors, F.col("vec_id") % 20 == 0, 20)
    return top.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    prepare(spark)
    pieces = packing.token_pieces(load(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats."""
    prepare(spark)
    return leaks.benchmark_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out."""
    prepare(spark)
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = quality.fit_quality(documents, labels, ~held_out(0, 5))
    scores = quality.quality_scores(documents, model)
    return scores.select("doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document with its labelled neighbours; a third of the labels is held out."""
    prepare(spark)
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    examples = toxicity.labelled_examples(documents, labels, ~held_out(1, 3))
    scores = toxicity.toxicity_scores(documents, examples)
    return scores.select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    prepare(spark)
    found = personal.personal_spans(load(spark, data_dir, "documents"))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(personal.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(personal.written(F.col("base")), 256).alias("base_sha256"),
        personal.written(F.array_sort(F.concat("base", "learnt"))).alias("spans"), F.size("learnt").cast("long").alias("n_learnt"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from four fifths of them."""
    prepare(spark)
    scores = language_model.text_scores(load(spark, data_dir, "documents"), ~held_out(1, 5))
    return scores.select("doc_id", held_out(1, 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    prepare(spark)
    return similar.similar_documents(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what is left."""
    prepare(spark)
    return repeats.repeated_bytes(load(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's words, and its rank if it is among the drawn tenth."""
    prepare(spark)
    return resampling.resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def subword_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from them."""
    prepare(spark)
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = subwords.decode_ids(subwords.encode_texts(load(spark, data_dir, "documents"), model), model)
    n_tokens = F.octet_length("ids").cast("long") / 4
    return decoded.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    prepare(spark)
    examples = infill.restored(infill.fill_in_middle(load(spark, data_dir, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
