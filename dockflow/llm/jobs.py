"""The corpus operators applied to the landed tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import ranked
from ..sources.tables import read_table
from . import decontamination, infilling, language, lines, mixing, pieces, quality, repeats, resampling, simhash, topk, urls

# A fifth of the documents, chosen by id, is kept from every model to measure it.
FOLDS = 5
GOOD = 0.3
# Vectors searched for: one of every so many ids.
QUERY_EVERY = 50
# Host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats evaluation texts, and a digest of the items it holds."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (covered > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality.quality_scores(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language(docs.where(~held_out()))
    return language.languages(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once byte strings that repeat anywhere are removed, as sizes and a digest."""
    return repeats.without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources by code point, null last."""
    sources = docs.select("source").distinct()
    return ranked(sources, [F.col("source").isNull(), F.col("source")], "place", start=0).select("source", (F.col("place") % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    docs = read_table(spark, folder, "documents")
    return mixing.mixture(docs.select("doc_id", "text", "source"), source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of line runs that repeat across the corpus, and the passages these copies form."""
    return lines.without_repeated_lines(read_table(spark, folder, "documents"), passages=True)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.verdicts(read_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, as digests of the new text and of the one read back from it."""
    made = infilling.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", _digest(F.col("output")).alias("output_sha256"),
                       _digest(infilling.original_text()).alias("restored_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of each document, and a digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = pieces.encoded(read_table(spark, folder, "documents").select("doc_id", "text"), model, decode=True)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                      _digest(F.col("decoded")).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the evaluation texts."""
    return resampling.resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")) \
        .select("doc_id", "n_features", "weight", "score", "rank", "n_words")
