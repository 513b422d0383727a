"""Jobs over a folder of corpus tables: one function of (spark, folder) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listory.llm import bpe
from listory.llm.exact_dedup import exact_duplicates
from listory.llm.language_id import predict_languages, train_on_sample
from listory.llm.lexical_search import rank_documents
from listory.llm.mixing import mix_sources
from listory.llm.near_dedup import near_duplicate_classes
from listory.llm.ngram_join import linked_classes
from listory.llm.substring_dedup import remove_repeated_passages
from listory.llm.token_alignment import align_tokenizers, share_tokenizers
from listory.llm.vector_search import nearest_neighbours


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_classes(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document after removal of passages of 35 words that also stand elsewhere."""
    return (remove_repeated_passages(_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def vocabulary_path(folder: str | None = None) -> str:
    """The 50,256-token rank file in a tokenizer folder, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode and decode whole texts; digests of the ids and of the decoded bytes."""
    vocabulary = bpe.share_vocabulary(docs.sparkSession, vocabulary_path(folder))
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE round trip of every document."""
    return token_digests(_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return exact_duplicates(_table(spark, root, "documents")).drop("copies")


def quality_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sampling weights from quality labels: good documents 2, poor ones 0.5."""
    return _table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.pow(F.lit(2.0), 2 * F.col("quality") - 1).alias("weight"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mix_sources(_table(spark, root, "documents"), quality_weights(spark, root))


def neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    found = nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learnt from."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = train_on_sample(docs.filter(~held_out))
    return predict_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links between texts that share 80% of their five-word shingles."""
    return linked_classes(_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best documents for each benchmark item."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut each document, and how their tokens correspond."""
    return align_tokenizers(_table(spark, root, "documents"), share_tokenizers(spark))
