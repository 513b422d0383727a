"""A training corpus from raw documents, in five stages.

Each stage reads what the one before kept and returns documents in the same
columns; the last returns token counts and digests.  ``run`` writes every
stage as Parquet below ``spark.checkpoint.dir``, so a lost executor never sends
a run back further than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listory.llm.exact_dedup import exact_duplicates
from listory.llm.language_id import UNKNOWN, predict_languages, train_on_sample
from listory.llm.mixing import mix_sources
from listory.llm.near_dedup import near_duplicate_classes
from listory.llm.queries import quality_weights, token_digests
from listory.session import remove_scratch, scratch_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row``, which tells rows apart by id and text and sorts by id; null ids come last."""
    return docs.withColumn("row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                           F.xxhash64("doc_id", "text").alias("text_key")))


def _keep(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Rows of ``docs`` decided to stay, once each; ``decided`` has ``row`` and ``stays`` for every row."""
    decided = decided.groupBy("row").agg(F.max("stays").alias("stays"), F.count("*").alias("copies"))
    keyed = _keyed(docs)
    single = keyed.join(decided.filter("copies > 1 or not stays"), "row", "left_anti")
    repeated = keyed.join(decided.filter("copies > 1 and stays"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    Where no document names its language there is nothing to learn from, and
    the letters alone decide.
    """
    network = train_on_sample(docs.filter(F.col("lang") != UNKNOWN))
    if not network.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(_keyed(docs), network, id_col="row")
    rejected = found.filter(F.col("lang_pred") == UNKNOWN).select("row").distinct()
    return _keyed(docs).join(rejected, "row", "left_anti").select(docs.columns)


def no_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return _keep(docs, exact_duplicates(_keyed(docs), id_col="row").select("row", F.col("kept").alias("stays")))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    classes = near_duplicate_classes(_keyed(docs), id_col="row")
    return _keep(docs, classes.select("row", (F.col("row") == F.col("class_id")).alias("stays")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop whole documents so that each source comes near its target size."""
    keyed = _keyed(docs)
    quality = (keyed.select("row", F.col("doc_id").alias("id")).join(quality_weights(spark, sf_dir), "id")
               .select(F.col("row").alias("id"), "weight"))
    mixed = mix_sources(keyed, quality, id_col="row").groupBy("row").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times"))
    return (keyed.join(mixed.filter("times > 0"), "row")
            .withColumn("turn", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix, decode it again, and give counts and digests of both."""
    return token_digests(docs)


STAGES = [("language", known_language), ("exact copies", no_exact_copies), ("near copies", no_near_copies),
          ("source mix", source_mix), ("tokens", tokenised)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_scratch(spark, before)
        before = path
    return STAGES[-1][1](spark, docs, sf_dir)
