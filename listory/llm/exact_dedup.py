"""Exact duplicates: texts that are equal once white space is removed.

Every text is hashed once, and only the small rows of digests are grouped.
Texts whose 128-bit digest occurs more than once are then compared byte by
byte, so a digest collision can never merge two texts.  Copies are combined
before each shuffle: a text held by a third of all rows crosses it once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listory.llm.skew import broadcast_if_small, join_spread
from listory.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _digest(sha: Column) -> Column:
    """128 bits of a longer hash."""
    return F.substring(sha, 1, 16)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and decide which row of each group stays.

    The row with the most code points in its original text stays, then the one
    with the smallest id; null ids come last.  Returns one row per row of
    ``docs``: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept``, ``copies`` (rows equal in id and text) and ``text_sha256`` of the
    text without white space.  Null counts as an empty text.  Of rows that
    repeat both id and text exactly one is kept.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("points"), F.unhex(F.sha2(bare, 256)).alias("sha")).checkpoint()
    often = rows.groupBy(_digest(F.col("sha")).alias("digest")).agg(F.count("*").alias("n")).filter("n > 1")
    again = join_spread(rows.select("id", "points", _digest(F.col("sha")).alias("digest")), often, "digest", rows="n")

    # only texts that may have a copy are read again, and compared
    wanted = again.select(F.struct("id", "points").alias("row")).distinct().checkpoint()
    repeated = (docs.select(F.struct(F.col(id_col).alias("id"), F.length(text).alias("points")).alias("row"), text.alias("text"))
                .join(broadcast_if_small(wanted), "row", "left_semi").select("row", F.translate("text", WHITE_SPACE, "").alias("bare"))
                .withColumn("sha", F.unhex(F.sha2("bare", 256))))
    first = F.min(F.struct((-F.col("row.points")).alias("points"), F.col("row.id").isNull().alias("unnamed"), "row.id"))
    groups = (repeated.groupBy(_digest(F.col("sha")).alias("digest"), "bare")
              .agg(F.first("sha").alias("sha"), F.count("*").alias("group_size"), first.alias("first")).filter("group_size > 1")
              .select("sha", "group_size", F.col("group_size").alias("n"), "first"))
    marked = rows.groupBy("id", "points", "sha").agg(F.count("*").alias("copies"))
    stays = F.col("first").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("points") == -F.col("first.points")))
    return (join_spread(marked, groups, "sha", "left", rows="n")
            .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select(F.col("id").alias(id_col), F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (stays & (F.col("copy") == 1)).alias("kept"),
                    "copies", F.lower(F.hex("sha")).alias("text_sha256")))
