"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed size.  The distinct blocks are sorted
and numbered, so equal blocks, and no others, share a name.  Then names of
adjacent blocks are paired, the distinct pairs are sorted and numbered in turn,
and so on until one name is left for each document.  Names stand for contents,
never for hashes of them, so two texts share one exactly when they are equal.

Spark combines equal blocks before each shuffle and splits large partitions of
a join, so a text that a third of all rows hold is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.store import materialize, row_places, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
PLACE = "place of the row"


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line ends; null counts as empty."""
    return F.coalesce(F.translate(text, WHITE_SPACE, ""), F.lit(""))


def number_distinct(df: DataFrame, by: list[str], name: str = "name") -> DataFrame:
    """The distinct values of ``by`` in sorted order within each partition, each with an integer of its own."""
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias("seen")).drop("seen")
            .sortWithinPartitions(*by).withColumn(name, F.monotonically_increasing_id()))


def identities(texts: DataFrame, block_chars: int = 8192) -> DataFrame:
    """``row`` and ``identity`` for a table of ``row`` and ``text``: equal texts share an identity.

    ``row`` must be unique and not null.  The empty text is one (empty) block.
    """
    count = F.greatest(F.lit(1), F.ceil(F.length("text") / block_chars)).cast("int")
    blocks = texts.select(
        "row", count.alias("blocks"),
        F.posexplode(F.transform(F.sequence(F.lit(0), count - 1),
                                 lambda i: F.substring(F.col("text"), i * block_chars + 1, F.lit(block_chars))))
        .alias("at", "block"))
    level = materialize(blocks.join(number_distinct(blocks, ["block"]), "block")
                        .select("row", "blocks", "at", "name"), "block-names")
    done = [level.where("blocks = 1").select("row", F.struct(F.lit(0).alias("level"), "name").alias("identity"))]
    longest = level.agg(F.max("blocks")).first()[0] or 0
    depth = 0
    while longest > 1:
        depth += 1
        # An odd last block is paired with nothing, which no name equals.
        pairs = (level.where("blocks > 1").groupBy("row", "blocks", F.expr("at div 2").alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")))
        level = materialize(
            pairs.join(number_distinct(pairs, ["a", "b"]), ["a", "b"])
            .select("row", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), "at", "name"), "pair-names")
        done.append(level.where("blocks = 1")
                    .select("row", F.struct(F.lit(depth).alias("level"), "name").alias("identity")))
        longest = (longest + 1) // 2
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _decide(rows: DataFrame, block_chars: int) -> DataFrame:
    """Decisions for a table of ``row`` (unique, not null), ``id`` and ``text``."""
    bare = without_white_space(F.col("text"))
    rows = rows.select("row", "id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), bare.alias("text"),
                       F.sha2(bare, 256).alias("text_sha256"))
    with written(rows, "bare-texts") as rows:
        named = materialize(rows.drop("text").join(identities(rows.select("row", "text"), block_chars), "row"), "identities")
    order = F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"), F.col("row"))
    groups = named.groupBy("identity").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("identity", "group_size", F.col("best")["id"].alias("keep_id"),
                           F.col("best")["row"].alias("keep_row"))
    return named.join(groups, "identity").select(
        "row", "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_chars: int = 8192) -> DataFrame:
    """Which rows repeat a text, white space aside, and which of them stays.

    One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the text without white space).  Of equal texts the
    one with the most characters stays, then the smallest id; a null id comes
    after all others.  If rows repeat an id as well, one of them is kept.  Null
    texts count as empty, other columns are ignored, and an empty table gives
    no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                       F.col(f"`{text_col}`").alias("text"))
    return _decide(rows, block_chars).drop("row").withColumnRenamed("id", id_col)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_chars: int = 8192) -> DataFrame:
    """The rows of ``docs`` that ``duplicates`` keeps, with all their columns."""
    docs, place = row_places(docs)
    rows = docs.select(place.alias("row"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    gone = _decide(rows, block_chars).where("not kept").select(F.col("row").alias(PLACE))
    return docs.withColumn(PLACE, place).join(gone, PLACE, "left_anti").drop(PLACE)
