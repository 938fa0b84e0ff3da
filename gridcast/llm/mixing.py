"""Mix sources to target weights by Sainte-Laguë apportionment.

The words of each source form a stream of documents in seeded order, divided
into shards and cut into equal blocks.  Highest quotients decide how many
blocks each source and then each shard gives, as whole numbers that add up
exactly.  A shard gives the first blocks of its seeded stream, passing over it
again when its quota is above its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_PASSES = 2.0
BLOCK_WORDS = 64
SHARD_WORDS = 500_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = MIX_SHARE, passes: float = MAX_PASSES) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight).

    The sources share ``share`` times the total size by weight.  A target stops
    at ``passes`` times its source's size, and the excess is shared among the
    others by weight until none is above.  With sources in ascending order of
    size per weight, those that stop are a prefix of that order.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.col("total") * share - passes * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weights = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = rest / weights
    return (
        sources.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("level", level)
        .withColumn("stops", F.col("level") * F.col("weight") >= F.col("source_size") * passes)
        .withColumn("level", F.max(F.when(~F.col("stops"), F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("stops"), F.col("source_size") * passes).otherwise(F.col("level") * F.col("weight")),
        )
        .drop("total", "weights", "level", "stops")
    )


def apportion(claims: DataFrame, group: list[str], share: Column, seats: Column, key: Column) -> DataFrame:
    """Add ``quota``: ``seats`` of each group divided by highest quotients.

    The quotients of a claim are share / (2 k - 1) for its k-th seat.  Only
    seats near the proportional share can be contested, so only those are
    ranked: about three for each claim.
    """
    whole = Window.partitionBy(*group)
    fair = F.coalesce(seats * share / F.sum(share).over(whole), F.lit(0.0))
    margin = F.ceil(fair * F.count("*").over(whole) / F.greatest(seats, F.lit(1))) + 1
    rows = (
        claims.withColumn("_seats", seats)
        .withColumn("_share", share)
        .withColumn("_key", key)
        .withColumn("_sure", F.greatest(F.floor(fair) - margin, F.lit(0)))
        .withColumn("_last", F.when(F.col("_share") > 0, F.floor(fair) + margin + 1).otherwise(F.lit(0)))
        .withColumn("_left", F.col("_seats") - F.sum("_sure").over(whole))
    )
    contested = F.when(F.col("_last") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_last")))
    ranked = rows.withColumn("_seat", F.explode_outer(contested)).withColumn(
        "_rank",
        F.row_number().over(
            whole.orderBy((F.col("_share") / (2 * F.col("_seat") - 1)).desc_nulls_last(), F.col("_key").asc_nulls_last())
        ),
    )
    won = (F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_left"))).cast("long")
    return (
        ranked.groupBy(*claims.columns, "_sure")
        .agg(F.sum(won).alias("_won"))
        .withColumn("quota", F.col("_sure") + F.col("_won"))
        .drop("_sure", "_won")
    )


def mix_sources(docs: DataFrame, seed: int = 0, block: int = BLOCK_WORDS) -> DataFrame:
    """Return for each document (doc_id, source): size, source_size, target of
    its source, and ``taken``, the words that the mix takes with repeats.

    Sources by code point, null last, weigh 3, 1, 2 and so on.  A document
    whose words end before its shard's cut is taken whole; one on the cut is
    taken up to there, so a source misses its target by half a block and the
    rounding of its shards' ends.  Null and empty texts have size and ``taken`` 0.
    Rows that repeat a doc_id and size are taken one after the other, and an
    empty table gives no rows.  Equal input and seed give an equal mix.
    """
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    sized = sized.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    targets = source_targets(sources).withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS))
    quotas = apportion(targets, [], F.col("target"), F.round(F.sum("target").over(Window.partitionBy()) / block), F.col("source"))
    quotas = quotas.withColumnRenamed("quota", "source_blocks").withColumnRenamed("source", "_source")

    same = sized["source"].eqNullSafe(quotas["_source"])
    placed = sized.join(quotas, same).withColumn("shard", F.pmod("_order", F.greatest("shards", F.lit(1))))
    shards = placed.groupBy("_source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["_source", "source_blocks"], F.col("shard_size"), F.col("source_blocks"), F.col("shard"))
    shards = shards.select(F.col("_source").alias("_s"), F.col("shard").alias("_h"), "shard_size", "quota")

    rows = placed.join(shards, placed["_source"].eqNullSafe(shards["_s"]) & (placed["shard"] == shards["_h"]))
    stream = Window.partitionBy("source", "shard").orderBy("_order", "doc_id")
    words = F.least(F.col("quota") * block, (F.col("shard_size") * MAX_PASSES).cast("long"))
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(F.lit(0))
    start = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cut = F.greatest(F.least(F.col("_words") - F.col("_passes") * F.col("shard_size") - start, F.col("size")), F.lit(0))
    return (
        rows.withColumn("_words", words)
        .withColumn("_passes", passes)
        .withColumn("taken", (F.col("_passes") * F.col("size") + cut).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix with the columns of ``docs``.

    A document taken twice is in it twice.  One that lies on a shard's cut ends
    after its last taken word, and its ``n_chars``, if it has that column,
    follows.  Documents of which nothing is taken are left out.  Repeated rows
    share what the mix takes of them evenly.
    """
    taken = (
        mix_sources(docs, seed)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"))
        .agg(F.floor(F.avg("taken")).alias("_taken"))
        .where("_taken > 0")
    )
    # As one column, the documents' own names can't clash with the names here.
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & F.col("_row.source").eqNullSafe(F.col("_source"))
    rows = rows.join(taken, same & (word_count(F.col("_row.text")) == F.col("_size")))
    copies = F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1),
        lambda i: F.least(F.col("_taken") - i * F.col("_size"), F.col("_size")),
    )
    rows = rows.withColumn("_words", F.explode(copies))
    # Each piece is a word with the white space before it.
    pieces = F.split("_row.text", rf"(?<!{SPACE})(?={SPACE})")
    text = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    cut = F.col("_row").withField("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("_words") == F.col("_size"), F.col("_row")).otherwise(cut).alias("_row")).select("_row.*")
