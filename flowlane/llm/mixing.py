"""Mix sources to target weights.

Every source has a weight and gets its share of a total budget of words. Its documents
stand in a random but repeatable order, and the mix takes them from the start until the
budget is used up to the word; a budget above the source's size starts over with a
second copy. The order is a hash of the document's id and text.

The prefix sums of a source's sizes are computed in blocks of the random keys, so the
largest source spreads over as many tasks as it needs. Documents without a source form
a source of their own. Null and empty texts have size 0 and are never taken; repeated
rows count each. Without any words, nothing is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.llm.storage import small_enough, stored

# White space: tab to carriage return, and space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 5_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``number`` and ``target`` to a table of one row per source.

    ``sources`` has ``source`` and ``source_size``. Sources take the weights in turn,
    ordered by code point with null last. A target is ``level * weight``, but at most
    ``most_copies`` times the source's size, with the one level at which the targets add
    up to the budget. Sources reach their limit in the order of limit over weight, so
    running sums in that order give the level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier),
                                                                F.lit(0))
    return (sources
            .withColumn("number", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("number") - 1) % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * most_copies)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * budget_share - used)
                        / open_weight)
            # Levels only fall from the first source on that its level does not fill.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("level") * F.col("weight")))
            .drop("weight", "limit", "full_at", "level"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text",
                source: str = "source", weights: tuple[int, ...] = WEIGHTS,
                budget_share: float = BUDGET_SHARE,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words
    taken, counting copies), and ``draw``, the document's random key.
    """
    sized = stored(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.col(key), F.col(text)).alias("draw")), "mixing-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    # One row per source: stored, so that Spark knows whether it is small enough to send.
    plan = stored(source_targets(sources, weights, budget_share, most_copies)
                  .withColumnRenamed("source", "name"), "mixing-targets")
    drawn = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "block", F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * F.col("blocks")))
    before = Window.partitionBy("number").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = drawn.groupBy("number", "block").agg(F.sum("size").alias("block_size")).select(
        "number", "block", F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "block").orderBy("draw", "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = drawn.withColumn("place", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        bases, ["number", "block"])
    budget = F.floor("target")
    copies = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - copies * F.col("source_size") - F.col("base") - F.col("place")
    return placed.select(
        F.col("id").alias(key), "size", "source_size", "target",
        (copies * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
        .cast("long").alias("taken"), "draw")


def take_words(text: str, n: Column) -> Column:
    """The start of a text that holds its first ``n`` words."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"),
                                F.lit(1), n), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' rows, as many copies as the mix takes of each.

    Where a source's budget ends inside a document, its last copy ends at that word.
    Columns stay as they are, but for the text of such a copy. Of rows with equal id and text,
    one is returned for all, as often as the mix takes them together.
    """
    # Columns are numbered meanwhile, so none of theirs can clash with those added here.
    names = [f"column_{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(options.get("text", "text"))]
    key = names[docs.columns.index(options.get("key", "doc_id"))]
    taken = stored(mix_sources(docs, **options).groupBy(
        F.col(options.get("key", "doc_id")).alias("mix_id"), F.col("draw").alias("mix_draw")).agg(
        F.first("size").alias("mix_size"), F.sum("taken").alias("mix_taken"),
        F.count(F.lit(1)).alias("mix_rows")).where("mix_taken > 0"), "mixing-taken")
    marked = docs.toDF(*names).join(small_enough(taken), F.col(key).eqNullSafe(F.col("mix_id")) & (
        F.xxhash64(F.col(key), F.col(text)) == F.col("mix_draw")))
    if not taken.where("mix_rows > 1").isEmpty():
        marked = marked.where("mix_rows = 1").unionByName(
            marked.where("mix_rows > 1").dropDuplicates(["mix_id", "mix_draw"]))
    left = F.col("mix_taken") - F.col("mix_copy") * F.col("mix_size")
    return (marked.withColumn("mix_copy", F.explode(F.sequence(
                F.lit(0), F.ceil(F.col("mix_taken") / F.col("mix_size")) - 1)))
            .withColumn(text, F.when(left >= F.col("mix_size"), F.col(text))
                        .otherwise(take_words(text, left.cast("int"))))
            .select(names).toDF(*docs.columns))
