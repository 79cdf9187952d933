"""Mix sources to target weights by pivotal rounding of copy numbers.

A source that should contribute 2.3 times its words would take every document
2.3 times. Documents are whole, so the fractions are rounded against each other:
two documents pass words from one to the other, in a random direction, until one
of them has a whole number of copies; the other goes on to the next. The words
taken from a source stay the same in every step, so only the last document of a
source moves its total.

The steps run as a reduction tree: blocks of documents are reduced to one open
document each, and the open documents form the blocks of the next level.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.session import ensure_checkpoint_dir

#: Times a source may be repeated, documents in one block, and where the draws start.
MOST_COPIES = 3
BLOCK_DOCS = 64
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source from rows ``(source, source_size)``, one a source.

    Sources in order of their names, null last, take the weights in turn and
    share the words of all. No target exceeds ``most`` times its source; what
    is above goes to the others by weight. The windows run over sources.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    # Words for each unit of weight at which a source is full.
    full = weighted.withColumn("limit", F.col("source_size") * most / F.col("weight"))
    fills = Window.orderBy("limit", F.col("source").isNull(), "source")
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(Window.partitionBy())
            - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    share = full.withColumn("share", left / F.sum("weight").over(onward))
    # The share of the others rises with every source that is full before them, and falls from then on.
    level = F.max("share").over(Window.partitionBy())
    target = F.least(F.col("weight") * level, (F.col("source_size") * most).cast("double"))
    return share.select("source", "source_size", target.alias("target"))


def _draw(document: Column, other: Column) -> Column:
    """A number from 0 to 1 that depends on two documents only."""
    bits = F.xxhash64(F.lit(SEED), document["key"], document["doc_id"], other["key"], other["doc_id"])
    return F.pmod(bits, F.lit(1 << 40)) / float(1 << 40)


def _closed(document: Column, extra: Column) -> Column:
    return F.struct(document["size"].alias("size"), document["key"].alias("key"),
                    document["doc_id"].alias("doc_id"), document["whole"].alias("whole"), extra.cast("double").alias("part"))


def _step(state: Column, document: Column) -> Column:
    """Pass words between the open document and the next one until one of them is whole."""
    a, b = state["open"], document
    # Words that a can gain and b can give, and the other way round.
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    gain = F.when(_draw(a, b) * (up + down) < down, up).otherwise(-down)
    parts = F.struct(F.greatest(F.lit(0.0), F.least(F.lit(1.0), a["part"] + gain / a["size"])).alias("a"),
                     F.greatest(F.lit(0.0), F.least(F.lit(1.0), b["part"] - gain / b["size"])).alias("b"))

    def settle(p: Column) -> Column:
        # Of two documents, the one nearer to a whole number closes.
        first = F.least(p["a"], 1 - p["a"]) * a["size"] <= F.least(p["b"], 1 - p["b"]) * b["size"]
        return F.when(first, F.struct(_closed(b, p["b"]).alias("open"), F.array_append(
            state["done"], _closed(a, F.round(p["a"]))).alias("done"))).otherwise(
            F.struct(_closed(a, p["a"]).alias("open"), F.array_append(
                state["done"], _closed(b, F.round(p["b"]))).alias("done")))

    return F.get(F.transform(F.array(parts), settle), F.lit(0))


def mix(docs: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: one row for every row of ``docs``.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, where
    ``size`` is the given column, ``target`` belongs to the source and ``taken``
    counts words with repeats. Documents without words get as many copies as
    their source's share rounds to. Draws depend on document ids and texts, so
    reruns agree. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.xxhash64("text", "doc_id").alias("key"),
                        size.cast("long").alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "_source")
    planned = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    share = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    planned = planned.withColumn("_share", share).withColumn("whole", F.floor("_share"))
    planned = planned.withColumn("part", F.col("_share") - F.col("whole")).drop("_share").checkpoint()

    kept = ["source", "source_size", "target"]
    settled = (F.col("part") == 0) | (F.col("size") == 0)
    results = [planned.where(settled).select(*kept, F.struct(
        "size", "key", "doc_id", "whole", F.round("part").alias("part")).alias("d"))]
    # Long documents go first, so that many short ones can still take up what they leave open.
    pending = planned.where(~settled).select(*kept, F.struct("size", "key", "doc_id", "whole", "part").alias("d"))
    blocks = planned.count()
    while True:
        blocks = -(-blocks // BLOCK_DOCS)
        block = F.pmod(F.xxhash64(F.lit(SEED), "d.key", "d.doc_id"), F.lit(max(1, blocks)))
        grouped = pending.groupBy(*kept, block.alias("block")).agg(F.sort_array(F.collect_list("d"), asc=False).alias("all"))
        start = F.struct(F.get("all", F.lit(0)).alias("open"), F.slice("all", 1, 0).alias("done"))
        reduced = grouped.select(*kept, F.aggregate(F.slice("all", 2, F.size("all")), start, _step).alias("r")).checkpoint()
        results.append(reduced.select(*kept, F.explode("r.done").alias("d")))
        pending = reduced.select(*kept, F.col("r.open").alias("d"))
        if blocks <= 1:
            break
    results.append(pending.select(*kept, F.col("d").withField("part", F.round("d.part")).alias("d")))
    rows = results[0]
    for more in results[1:]:
        rows = rows.union(more)
    copies = (F.col("d.whole") + F.col("d.part")).cast("long")
    return rows.select("d.doc_id", "source", "d.size", "source_size", "target", copies.alias("copies"),
                       (F.col("d.size") * copies).alias("taken"))
