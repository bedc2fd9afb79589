"""Mix sources to target weights: temperature mixing with a limit on repetition.

A source's weight is its share of all tokens to the power of an exponent between 0 (all sources alike) and 1
(as they are), normalised. The exponent is found by bisection: the most even mixture in which no source is
repeated more often than ``most_repeats``, or the one whose weights have a given entropy. The budget is the
smallest that leaves no document out.

Each source is then taken in epochs. A whole epoch holds every document once. For the rest of the budget the
source's documents are dealt to blocks by hash and blocks are taken in an order drawn for the epoch; only the
block in which the budget ends is cut, between documents. So budgets are met to one document, and no source is
ever sorted as a whole.

A null source is a source of its own. Texts that are null or without words count as one token. Repeated rows
are documents of their own. Other columns are kept; the result adds ``n_tokens``, ``epoch`` and ``place``, a
random order within the epoch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from skyops.llm.blocks import computed, small_side

MOST_SOURCES = 100_000
BLOCK_ROWS = 1000


def mixture(tokens: dict, most_repeats: float = 1.5, entropy: float | None = None) -> dict:
    """How often each source is to be seen, at least once, given its number of tokens."""
    if not tokens:
        return {}
    total = sum(tokens.values())

    def repeats(power: float) -> dict:
        largest = max(tokens.values())
        return {s: (largest / n) ** (1 - power) for s, n in tokens.items()}

    def spread(power: float) -> float:
        weights = [(n / total) ** power for n in tokens.values()]
        return -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)

    even_enough = (lambda p: spread(p) <= entropy) if entropy is not None else (
        lambda p: max(repeats(p).values()) <= most_repeats)
    low, high = 0.0, 1.0
    if even_enough(low):
        return repeats(low)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if even_enough(middle) else (middle, high)
    return repeats(high)


def mix(docs: DataFrame, most_repeats: float = 1.5, entropy: float | None = None, seed: int = 0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mixture, a row for each time that one is seen.

    Adds n_tokens, epoch and place, in place of columns of those names. An empty table gives an empty mixture.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"))
    lot = F.xxhash64(F.col(id_col), F.xxhash64(text_col), F.lit(seed))
    columns = [c for c in docs.columns if c not in ("n_tokens", "epoch", "place")]
    docs = docs.select(F.struct(*columns).alias("row"), F.greatest(words, F.lit(1)).cast("long").alias("n_tokens"), lot.alias("_lot"),
                       F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null")).alias("_source"),
                       F.col(id_col).alias("_id"))
    sizes = computed(docs.drop("row"))
    totals = sizes.groupBy("_source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: is {source_col} the right column?")
    seen = mixture({t["_source"]: t["tokens"] for t in totals}, most_repeats, entropy)
    plan = docs.sparkSession.createDataFrame(
        [(t["_source"], int(seen[t["_source"]]), round(seen[t["_source"]] % 1 * t["tokens"]), t["rows"] // BLOCK_ROWS + 1) for t in totals],
        "_source string, whole int, rest long, blocks long")
    deal = lambda rows: rows.join(F.broadcast(plan), "_source").withColumn("_block", F.pmod("_lot", "blocks"))
    dealt = deal(sizes)
    drawn = Window.partitionBy("_source").orderBy(F.xxhash64("_block", "whole", F.lit(seed)), "_block")
    blocks = dealt.groupBy("_source", "_block", "whole", "rest").agg(F.sum("n_tokens").alias("tokens")).withColumn(
        "before", F.sum("tokens").over(drawn) - F.col("tokens")).where("before < rest")
    cut = blocks.where("before + tokens > rest").select("_source", "_block", (F.col("rest") - F.col("before")).alias("room"))
    order = Window.partitionBy("_source", "_block").orderBy("_lot", "_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.select("_source", "_block", "_lot", "n_tokens", "_id").join(cut, ["_source", "_block"]).withColumn(
        "used", F.coalesce(F.sum("n_tokens").over(order), F.lit(0))).where("used < room").groupBy("_source", "_block").agg(
        F.max("_lot").alias("upto"))
    taken = blocks.select("_source", "_block").join(ends, ["_source", "_block"], "left").join(
        cut.select("_source", "_block", F.lit(True).alias("cut")), ["_source", "_block"], "left").select(
        "_source", "_block", F.when(F.col("cut"), F.col("upto")).otherwise(F.lit(2 ** 63 - 1)).alias("upto"))
    epochs = F.col("whole") + F.coalesce(F.col("_lot") <= F.col("upto"), F.lit(False)).cast("int")
    mixed = deal(docs).join(small_side(taken), ["_source", "_block"], "left").withColumn("epoch", F.explode(F.sequence(F.lit(1), epochs)))
    return mixed.select("row.*", "n_tokens", "epoch", F.xxhash64("_lot", "epoch").alias("place"))
