"""Even shards of a corpus that keep linked documents together.

Documents with equal texts are linked.  Starting from an even deal, every round moves
documents towards the shard that holds most of their copies (label propagation).  A move
takes a place that an unlinked document or another linked one gives up, so shards stay as
even as they were.  What is left of a group that fits into no shard stays spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.session import cut_lineage

ROUNDS = 4
#: Rows that are numbered in one task, about.
NUMBERED_ROWS = 200_000


def number_rows(rows: DataFrame, keys: list[str], order: Column, size: int, name: str) -> DataFrame:
    """Number the rows of each key without gaps from 0, without gathering a key in one task.

    Rows are dealt into ``size`` buckets by ``order``, a column of well-mixed bigints;
    numbers count on from the buckets before.
    """
    rows = rows.withColumn("bucket", F.pmod(order, F.lit(size)))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys, "bucket").agg(F.count("*").alias("in_bucket")).withColumn(
        "before", F.coalesce(F.sum("in_bucket").over(before), F.lit(0))).drop("in_bucket")
    within = Window.partitionBy(*keys, "bucket").orderBy(order, "row_key")
    return rows.join(counts, [*keys, "bucket"]).withColumn(
        name, F.col("before") + F.row_number().over(within) - 1).drop("bucket", "before")


def balanced_shards(documents: DataFrame, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """Deal all rows of ``documents(doc_id, text)`` into ``shards`` whose row counts differ by one at most.

    Returns ``doc_id, size`` (bytes of the text plus 1), ``text_crc32, shard, slot`` (the
    row's number in its shard, from 0).  Null texts are equal to each other and to no other
    text.  Repeated rows are placed one by one; other columns are ignored.
    """
    text = F.col("text")
    rows = documents.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text.isNull(), text).alias("text_key"), F.monotonically_increasing_id().alias("row_key"))
    rows = cut_lineage(rows)
    total = rows.count()
    buckets = total // NUMBERED_ROWS + 1
    copies = rows.groupBy("text_key", "text_crc32", "size").count().where("count > 1").drop("count")
    linked = rows.join(copies.withColumn("linked", F.lit(True)), ["text_key", "text_crc32", "size"], "left").fillna(
        False, ["linked"])
    placed = number_rows(linked, [], F.xxhash64("row_key"), buckets, "number").withColumn(
        "shard", F.pmod("number", F.lit(shards)).cast("int")).drop("number")
    placed = cut_lineage(placed)
    for number in range(rounds):
        moved = _round(placed, shards, buckets, number)
        if moved is None:
            break
        placed = moved
    return number_rows(placed, ["shard"], F.xxhash64("row_key"), buckets, "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint"))


def _granted(wishes: dict[tuple[int, int], int], unlinked: list[int]) -> dict[tuple[int, int], int]:
    """How many of the moves wished from shard to shard find a place that an unlinked or a moving document leaves."""
    granted, free, sources = dict(wishes), list(unlinked), {}
    for (shard, target), count in wishes.items():
        free[shard] += count
        free[target] -= count
        sources.setdefault(target, []).append(shard)
    full = [shard for shard, places in enumerate(free) if places < 0]
    while full:
        target = full[-1]
        if free[target] >= 0:
            full.pop()
            continue
        # Who stays takes a place at home, so those stay first whose shard has some to spare.
        shard = max((x for x in sources[target] if granted[x, target]), key=free.__getitem__)
        stay = min(-free[target], granted[shard, target], free[shard] if free[shard] > 0 else -free[target])
        granted[shard, target] -= stay
        free[target] += stay
        free[shard] -= stay
        if free[shard] < 0:
            full.append(shard)
    return {move: count for move, count in granted.items() if count}


def _round(placed: DataFrame, shards: int, buckets: int, number: int) -> DataFrame | None:
    """Move linked documents to their group's main shard, as far as others there make room; None if none wants to move."""
    group = ["text_key", "text_crc32", "size"]
    held = placed.where("linked").groupBy(*group, "shard").count()
    # Of shards with as many copies, a hash picks one, so that groups don't all choose the same,
    # and another one in the next round, so that groups that found no room can change places.
    main = held.groupBy(*group).agg(F.max_by(
        "shard", F.struct("count", F.xxhash64("text_key", "shard", F.lit(number)))).alias("wanted"))
    movers = cut_lineage(placed.where("linked").join(main, group).where("wanted != shard").select("row_key", "shard", "wanted"))
    wishes = {(x.shard, x.wanted): x["count"] for x in movers.groupBy("shard", "wanted").count().collect()}
    if not wishes:
        return None
    room = {x.shard: x["count"] for x in placed.where("NOT linked").groupBy("shard").count().collect()}
    granted = _granted(wishes, [room.get(i, 0) for i in range(shards)])
    if not granted:
        return placed
    quota = placed.sparkSession.createDataFrame(
        [(*move, count) for move, count in granted.items()], "shard int, wanted int, quota bigint")
    accepted = number_rows(movers, ["shard", "wanted"], F.xxhash64("row_key"), buckets, "place").join(
        F.broadcast(quota), ["shard", "wanted"]).where("place < quota").select("row_key", F.col("wanted").alias("target"))
    surplus = [0] * shards
    for (shard, target), count in granted.items():
        surplus[target] += count
        surplus[shard] -= count
    # Unlinked documents leave the shards that got more than they gave, for those that gave more.
    leaving, places, begin = F.lit(None).cast("int"), 0, []
    for shard in range(shards):
        begin.append(places)
        places += max(0, surplus[shard])
    takers, taken = [], 0
    for shard in range(shards):
        if surplus[shard] < 0:
            takers.append((taken, taken - surplus[shard], shard))
            taken -= surplus[shard]
    fillers = number_rows(placed.where("NOT linked"), ["shard"], F.xxhash64("row_key"), buckets, "place")
    by_shard = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("shard") + 1)
    place = F.col("place") + by_shard(begin)
    for low, high, shard in takers:
        leaving = F.when((place >= low) & (place < high), shard).otherwise(leaving)
    leaving = fillers.where(F.col("place") < by_shard([max(0, x) for x in surplus])).select(
        "row_key", leaving.alias("target"))
    return cut_lineage(placed.join(accepted.union(leaving), "row_key", "left").withColumn(
        "shard", F.coalesce("target", "shard").cast("int")).drop("target"))
