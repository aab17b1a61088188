"""Replaying a rule that blocks a client for a while after an attack."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks that fit into one stretch of time, the unit of work of a task.
BLOCKS_PER_STRETCH = 6


def _next_openings(times: np.ndarray, block: int) -> np.ndarray:
    """For each attack that opens a block, the place of the attack that opens the next one."""
    return np.searchsorted(times, times + block)


def last_openings(times: np.ndarray, block: int) -> list[tuple[int, int]]:
    """``(first, last)`` pairs that say how a stretch of attack times ends.

    A client that is free from a time up to ``first`` (and after the ``first`` of the
    pair before) opens its last block of the stretch at ``last``.
    """
    following = _next_openings(times, block)
    last = np.arange(len(times))
    while (more := following[last] < len(times)).any():
        last = np.where(more, following[last], last)
    ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
    return list(zip(times[ends].tolist(), times[last[ends]].tolist()))


def openings(times: np.ndarray, free: int, block: int) -> list[int]:
    """The attacks of a stretch that open a block, for a client that is free from ``free`` on."""
    following = _next_openings(times, block)
    at, found = int(np.searchsorted(times, free)), []
    while at < len(times):
        found.append(int(times[at]))
        at = int(following[at])
    return found


def count_moments(requests: DataFrame, client: str) -> DataFrame:
    """``attacks`` and ``clean`` requests of each ``client`` at each time ``at``, in microseconds.

    ``requests`` needs ``client``, ``event_ts`` and a boolean ``attack``; rows without a client
    or time are left out.  These counts bound what one client can bring into an hour.
    """
    return requests.where(F.col(client).isNotNull() & F.col("event_ts").isNotNull()) \
        .groupBy(client, F.unix_micros("event_ts").alias("at")) \
        .agg(F.count_if("attack").alias("attacks"), F.count_if(~F.col("attack")).alias("clean"))


def replay_blocks(moments: DataFrame, client: str, block_seconds: int = 3600) -> DataFrame:
    """Blocks of each client, and the requests that they would have stopped.

    ``moments``, from :func:`count_moments`, is read several times, so it is best stored.  An attack of
    a client that isn't blocked opens a block.  Requests after that time and before the
    block's end are stopped and open no other.  Returns ``client``, ``blocked_from``, ``blocked_until``, ``attacks_stopped`` and ``clean_stopped``.

    Whether an attack opens a block depends on all earlier ones of its client.  So that a busy
    client doesn't burden one task, each stretch of a few hours is first reduced to how it ends,
    depending on when the client becomes free.  Only these summaries are walked through in order.
    """
    block = block_seconds * 1_000_000
    width = F.lit(BLOCKS_PER_STRETCH * block)

    @F.pandas_udf("array<struct<first: long, last: long>>")
    def endings(times: pd.Series) -> pd.Series:
        return times.map(lambda t: [{"first": a, "last": b} for a, b in last_openings(np.asarray(t), block)])

    @F.pandas_udf("array<struct<stretch: long, free: long>>")
    def entries(stretches: pd.Series) -> pd.Series:
        def walk(parts) -> list[dict[str, int]]:
            free, found = np.iinfo(np.int64).min, []
            for part in parts:
                found.append({"stretch": part["stretch"], "free": free})
                free = next((e["last"] + block for e in part["endings"] if e["first"] >= free), free)
            return found
        return stretches.map(walk)

    @F.pandas_udf("array<long>")
    def opened(times: pd.Series, free: pd.Series) -> pd.Series:
        return pd.Series([openings(np.asarray(t), f, block) for t, f in zip(times, free)], dtype=object)

    moments = moments.withColumnsRenamed({client: "_client", "at": "_at"})
    parts = moments.where("attacks > 0").groupBy("_client", F.floor(F.col("_at") / width).alias("stretch")) \
        .agg(F.sort_array(F.collect_list("_at")).alias("times"))
    order = parts.select("_client", F.struct("stretch", endings("times").alias("endings")).alias("part")) \
        .groupBy("_client").agg(F.sort_array(F.collect_list("part")).alias("parts")) \
        .select("_client", F.inline(entries("parts")))
    blocks = parts.join(order, ["_client", "stretch"]) \
        .select("_client", F.explode(opened("times", "free")).alias("_from"))

    # A block reaches into the slot after its own, and no slot sees more than two blocks.
    slot = F.floor(F.col("_from") / F.lit(block))
    reach = blocks.select("*", F.explode(F.array(slot, slot + 1)).alias("_slot"))
    seen = moments.withColumn("_slot", F.floor(F.col("_at") / F.lit(block))).withColumnRenamed("_client", "_sender")
    stopped = reach.join(seen, (reach["_client"] == seen["_sender"]) & (reach["_slot"] == seen["_slot"])
                         & (F.col("_at") > F.col("_from")) & (F.col("_at") < F.col("_from") + block), "left")
    return stopped.groupBy("_client", "_from").agg(
        F.coalesce(F.sum("attacks"), F.lit(0)).alias("attacks_stopped"),
        F.coalesce(F.sum("clean"), F.lit(0)).alias("clean_stopped")).select(
            F.col("_client").alias(client), F.timestamp_micros("_from").alias("blocked_from"),
            F.timestamp_micros(F.col("_from") + block).alias("blocked_until"), "attacks_stopped", "clean_stopped")
