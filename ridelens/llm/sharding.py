"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. Shards take turns, each claiming the first slot of its order
that is still free, until the table is full: so each shard holds the same
number of slots, give or take one, and a change of the shard list moves few
slots between the shards that stay. A row's key hashes to a slot, and the slot
names its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table. Prime, so that every step visits every slot; some
#: hundred times the number of shards keeps shares within a percent.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Which shard, by its place in ``shards``, owns each slot.

    The table depends on the names, their order and the prime ``slots`` alone.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must differ and number between 1 and the slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots,
                       int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    owners, free = [-1] * slots, slots
    while free:
        for shard, order in enumerate(orders):
            while owners[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            owners[order[0]] = shard
            free -= 1
            if not free:
                break
    return owners


def slot_of(key: Column | Sequence[Column], slots: int = SLOTS) -> Column:
    """The slot of a row's key; equal keys share one, nulls included."""
    columns = [key] if isinstance(key, Column) else list(key)
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add to each row the shard that its key belongs to.

    Returns all rows with their columns, then ``slot`` and ``shard``; columns
    of ``rows`` with these names are replaced. Rows with equal keys, null ones
    too, share a shard, so a key should be close to unique where shards must
    be even. The table has ``slots`` rows whatever the data, so it is
    broadcast and no row is shuffled.
    """
    spark = rows.sparkSession
    owners = ",".join(map(str, slot_owners(shards, slots)))
    table = (spark.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
             .select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("owner").cast("int") + 1).alias("shard")))
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    placed = rows.select(*(F.col(f"`{c}`") for c in kept), slot_of(F.col(f"`{key}`"), slots).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*(F.col(f"`{c}`") for c in kept), "slot", "shard")
