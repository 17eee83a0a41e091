"""Spreads rows over shards of nearly equal size, through a fixed number of virtual slots.

A row's key decides its slot for good. A small map says which shard holds each slot.
To even out the shards, whole slots are moved, which makes a new version of the map,
and only the rows of those slots change their shard. Everything that touches rows runs
as Spark SQL expressions; only the map, whose size is fixed, is edited on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridplane.session import cut_lineage, work_dir

SLOTS = 4096
SHARDS = 8


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot, from 0, of a row with these key columns. Null keys have a slot too."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def byte_size(text: str) -> Column:
    """UTF-8 bytes of a text plus one, so that empty and null texts have a size as well."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_totals(rows: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and number of the rows in every slot, from the columns ``virtual_slot`` and ``size``."""
    size, count = [0] * slots, [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        size[r.virtual_slot], count[r.virtual_slot] = r.size, r.rows
    return size, count


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first version of a map: slots dealt to the shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(shard_of: list[int], size: list[int], shards: int) -> list[int]:
    """The next version of a map, after moving slots from large shards to small ones.

    Each move takes, from the largest shard, the slot that best halves its lead over the
    smallest. It ends when no slot of the largest shard can narrow that lead, so shards
    differ by less than one slot. Ties go to the lower number. ``shards`` may be more
    than the map has so far: the new ones start empty.
    """
    out, load = list(shard_of), [0] * shards
    members: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(out):
        load[shard] += size[slot]
        if size[slot]:
            members[shard].add(slot)
    while True:
        large, small = max(range(shards), key=lambda s: (load[s], -s)), min(range(shards), key=lambda s: (load[s], s))
        lead = load[large] - load[small]
        fitting = [slot for slot in members[large] if size[slot] < lead]
        if not fitting:
            return out
        slot = min(fitting, key=lambda s: (abs(2 * size[s] - lead), s))
        members[large].remove(slot)
        members[small].add(slot)
        load[large] -= size[slot]
        load[small] += size[slot]
        out[slot] = small


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Add a version of the map to the table at ``path``; earlier versions stay."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """One version of the map at ``path``, the latest by default."""
    table = spark.read.parquet(path)
    version = table.agg(F.max("version")).first()[0] if version is None else version
    return [r.shard for r in table.filter(F.col("version") == version).orderBy("virtual_slot").collect()]


def looked_up(slot: Column, values: list[int]) -> Column:
    """The value of a slot in a list with one value per slot."""
    return F.element_at(F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>"), slot + 1)


def in_shards(docs: DataFrame, keys: list[str], shard_of: list[int]) -> DataFrame:
    """``docs`` with the ``shard`` of every row by a map. Needs no shuffle."""
    return docs.withColumn("shard", looked_up(slot_of(*keys, slots=len(shard_of)), shard_of).cast("int"))


def balanced_map(docs: DataFrame, keys: list[str], text: str = "text", shards: int = SHARDS, shard_of: list[int] | None = None) -> list[int]:
    """A map for these rows: ``shard_of``, or a first map, with slots moved to even out the bytes.

    Rows with equal keys share a slot, which no map can split.
    """
    current = shard_of or first_map(shards)
    rows = docs.select(slot_of(*keys, slots=len(current)).alias("virtual_slot"), byte_size(text).alias("size"))
    return rebalanced(current, slot_totals(rows, len(current))[0], shards)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and its place in the shard, counted from 0.

    Places are counted in each virtual slot and shifted by what the shard's earlier
    slots hold, so no task numbers a whole shard. Both versions of the map are saved.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = cut_lineage(docs.select(
        "doc_id", slot_of("doc_id").alias("virtual_slot"), byte_size("text").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    ))
    size, count = slot_totals(rows)
    first = first_map(SHARDS)
    shard_of = rebalanced(first, size, SHARDS)
    maps = work_dir(spark, "shard-map")
    save_map(spark, maps, 1, first)
    save_map(spark, maps, 2, shard_of)
    before, held = [0] * SLOTS, [0] * SHARDS
    for slot, shard in enumerate(shard_of):
        before[slot], held[shard] = held[shard], held[shard] + count[slot]
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), looked_up(F.col("virtual_slot"), shard_of).cast("int").alias("shard"),
        (looked_up(F.col("virtual_slot"), before) + place - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
