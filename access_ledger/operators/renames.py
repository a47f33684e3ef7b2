"""Resources that only got a new address, found by equal content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from access_ledger.functions.attributes import COMPUTED_ATTRIBUTES
from access_ledger.functions.columns import SIDE_DESIRED, SIDE_STATE
from access_ledger.session import ensure_checkpoint_dir


def declared_content() -> Column:
    """What a row of resource snapshots declares, as text that is equal for equal content.

    Attributes that the service computes are left out, and so are nulls, so an absent
    attribute equals a null one.  Order and escapes don't matter.  Null if the attributes
    are not a JSON object.
    """
    computed = F.array().cast("array<string>")
    for kind, names in COMPUTED_ATTRIBUTES.items():
        computed = F.when(F.col("kind") == kind, F.array(*map(F.lit, names)).cast("array<string>")).otherwise(computed)
    parsed = F.expr("try_parse_json(attributes)")
    is_object = F.expr("schema_of_variant(try_parse_json(attributes))").startswith("OBJECT")
    entries = F.map_entries(F.when(is_object, parsed).cast("map<string,variant>"))
    kept = F.filter(entries, lambda e: ~F.array_contains(computed, e["key"]) & ~F.is_variant_null(e["value"]))
    return F.to_json(F.array_sort(F.transform(kept, lambda e: F.struct(e["key"].alias("name"), F.to_json(e["value"]).alias("value")))))


def numbered(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """``rows`` with ``nth``, their place by ``order`` in their group, from 1.

    Rows are dealt by ranges of group and order, and numbered from what the lower ranges of
    their group hold, so a group of any size is shared by several tasks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*group, order).withColumn("__range", F.spark_partition_id()).checkpoint()
    lower = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy(*group, "__range").agg(F.count("*").alias("__n"))
    before = held.select(*group, "__range", F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(*group, "__range").orderBy(order))
    placed = dealt.withColumn("__inside", inside).join(before, [*group, "__range"])
    return placed.withColumn("nth", F.col("__before") + F.col("__inside")).select(*rows.columns, "nth")


def moved_resources(snapshots: DataFrame) -> DataFrame:
    """Pairs of a recorded and a declared address of one kind that hold the same: ``kind``, ``old_address``, ``new_address``.

    Only addresses that one of the two snapshots lacks are paired.  Where several resources
    are alike, their old and new addresses are paired in order, so no address is used twice
    and every run pairs them the same way; surplus ones stay unpaired.
    """
    side = F.when(F.col("snapshot") == "state", SIDE_STATE).when(F.col("snapshot") == "desired", SIDE_DESIRED)
    rows = snapshots.select("kind", "address", side.alias("side"), declared_content().alias("content")).filter("side IS NOT NULL")
    # One side only: such an address has all its rows, and thus its content, from that side.
    alone = rows.groupBy("kind", "address").agg(F.bit_or("side").alias("side"), F.max("content").alias("content"))
    alone = alone.filter(F.col("side").isin(SIDE_STATE, SIDE_DESIRED) & F.col("content").isNotNull())
    placed = numbered(alone, ["kind", "content", "side"], "address")
    old, new = (placed.filter(F.col("side") == s).select("kind", "content", "nth", F.col("address").alias(name)) for s, name in ((SIDE_STATE, "old_address"), (SIDE_DESIRED, "new_address")))
    return old.join(new, ["kind", "content", "nth"]).select("kind", "old_address", "new_address")


def rename_recorded(snapshots: DataFrame, moves: DataFrame) -> DataFrame:
    """The recorded rows of ``snapshots``, those that moved under their new address."""
    renamed = moves.select("kind", F.col("old_address").alias("address"), "new_address")
    recorded = snapshots.filter("snapshot = 'state'").join(renamed, ["kind", "address"], "left")
    return recorded.withColumn("address", F.coalesce("new_address", "address")).select(*snapshots.columns)
