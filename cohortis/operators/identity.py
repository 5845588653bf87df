"""Device identity graph: ids seen together on a record belong to one physical device.

Connected components are found with min-label propagation plus pointer
jumping, each round a few joins and one aggregate over the link list.  Every
round's labels are checkpointed to the shared checkpoint folder, which cuts
the lineage (so a lost executor recomputes one round, not all of them) and
keeps plan sizes flat.  The loop runs until no label changes; only that one
count per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortis.schema import DEVICE_ID_COLUMNS
from cohortis.session import work_dir


def usable_id(c: Column) -> Column:
    """The id trimmed and upper-cased; null when empty or made only of 0 and - (placeholders)."""
    v = F.upper(F.trim(c))
    return F.when((v != F.lit("")) & ~v.rlike("^[0-]+$"), v)


def row_ids(ev: DataFrame) -> DataFrame:
    """The distinct usable ids of each row, as an array (rows without one are dropped)."""
    ids = F.array_distinct(
        F.filter(F.array(*[usable_id(F.col(c)) for c in DEVICE_ID_COLUMNS]), lambda x: x.isNotNull())
    )
    return ev.select(ids.alias("ids")).where(F.size("ids") > 0)


def id_links(ev: DataFrame) -> DataFrame:
    """Distinct links (id, hub): every id of a row to the row's smallest id, itself included."""
    return (
        row_ids(ev)
        .select(F.explode("ids").alias("id"), F.array_min("ids").alias("hub"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Component label (the smallest member) of every node of an undirected link list.

    ``links`` has columns ``id`` and ``hub``.  Returns ``id``, ``label``.
    """
    work_dir(links.sparkSession)
    edges = (
        links.select(F.col("id").alias("src"), F.col("hub").alias("dst"))
        .unionByName(links.select(F.col("hub").alias("src"), F.col("id").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = edges.groupBy(F.col("src").alias("id")).agg(F.min(F.least("src", "dst")).alias("label")).checkpoint()
    while True:
        # Each node takes the smallest label among its neighbours...
        spread = (
            edges.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("nl").alias("nl"))
        )
        stepped = labels.join(spread, "id", "left").select("id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        # ...then jumps to its label's label, halving path lengths.
        jumped = (
            stepped.join(stepped.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left")
            .select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.join(labels.select("id", F.col("label").alias("old")), "id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def identity_graph(ev: DataFrame) -> DataFrame:
    """One row per usable id: its component's smallest id and the component's size."""
    labels = connected_components(id_links(ev))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("component_id"), "component_size"
    )


def first_usable_id() -> Column:
    """The row's first usable id in precedence order, or null."""
    return F.coalesce(*[usable_id(F.col(c)) for c in DEVICE_ID_COLUMNS])


def resolve_to_components(ev: DataFrame, graph: DataFrame, name: str = "physical_device") -> DataFrame:
    """Adds the component id of each row's ids (all ids of a row share one); NULL when it has none."""
    keyed = ev.withColumn("_id_key", first_usable_id())
    mapping = graph.select(F.col("id").alias("_id_key"), F.col("component_id").alias(name))
    return keyed.join(mapping, "_id_key", "left").drop("_id_key").withColumn(
        name, F.coalesce(F.col(name), F.lit("NULL"))
    )
