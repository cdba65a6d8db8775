"""Tiled pairwise comparison for groups that are too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.skew import salted_join


def assign_tiles(members: DataFrame, key: str, capacity: int) -> DataFrame:
    """Hash each row to a ``tile`` in its ``group``, with about ``capacity`` total ``weight`` each.

    Rows marked ``settled`` do not need to be compared with each other, so they get separate
    tiles, numbered after the group's ``open_tiles``. ``tiles`` is the total of both kinds.
    """
    tile_count_sql = "coalesce(ceil(sum(weight) FILTER (WHERE {}) / {}), 0)".format
    totals = members.groupBy("group").agg(
        F.expr("count(*) AS `count`"),
        F.expr(tile_count_sql("NOT settled", capacity)).alias("open_tiles"),
        F.expr(tile_count_sql("settled", capacity)).alias("settled_tiles"),
    )
    hash_sql = f"xxhash64(`group`, {key})"
    return salted_join(members, totals, ["group"], sizes=totals).selectExpr(
        *(f"`{name}`" for name in members.columns),
        f"IF(settled, open_tiles + pmod({hash_sql}, settled_tiles), pmod({hash_sql}, open_tiles)) AS tile",
        "open_tiles",
        "open_tiles + settled_tiles AS tiles",
    )


def explode_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Replicate each row once per tile pair (``low``, ``high``) in which it must be compared.

    An open tile is paired with every tile in its group, including itself. Settled tiles are
    never paired with each other, so the cost is O(open rows * group size), not O(group size^2).
    """
    partners = "explode(sequence(0L, IF(settled, open_tiles, tiles) - 1))"
    return (
        tiled.filter("open_tiles > 0")
        .withColumn("partner", F.expr(partners))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("partner", "open_tiles", "tiles")
    )
