"""An exact nearest-neighbour join for low-dimensional points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.frames import union_all
from segmentry.operators.skew import salted_join
from segmentry.session import materialize

_ROUNDING_MARGIN = "(1 + 1e-12D)"


class PointTree:
    """A spatial index of nested bounding boxes, stored as one DataFrame per tree level.

    The index is never collected or broadcast. A cell with more than ``leaf_size`` targets is
    bisected along every axis; any other cell is a leaf whose children are its targets. Fan-out
    is therefore bounded, and the number of cells a query visits grows logarithmically with
    the number of targets.

    Args:
        targets_df: ``target_id`` and ``point``. Duplicate points keep the smallest ID.
    """

    def __init__(self, targets_df: DataFrame, dimensions: int, leaf_size: int = 32):
        self._axes, self._levels = range(dimensions), []
        self.opened: list[DataFrame] = []
        deduplicated_df = targets_df.groupBy("point").agg(
            F.min("target_id").alias("target_id")
        )
        remaining_df = materialize(deduplicated_df.withColumn("cell", F.lit("")))
        while not self._levels or not remaining_df.isEmpty():
            assigned_df = materialize(self._with_children(remaining_df, leaf_size))
            child_struct = F.struct("child", "count", "low", "high", "member")
            boxes_by_cell = self._boxes(assigned_df, "cell", "child").groupBy("cell")
            self._levels.append(
                boxes_by_cell.agg(F.collect_list(child_struct).alias("children"))
            )
            remaining_df = assigned_df.filter("is_halved").selectExpr(
                "point", "target_id", "child AS cell"
            )

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Return the nearest ``target_id`` and its ``distance`` for each distinct query ``point``.

        A representative point from each child gives an upper bound on the distance, and
        children whose bounding box is farther away are pruned. Ties go to the smallest ID.
        ``opened`` records the visited (query, cell) pairs per level to measure search cost.
        """
        axis_delta_templates = {
            "member": "point[{0}] - c.member.point[{0}]",
            "box": "greatest(c.low[{0}] - point[{0}], point[{0}] - c.high[{0}], 0)",
        }
        distance_exprs = {
            name: f"sqrt({' + '.join(f'({delta}) * ({delta})'.format(axis) for axis in self._axes)})"
            for name, delta in axis_delta_templates.items()
        }
        member_distances = f"transform(children, c -> ({distance_exprs['member']} AS distance, c.member.target_id))"
        box_distances = f"transform(filter(children, c -> c.count > 1), c -> ({distance_exprs['box']} AS gap, c.child))"
        prune_boxes = (
            f"filter({{}}, box -> box.gap <= best.distance * {_ROUNDING_MARGIN})".format
        )

        frontier_df = queries_df.select("point").distinct()
        frontier_df = materialize(frontier_df).selectExpr(
            "point", "NULL AS best", "array('') AS cells"
        )
        result_dfs = []
        for level_df in self._levels:
            visits_df = frontier_df.selectExpr(
                "point", "best", "explode(cells) AS cell"
            )
            self.opened.append(salted_join(visits_df, level_df, ["cell"]))
            frontier_df = materialize(
                self.opened[-1]
                .withColumn(
                    "best", F.expr(f"least(best, array_min({member_distances}))")
                )
                .selectExpr("point", "best", f"{prune_boxes(box_distances)} AS boxes")
                .groupBy("point")
                .agg(
                    F.expr("min(best) AS best"),
                    F.expr("flatten(collect_list(boxes)) AS boxes"),
                )
                .selectExpr("point", "best", f"{prune_boxes('boxes')}.child AS cells")
            )
            result_dfs.append(frontier_df.filter("size(cells) = 0"))
        return union_all(result_dfs).select("point", "best.target_id", "best.distance")

    def _with_children(self, targets_df: DataFrame, leaf_size: int) -> DataFrame:
        """Assign each target to a ``child`` of its cell, identified by its path in the tree."""
        cells_df = self._boxes(targets_df, "cell").drop("member")
        split_bit_template = "int(point[{0}] - low[{0}] > high[{0}] - point[{0}])"
        split_bits = ", ".join(map(split_bit_template.format, self._axes))
        return salted_join(targets_df, cells_df, ["cell"]).selectExpr(
            *targets_df.columns,
            f"`count` > {leaf_size} AS is_halved",
            f"IF(is_halved, concat(cell, {split_bits}), string(point)) AS child",
        )

    def _boxes(self, targets_df: DataFrame, *keys: str) -> DataFrame:
        coordinates = [F.col("point")[axis] for axis in self._axes]
        return targets_df.groupBy(*keys).agg(
            F.count("*").alias("count"),
            F.array(*map(F.min, coordinates)).alias("low"),
            F.array(*map(F.max, coordinates)).alias("high"),
            F.min(F.struct("target_id", "point")).alias("member"),
        )
