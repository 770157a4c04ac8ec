"""Hotspot detection on a spatial grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import has_valid_coordinates
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.components import label_components
from civicdesk.storage.scratch import materialize

# A cell ID packs the row into the high bits and the column, offset to be positive, into the low
# bits. IDs therefore sort by row and then column, and neighbours are at fixed offsets.
_COLUMN_BITS = 32
_ROW_STRIDE = 2**_COLUMN_BITS
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def find_dense_regions(requests: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Return the cells with at least the mean request count, labelled by connected region.

    Cells are adjacent if they share a side or corner. A region is identified by its lowest cell ID.
    """
    y, x = (
        F.floor(F.col(name) * cells_per_degree) for name in ("latitude", "longitude")
    )
    cell_id = (y * _ROW_STRIDE + x + _ROW_STRIDE // 2).alias("cell")
    cells_df = materialize(
        count_by(requests.filter(has_valid_coordinates()), [cell_id])
    )
    num_cells, total_requests = cells_df.agg(F.count("*"), F.sum("requests")).first()
    density_threshold = (
        (total_requests + num_cells - 1) // num_cells if num_cells else 0
    )
    dense_df = cells_df.filter(F.col("requests") >= density_threshold)

    neighbour_id = F.explode(
        F.array(*[F.col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS])
    )
    edges_df = dense_df.select("cell", neighbour_id.alias("beside")).join(
        dense_df.select(F.col("cell").alias("beside")), "beside", "left_semi"
    )
    return label_components(dense_df, edges_df, "cell", "requests").select(
        *_unpack_cell_id("cell", "cell"),
        "requests",
        *_unpack_cell_id("group_id", "region"),
        F.col("group_size").alias("region_cells"),
        F.col("group_weight").alias("region_requests"),
    )


def _unpack_cell_id(id_col: str, prefix: str) -> tuple[Column, Column]:
    row = F.shiftright(id_col, _COLUMN_BITS)
    column = F.pmod(F.col(id_col), F.lit(_ROW_STRIDE)) - _ROW_STRIDE // 2
    return row.alias(f"{prefix}_y"), column.alias(f"{prefix}_x")
