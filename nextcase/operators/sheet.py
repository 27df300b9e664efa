"""Pivot and unpivot between long-format data and wide sheets (one row per store, one column per product)."""

import itertools
import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from nextcase.functions.arrays import find_indices
from nextcase.functions.columns import any_null
from nextcase.operators.matrix import DuplicatePairError, find_duplicate_pairs
from nextcase.sources.warehouse import create_table, require_absent

_PRODUCT_COLUMN_PREFIX = "product_"


def to_sheet(
    cells: DataFrame, value: str = "rating", *, check_pairs: bool = True
) -> DataFrame:
    """Pivot ``value`` to one column per product, ordered by code, filling missing cells with 0.

    Duplicate pairs raise `DuplicatePairError`; pass ``check_pairs=False`` if pairs are known to be unique.
    Spark slows down at a few thousand columns, so use `write_sheet` for larger catalogues.
    """
    cells = _validate_cells(cells, value, check_pairs)
    return _pivot(cells, value, _product_codes(cells))


def write_sheet(
    cells: DataFrame,
    output_dir: str,
    value: str = "rating",
    *,
    check_pairs: bool = True,
    products_per_band: int = 1_000,
) -> list[DataFrame]:
    """Write a sheet of any width to a new ``output_dir`` in column bands, and return the written tables.

    Each band is a Parquet table, such as ``band-00000``, with all stores and up to ``products_per_band``
    consecutive products.
    """
    require_absent(cells.sparkSession, output_dir)
    cells = _validate_cells(cells, value, check_pairs)
    bands = list(itertools.batched(_product_codes(cells), products_per_band)) or [()]
    return [
        create_table(_pivot(cells, value, codes), f"{output_dir}/band-{i:05d}")
        for i, codes in enumerate(bands)
    ]


def _validate_cells(cells: DataFrame, value: str, check_pairs: bool) -> DataFrame:
    cells = cells.where(~any_null(["store", "product"]))
    if check_pairs and not find_duplicate_pairs(cells, of=value).isEmpty():
        raise DuplicatePairError("A sheet has room for one value per store and product")
    return cells


def _product_codes(cells: DataFrame) -> list:
    return [
        row["product"]
        for row in cells.select("product").distinct().orderBy("product").collect()
    ]


def _pivot(cells: DataFrame, value: str, codes: Sequence) -> DataFrame:
    """Pivot a contiguous range of product ``codes`` into columns, keeping all stores.

    Only long-format cells are shuffled. The wide rows are built in Arrow because ``pivot`` takes seconds per
    thousand columns to plan and compile.
    """
    column_names = [product_column_name(str(code)) for code in codes]

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products, values = batch["cells"].flatten().flatten()
            product_indices = find_indices(products, pa.array(codes, products.type))
            matrix = np.zeros((len(codes), len(batch)))
            matrix[
                product_indices, pc.list_parent_indices(batch["cells"]).to_numpy()
            ] = values.fill_null(0).to_numpy()
            yield pa.record_batch([batch["store"], *matrix], ["store", *column_names])

    in_band = col("product").between(codes[0], codes[-1]) if codes else lit(False)
    cell = when(in_band, struct("product", col(value).cast("double")))
    schema = StructType(
        [
            cells.schema["store"],
            *(StructField(name, DoubleType()) for name in column_names),
        ]
    )
    cells_by_store = (
        cells.repartition("store")
        .groupBy("store")
        .agg(collect_list(cell).alias("cells"))
    )
    return cells_by_store.mapInArrow(pivot_batches, schema)


def from_sheet(sheet: DataFrame, value: str = "rating") -> DataFrame:
    """Unpivot a sheet to one row per store and product, with product codes as strings.

    Every column except ``store`` is treated as a product, named either by `product_column_name` or by its raw code.
    """
    column_names = [name for name in sheet.columns if name != "store"]
    codes = [
        (
            unquote(name.removeprefix(_PRODUCT_COLUMN_PREFIX))
            if name.startswith(_PRODUCT_COLUMN_PREFIX)
            else name
        )
        for name in column_names
    ]
    # Explode a single array because ``unpivot`` would compile a separate projection for every column.
    quoted_columns = ", ".join(f"`{name.replace('`', '``')}`" for name in column_names)
    values = expr(f"array({quoted_columns})").cast("array<double>")
    product_code = from_json(lit(json.dumps(codes)), "array<string>")[col("_column")]
    return (
        sheet.select("store", values.alias("_values"))
        .select("store", posexplode("_values").alias("_column", value))
        .select("store", product_code.alias("product"), value)
    )


def product_column_name(code: str) -> str:
    """Return a product's percent-encoded column name. Codes that differ only by case or padding do not collide."""
    return _PRODUCT_COLUMN_PREFIX + re.sub(
        r"[^0-9a-z]", lambda match: "%" + match[0].encode().hex("%"), code
    )
