"""Test DataFrame builders, row assertions and naive reference implementations of the numerical routines."""

import csv
import io
import math
import tracemalloc
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextcase.functions.least_squares import init_factors
from nextcase.operators.model import FactorModel
from nextcase.operators.parameters import Params
from nextcase.operators.ratings import Roles, apply_column_mapping
from nextcase.session import session_settings


def make_df(spark, schema: str, rows):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_ratings_df(spark, rows):
    """Build a ratings DataFrame from (store, product, quantity) rows."""
    return apply_column_mapping(
        make_df(spark, "s string, p string, q double", rows), Roles("s", "p", "q")
    )


def collect_sorted(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def override_settings(spark, overrides):
    """Temporarily override limits, or Spark settings by name, within a ``with`` block."""
    return session_settings(
        spark,
        {
            getattr(setting, "key", setting): value
            for setting, value in overrides.items()
        },
    )


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def watch(target, method_name: str, fail_on_call: int | None = None):
    """Spy on a method's positional arguments, raising `SimulatedCrash` in place of call number ``fail_on_call``."""
    original, calls = getattr(target, method_name), []

    def spy(*args, **kwargs):
        calls.append(args)
        if len(calls) == fail_on_call:
            raise SimulatedCrash("stopped")
        return original(*args, **kwargs)

    with patch.object(target, method_name, spy):
        yield calls


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, query: str):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def catalog_records(folder: str):
    """Yield the well-formed records of the archived catalog files, parsed with Python's CSV reader."""
    for key, body in run_sql(folder, "SELECT object_key, body FROM catalog_files")[1]:
        _, *records = csv.reader(io.StringIO(body.decode("latin-1"), newline=""))
        yield from (
            (key, *(field or None for field in record))
            for record in records
            if len(record) == 4
        )


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the ``expected`` rows in any order, comparing floats within ``tolerance``."""
    actual, expected = list(
        zip(*(column.to_pylist() for column in df.toArrow().columns))
    ), list(map(tuple, expected))
    assert len(actual) == len(expected)
    actual, expected = (
        sorted(rows, key=_sort_key)
        for rows in _drop_hash_matches(actual, expected, tolerance)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right, tolerance)
    ]
    assert mismatches[:3] == []


def _drop_hash_matches(actual, expected, tolerance):
    """Return each side's unmatched rows after matching by hash, which is much faster than sorting all rows."""

    def hash_key(row) -> str:
        return repr(
            [
                (
                    value // tolerance
                    if type(value) is float and math.isfinite(value)
                    else value
                )
                for value in row
            ]
        )

    expected_by_key, unmatched = defaultdict(list), []
    for row in expected:
        expected_by_key[hash_key(row)].append(row)
    for row in actual:
        if bucket := expected_by_key[hash_key(row)]:
            bucket.pop()
        else:
            unmatched.append(row)
    return unmatched, [row for bucket in expected_by_key.values() for row in bucket]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 5))
    return (0, 0) if value is None else (2, value)


def _is_close(left, right, tolerance) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return (
            math.isnan(left)
            and math.isnan(right)
            or math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        )
    return left == right


def make_code(index: int) -> str:
    """Zero-pad a matrix row or column index so that the codes sort in index order."""
    return f"{index:05d}"


def random_ratings(
    num_stores: int, num_products: int, seed: int = 0, density: float = 0.3
) -> np.ndarray:
    """Generate a dense ratings matrix with row and column 0 empty, and row and column 1 otherwise fully rated."""
    rng = np.random.default_rng(seed)
    is_rated = rng.random((num_stores, num_products)) < density
    is_rated[1], is_rated[:, 1] = True, True
    is_rated[0], is_rated[:, 0] = False, False
    return rng.uniform(0.05, 4, (num_stores, num_products)) * is_rated


def make_cells_df(spark, matrix: np.ndarray):
    """Build a DataFrame of the non-zero cells, plus zeros in the first row and column so that every code appears."""
    rows = [
        (make_code(s), make_code(p), float(r))
        for (s, p), r in np.ndenumerate(matrix)
        if r or not s or not p
    ]
    return make_df(spark, "store string, product string, rating double", rows)


def make_vectors_df(spark, id_col: str, matrix: np.ndarray):
    rows = [(make_code(index), vector.tolist()) for index, vector in enumerate(matrix)]
    return make_df(spark, f"{id_col} string, features array<double>", rows)


def make_model(spark, stores: np.ndarray, products: np.ndarray) -> FactorModel:
    return FactorModel(
        make_vectors_df(spark, "store", stores),
        make_vectors_df(spark, "product", products),
    )


def collect_matrix(vectors, id_col: str) -> np.ndarray:
    return np.array(
        [features for _, features in collect_sorted(vectors, id_col, "features")]
    )


def compute_score_matrix(model: FactorModel) -> np.ndarray:
    return (
        collect_matrix(model.stores, "store")
        @ collect_matrix(model.products, "product").T
    )


def to_dense(rows) -> tuple[list, list, np.ndarray]:
    """Pivot (store, product, value) rows, returning the sorted stores, sorted products and dense matrix."""
    stores, products = (sorted({row[axis] for row in rows}) for axis in (0, 1))
    store_index, product_index = (
        {code: index for index, code in enumerate(codes)}
        for codes in (stores, products)
    )
    matrix = np.zeros((len(stores), len(products)))
    for store, product, value in rows:
        matrix[store_index[store], product_index[product]] = value
    return stores, products, matrix


def least_squares_rows(ratings: np.ndarray, fixed: np.ndarray, params) -> np.ndarray:
    """Solve for each row's factor vector by weighted ridge regression over all columns."""
    penalty = params.regularization * np.eye(fixed.shape[1])
    weights = np.where(ratings > 0, params.alpha * ratings, 1.0)
    return np.array(
        [
            np.linalg.solve(fixed.T * w @ fixed + penalty, fixed.T * w @ (row > 0))
            for row, w in zip(ratings, weights)
        ]
    )


def dense_als_iterations(ratings: np.ndarray, products: np.ndarray, params):
    """Yield the store vectors, product vectors and loss after each ALS iteration."""
    weights = np.where(ratings > 0, params.alpha * ratings, 1.0)
    for _ in range(params.iterations):
        stores = least_squares_rows(ratings, products, params)
        products = least_squares_rows(ratings.T, stores, params)
        penalty = params.regularization * ((stores**2).sum() + (products**2).sum())
        yield stores, products, (
            weights * ((ratings > 0) - stores @ products.T) ** 2
        ).sum() + penalty


def dense_fit_scores(
    products, ratings: np.ndarray, params=Params(), repeat_no: int = 0
) -> np.ndarray:
    """Return the scores of a dense ALS fit, initialized with the same random vectors as a fit with seed 0."""
    initial_vectors = init_factors(
        np.array(products, dtype=object), params.factors, seed=0, repeat_no=repeat_no
    )
    *_, (_, product_vectors, _) = dense_als_iterations(ratings, initial_vectors, params)
    return least_squares_rows(ratings, product_vectors, params) @ product_vectors.T


def root_mean_square(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(values**2)))
