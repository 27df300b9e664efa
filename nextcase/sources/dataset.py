"""Load the standard tables, each stored as ``<name>.parquet``, and map them to internal column names."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextcase.functions.columns import finite
from nextcase.operators.catalog import CATALOG_COLUMNS
from nextcase.operators.model import FactorModel
from nextcase.operators.ratings import (
    MARKET,
    PER_MARKET_MAPPING,
    SINGLE_MARKET_MAPPING,
    Roles,
    apply_column_mapping,
    spool_cells,
    sum_cells,
    prepare_training_ratings,
)
from nextcase.session import new_work_folder
from nextcase.sources.object_store import ObjectStore

_STORE = "tdlinx_store_cd string"
_PRODUCT = "master_pkg_sku_cd string"
_VECTOR = "features array<float>"

# Sales tables are omitted: the caller names their columns, which are validated when the column mapping is applied.
SCHEMAS = {
    "product_info": ", ".join(f"{name} string" for name in CATALOG_COLUMNS),
    "catalog_files": "object_key string, body binary",
    "extract_files": "object_key string, uploaded_at timestamp_ntz, body string",
    "depletion_lines": (
        f"line_id long, mkt_cd string, {_STORE}, {_PRODUCT}, qty double, "
        "delivered_at timestamp_ntz, reported_at timestamp_ntz"
    ),
    "store_requests": f"request_id long, mkt_cd string, {_STORE}, top_n int, requested_at timestamp_ntz",
    "store_factors": f"mkt_cd string, {_STORE}, {_VECTOR}",
    "product_factors": f"mkt_cd string, {_PRODUCT}, {_VECTOR}",
    "trial_store_factors": f"param_id long, repeat_no long, {_STORE}, {_VECTOR}",
    "trial_product_factors": f"param_id long, repeat_no long, {_PRODUCT}, {_VECTOR}",
}

_COLUMN_ALIASES = {
    **{name: alias for alias, name in PER_MARKET_MAPPING.codes.items()},
    **CATALOG_COLUMNS,
}


def with_short_names(df: DataFrame) -> DataFrame:
    """Rename the warehouse's code columns to ``market``, ``store``, ``product`` and so on."""
    return df.withColumnsRenamed(_COLUMN_ALIASES)


def as_lines(df: DataFrame) -> DataFrame:
    """Convert batch or streaming ``depletion_lines`` rows to the schema the delivery operators expect."""
    return with_short_names(df).withColumn("quantity", finite(col("qty"))).drop("qty")


class Sales:
    """A sales table with accessors for each preprocessing stage."""

    def __init__(self, raw_df: DataFrame, column_mapping: Roles):
        self.raw = raw_df
        self.roles = column_mapping

    def last_year(self) -> "Sales":
        """Return the same table mapped to the prior-year quantity column."""
        return Sales(self.raw, replace(self.roles, quantity="l90_ly_qty"))

    def rows(self) -> DataFrame:
        """Return the unaggregated sales rows with the column mapping applied."""
        return apply_column_mapping(self.raw, self.roles)

    def cells(self) -> DataFrame:
        """Aggregate to one row per store and product, with the raw sum of cases as the rating."""
        return sum_cells(self.rows(), MARKET if self.roles.market else ())

    def stored_cells(self) -> DataFrame:
        """Materialize `cells` for jobs that read the result more than once."""
        return spool_cells(self.cells())

    def ratings(self) -> DataFrame:
        """Return cleaned store-product ratings for training."""
        return prepare_training_ratings(self.raw, self.roles)


class Dataset:
    """Lazy access to the tables in one directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def market_sales(self) -> Sales:
        """Return the 90-day sales totals for all markets except the home market."""
        return Sales(self.table("depletions"), PER_MARKET_MAPPING)

    def home_sales(self) -> Sales:
        """Return the home market's 90-day sales totals, which have no market column."""
        return Sales(self.table("home_depletions"), SINGLE_MARKET_MAPPING)

    def lines(self) -> DataFrame:
        """Return the individual delivery lines, including duplicates."""
        return as_lines(self.table("depletion_lines"))

    def requests(self) -> DataFrame:
        """Return the deduplicated requests from the sales force."""
        return (
            with_short_names(self.table("store_requests"))
            .drop("requested_at")
            .distinct()
        )

    def catalog(self) -> DataFrame:
        """Return the product catalog most recently loaded into the warehouse."""
        return with_short_names(self.table("product_info"))

    def models(self) -> FactorModel:
        """Return the production models, keyed by market."""
        return self._model("store_factors", "product_factors", MARKET)

    def trial_fits(self) -> FactorModel:
        """Return the models saved from a home-market hyperparameter search, keyed by candidate and repeat."""
        return self._model(
            "trial_store_factors", "trial_product_factors", ("param_id", "repeat_no")
        )

    def restore_files(self, archive_table: str) -> str:
        """Extract a table of archived files into a new shared directory and return its path."""
        output_dir = new_work_folder(self.spark, archive_table)
        ObjectStore(self.spark, output_dir).restore(self.table(archive_table))
        return output_dir

    def _model(
        self, store_table: str, product_table: str, by: tuple[str, ...]
    ) -> FactorModel:
        return FactorModel(
            with_short_names(self.table(store_table)),
            with_short_names(self.table(product_table)),
            by,
        )
