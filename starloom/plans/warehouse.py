"""One consistent view of every layer of the sales warehouse.

``SalesWarehouse`` reads the six extracts (or already written silver tables)
and exposes silver, gold and report DataFrames lazily.  The two dimensions are
built once per object: their surrogate keys are checkpointed, so the fact, the
reports and every query on one object share one numbering.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import gold
from starloom.plans.silver import SILVER_JOBS
from starloom.session import checkpoint_dir
from starloom.sources.tables import read_extract, read_table


def default_as_of(as_of: dt.date | str | None) -> dt.date:
    """The run date unless a date is given (as a date or ISO text)."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


class SalesWarehouse:
    """Lazy bronze, silver and gold DataFrames over one snapshot of the extracts.

    ``source_dir`` holds the delivered extracts; when ``silver_root`` is given,
    bronze and silver tables are read from ``<silver_root>/bronze`` and
    ``<silver_root>/silver`` instead of being derived on the fly, and when
    ``gold_root`` is given the gold tables are read from ``<gold_root>/gold``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        as_of: dt.date | str | None = None,
        loaded_at: dt.datetime | None = None,
        silver_root: str | None = None,
        gold_root: str | None = None,
    ) -> None:
        if source_dir is None and silver_root is None:
            raise ValueError("give the extracts folder or a warehouse root with silver tables")
        self.spark = spark
        self.source_dir = source_dir
        self.silver_root = silver_root
        self.gold_root = gold_root
        self.as_of = default_as_of(as_of)
        self.loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
        self.dimension_rows: dict[str, int] = {}

    def raw(self, name: str) -> DataFrame:
        """A delivered extract with its declared schema."""
        if self.source_dir is None:
            return read_table(self.spark, self.silver_root, "bronze", name)
        return read_extract(self.spark, self.source_dir, name)

    def silver(self, name: str) -> DataFrame:
        """A cleansed table, computed from the extract or read from the silver layer."""
        if self.silver_root is not None:
            return read_table(self.spark, self.silver_root, "silver", name)
        return SILVER_JOBS[name](self.raw(name), self.as_of, self.loaded_at)

    @property
    def customers(self) -> DataFrame:
        return self.silver("crm_cust_info")

    @cached_property
    def products(self) -> DataFrame:
        return self.silver("crm_prd_info")

    @property
    def sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.silver("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.silver("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.silver("erp_px_cat_g1v2")

    @cached_property
    def dim_customers(self) -> DataFrame:
        if self.gold_root is not None:
            return read_table(self.spark, self.gold_root, "gold", "dim_customers")
        dim, self.dimension_rows["dim_customers"] = gold.customer_dimension(
            self.customers, self.demographics, self.locations
        )
        return dim

    @cached_property
    def dim_products(self) -> DataFrame:
        if self.gold_root is not None:
            return read_table(self.spark, self.gold_root, "gold", "dim_products")
        dim, self.dimension_rows["dim_products"] = gold.product_dimension(self.products, self.categories)
        return dim

    def prepare_dimensions(self) -> None:
        """Build both dimensions as concurrent Spark jobs (each numbers its keys with a checkpoint)."""
        if self.gold_root is not None:
            return
        checkpoint_dir(self.spark)
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda name: getattr(self, name), ["dim_customers", "dim_products"]))

    @cached_property
    def fact_sales(self) -> DataFrame:
        if self.gold_root is not None:
            return read_table(self.spark, self.gold_root, "gold", "fact_sales")
        self.prepare_dimensions()
        return gold.fact_sales(
            self.sales,
            self.dim_products,
            self.dim_customers,
            self.dimension_rows.get("dim_products"),
            self.dimension_rows.get("dim_customers"),
        )

    @cached_property
    def report_customers(self) -> DataFrame:
        if self.gold_root is not None:
            return read_table(self.spark, self.gold_root, "gold", "report_customers")
        return gold.report_customers(self.fact_sales, self.dim_customers, self.as_of)

    @cached_property
    def report_products(self) -> DataFrame:
        if self.gold_root is not None:
            return read_table(self.spark, self.gold_root, "gold", "report_products")
        return gold.report_products(self.fact_sales, self.dim_products, self.as_of)

    def gold(self, name: str) -> DataFrame:
        return getattr(self, name)


GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales", "report_customers", "report_products"]
