"""The raw tables as declared sources: reports read them by name.

A declaration lists the columns that reports rely on, with their types.
Declaring checks them against the files, so a missing table or column stops a
job before it starts and says what is missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millrace.sources.tables import existing_table, table_path

SOURCES = {
    "shop_orders": "orderid bigint, orderdate date, customerid bigint, netamount decimal(12,2), loaded_at timestamp_ntz",
    "shop_customers": "customerid bigint, country string, creditcard string",
    "card_updates": "update_id bigint, customerid bigint, creditcard string, updated_at timestamp_ntz",
    "world_country": "code string, name string, continent string, population bigint",
    "world_city": "id bigint, name string, countrycode string, population bigint",
    "world_language": "countrycode string, language string, percentage decimal(4,1)",
    "phone_specs": "row_no bigint, phone_id bigint, price_range int",
    "phone_catalog": "row_no bigint, id bigint",
    "price_bands": "range_id int, min_price int, max_price int",
}


class SourceError(ValueError):
    """A declared source is not as declared."""


def declare_sources(spark: SparkSession, base_dir: str, names: Iterable[str], sources: dict[str, str] = SOURCES) -> None:
    """Make the named sources readable with ``spark.table(name)`` and in SQL, with their declared columns."""
    for name in names:
        if name not in sources:
            raise SourceError(f"source {name} is not declared")
        table = existing_table(spark, table_path(base_dir, name))
        if table is None:
            raise SourceError(f"source {name} has no table in {base_dir}")
        found = {field.name: field.dataType for field in table.schema}
        for field in StructType.fromDDL(sources[name]):
            if field.name not in found:
                raise SourceError(f"source {name} has no column {field.name}")
            if found[field.name] != field.dataType:
                raise SourceError(f"column {name}.{field.name} is {found[field.name].simpleString()}, not {field.dataType.simpleString()}")
        table.select(*StructType.fromDDL(sources[name]).names).createOrReplaceTempView(name)
