"""Initialize the input tables, either empty or migrated from legacy per-zone monitoring data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.sources.filesystem import HadoopPath
from keyturn.sources.inputs import input_path, read_input
from keyturn.sources.schemas import INPUT_TABLE_SCHEMAS
from keyturn.sources.settings_files import (
    read_nameservers,
    read_zones,
    zone_id_from_path,
)

DATABASE_TABLES = ("measurements", "measurement_data", "excluded_vps")


def init_inputs(
    spark: SparkSession, data_dir: str, *, zone_folders: str | None = None
) -> DataFrame:
    """Create any input tables missing from ``data_dir``, and return the row count of every table.

    New tables are empty unless ``zone_folders`` contains a ``<zone id>/config.ini`` for each zone. In that case,
    zones and name servers are loaded from those files. The registry, stored results and exclusions are loaded from any
    ``<table>.csv`` in the same folders, as exported from a zone's database by ``sqlite3 -csv -header``.
    """
    legacy_tables = _read_legacy_tables(spark, zone_folders) if zone_folders else {}
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        source_df = (
            legacy_tables[name] if name in legacy_tables else spark.range(0).to(schema)
        )
        typed_df = source_df.select(
            *(F.col(field.name).try_cast(field.dataType) for field in schema)
        )
        typed_df.write.mode("ignore").parquet(input_path(data_dir, name))
    row_counts = (
        read_input(spark, data_dir, name).select(F.lit(name), F.count("*"))
        for name in INPUT_TABLE_SCHEMAS
    )
    return reduce(DataFrame.union, row_counts).toDF("table", "rows")


def _read_legacy_tables(spark: SparkSession, zone_folders: str) -> dict[str, DataFrame]:
    tables = {
        "zones": read_zones(spark, zone_folders),
        "nameservers": read_nameservers(spark, zone_folders),
    }
    for name in DATABASE_TABLES:
        if HadoopPath(spark, zone_folders).matches(f"*/{name}.csv"):
            csv_df = spark.read.csv(
                f"{zone_folders}/*/{name}.csv",
                header=True,
                escape='"',
                enforceSchema=False,
            )
            if csv_df.columns:
                tables[name] = csv_df.withColumn("zone_id", zone_id_from_path())
    return tables
