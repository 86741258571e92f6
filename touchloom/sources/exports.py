"""Read CRM email, task and phone call exports into a single activities DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.sources import files

FORMATS = ("parquet", "orc", "json")
REQUIRED_COLUMNS = ("subject", "regardingobjectid", "description")


def read_exports(
    spark: SparkSession, locations: Mapping[str, str], file_format: str = "parquet"
) -> DataFrame:
    """Read each channel's export in ``locations`` with its declared schema and union the results.

    Undeclared columns are ignored and missing optional columns are null.
    """
    exports = {}
    for channel, location in locations.items():
        _validate_export(spark, location, file_format)
        schema = schemas.EXPORTS[channel]
        if file_format == "json":
            exports[channel] = files.read_json(spark, location, schema)
        else:
            exports[channel] = (
                spark.read.format(file_format).schema(schema).load(location)
            )
    return union_exports(exports)


def watch_exports(
    spark: SparkSession,
    locations: Mapping[str, str],
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Like :func:`read_exports`, but return a streaming DataFrame that picks up new files."""
    exports = {}
    for channel, location in locations.items():
        if any(files.list_names_descending(spark, location, "[^_.]*")):
            _validate_export(spark, location, file_format)
        schema = schemas.EXPORTS[channel]
        exports[channel] = files.watch(spark, location, schema, file_format, max_files)
    return union_exports(exports)


def union_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exports by name, adding ``channel`` and filling missing columns with null."""
    for channel, export in exports.items():
        schemas.require_columns(
            f"The {channel} export", export.columns, REQUIRED_COLUMNS
        )
    tagged_dfs = (
        df.select(F.lit(name).alias("channel"), "*") for name, df in exports.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def _validate_export(spark: SparkSession, location: str, file_format: str) -> None:
    """Check the files for required columns, since a declared schema reads missing ones as null."""
    if file_format not in FORMATS:
        raise ValueError(f"Exports come in one of {FORMATS}, not {file_format!r}")
    if file_format == "json":
        # JSON has no header. Each check stops at the first line with the key, avoiding a full scan.
        keys_df = spark.read.text(location).select(
            F.json_object_keys("value").alias("keys")
        )
        if keys_df.isEmpty():
            return
        matches = {
            name: keys_df.filter(F.array_contains("keys", name))
            for name in REQUIRED_COLUMNS
        }
        columns = [name for name, df in matches.items() if not df.isEmpty()]
    else:
        columns = spark.read.format(file_format).load(location).columns
    schemas.require_columns(location, columns, REQUIRED_COLUMNS)
