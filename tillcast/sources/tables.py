"""Read the Parquet tables in a data folder using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from tillcast.schema import TABLE_SCHEMAS
from tillcast.sources.folders import Folder


def table_file_name(name: str) -> str:
    """Return a table's path relative to the data folder. It may be a single file or a folder of files."""
    return f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``tillcast.schema``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{table_file_name(name)}"
    )


def read_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``restaurants`` table, the input to most jobs."""
    return read_table(spark, data_dir, "restaurants")


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files_df = spark.read.load(
        f"{data_dir}/{table_file_name(name)}", "binaryFile", recursiveFileLookup=True
    )
    return (
        files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "empty"
    )


def get_cache_folder(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Folder:
    """Return the folder where artifacts fitted on the current version of ``restaurants`` are cached for later jobs.

    The folder is under ``model_dir`` if given, and under this Spark application's folder otherwise.
    """
    cache_root = (
        Folder(spark, str(model_dir))
        if model_dir
        else Folder.of_application(spark) / "models"
    )
    return (
        cache_root / f"restaurants-{get_table_version(spark, data_dir, 'restaurants')}"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only through a glob pattern, which also works for folders.
    return reader.parquet(f"{data_dir}/{{{table_file_name(name)}}}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame that needs no Python worker from a few in-memory rows, such as model coefficients."""
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=schema.names), schema
    )
