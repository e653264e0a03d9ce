"""Generic table access: a data directory holds one table per name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File suffix of each supported on-disk format.
FORMAT_SUFFIX = {"parquet": ".parquet", "csv": ".txt", "json": ".json"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}{FORMAT_SUFFIX[fmt]}"


def table_exists(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> bool:
    """Whether a table is present, checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name, fmt))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one table.  CSV is read as text with a header and cast by name."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "json":
        df = spark.read.option("multiLine", True).json(path)
    else:
        df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def conform(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns, casting by name; absent columns are null.

    Casts are ``try_cast``: unreadable text becomes null instead of failing
    the job, and NaN text stays NaN so that callers can tell it apart.
    Columns named in ``keep`` follow unchanged.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source = F.col(field.name)
            current = df.schema[field.name].dataType
            if current == field.dataType:
                cols.append(source.alias(field.name))
            elif isinstance(field.dataType, (T.LongType, T.IntegerType)) and isinstance(
                current, T.StringType
            ):
                # Whole numbers written with a decimal point, like 3.0, parse.
                as_double = source.try_cast("double")
                whole = F.when(as_double == F.floor(as_double), as_double)
                cols.append(whole.try_cast(field.dataType).alias(field.name))
            else:
                cols.append(source.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.extend(F.col(name) for name in keep)
    return df.select(*cols)


def names_with_colons(reader: DataFrameReader, path: str) -> DataFrameReader:
    """``reader`` able to open local files with a colon in their name, when given the folder and a name filter.

    The checksummed local file system cannot open such names; the raw one can.
    """
    if not path.startswith(("/", "file:")):
        return reader
    raw = "org.apache.hadoop.fs.RawLocalFileSystem"
    return reader.option("fs.file.impl", raw).option("fs.file.impl.disable.cache", "true")


def file_name() -> Column:
    """Name of the file that a row was read from; Spark gives it as part of an address, with signs encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a table; CSV gets a header and no index column."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and time of change of every file below ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found
