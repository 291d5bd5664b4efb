"""Batch sources and sinks: the keyed store, CSV files, generated ranges.

The store is read through ``spark.read.format(...)`` with the format and its
options as parameters, so the same job reads Parquet files here and a
Cassandra table (``org.apache.spark.sql.cassandra`` with ``keyspace`` and
``table`` options) where that connector is installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.schemas import OBSERVATION

# Files are read as they come unless one task gets more rows than this; then the tasks get about so many each.
MOST_TASK_ROWS = 8_000_000
SPREAD_TASK_ROWS = 1_000_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def _filled(df: DataFrame) -> tuple[int, int, int]:
    """How many partitions hold rows, the rows of the largest one, and all rows.

    Of a Parquet file only the row counts are read.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = df.select(place.alias("place"))
    return tuple(rows.agg(F.count_if(F.col("place") == 0), F.coalesce(F.max("place") + 1, F.lit(0)), F.count("*")).first())


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks of bounded size when its rows arrive in fewer or larger ones.

    A row group of a Parquet file is read by one task, whatever the cluster
    size and however many parts the file is cut into; repartitioning lets the
    parsing that follows run in parallel.  Rows are hashed on a generated row
    id, which is unique, so even many copies of one row are dealt evenly, and
    which needs no sort (unlike a round-robin repartition).  Files whose rows
    already arrive in enough tasks, none of them very large, are returned
    unchanged and cost no shuffle.  A micro-batch does not tell where its rows
    are without being read, so it is always spread.  ``min_partitions``
    defaults to the context's default parallelism.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the layout to the server.
        return df
    if df.inputFiles():
        filled, largest, rows = _filled(df)
        if filled >= target and largest <= MOST_TASK_ROWS:
            return df
        target = max(target, 1 + rows // SPREAD_TASK_ROWS)
    else:
        target = max(target, partitions)
    tagged = df.withColumn("_spread", F.monotonically_increasing_id())
    return tagged.repartition(target, "_spread").drop("_spread")


def scan_table(
    spark: SparkSession,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read a whole table with the schema its source holds."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    return reader.load(path) if path is not None else reader.load()


def scan_typed_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    schema: T.StructType = OBSERVATION,
    fill_nulls: bool = False,
) -> DataFrame:
    """Chosen columns bound by name to a record schema, in record order.

    Only the chosen columns are selected, so the scan below reads no others.
    Values are cast to the record's types.  Nulls stay null, unless
    ``fill_nulls`` turns a null number into zero of its type, as binding a
    row to a record of primitive numbers does.
    """
    wanted = set(columns) if columns is not None else {f.name for f in schema.fields}
    fields = [f for f in schema.fields if f.name in wanted]
    missing = wanted - {f.name for f in fields}
    if missing:
        raise ValueError(f"columns not in the record: {sorted(missing)}")

    def bound(f: T.StructField):
        value = F.col(f.name).cast(f.dataType)
        if fill_nulls and isinstance(f.dataType, T.NumericType):
            value = F.coalesce(value, F.lit(0).cast(f.dataType))
        return value.alias(f.name)

    return df.select(*[bound(f) for f in fields])


def write_table(
    df: DataFrame,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
    path: str | None = None,
) -> None:
    """Write a table through any data source; format, options and mode are parameters."""
    writer = df.write.format(fmt).options(**dict(options or {})).mode(mode)
    if path is not None:
        writer.save(path)
    else:
        writer.save()


def write_clustered(
    df: DataFrame,
    path: str,
    partition_key: Sequence[str] = ("loc",),
    clustering_key: Sequence[str] = ("yyyy",),
    sort_rest: Sequence[str] = ("mm", "dd"),
    mode: str = "errorifexists",
    num_partitions: int | None = None,
) -> None:
    """Write a table laid out by its partition key and clustering key.

    Rows are range-partitioned on the keys and sorted within each file, so
    the rows of one partition key sit together, ordered by the clustering
    key, as a wide-row store keeps them.  Range partitioning (rather than
    hashing on the partition key) spreads a very large partition key over
    several consecutive files instead of one task, and no folder is made per
    key, whose count would grow with the data.  ``num_partitions`` fixes the
    number of files; by default it follows the shuffle partition setting,
    which adaptive execution may coalesce for small inputs.
    """
    order = [*partition_key, *clustering_key, *sort_rest]
    # The input position breaks ties, so that many copies of one row can
    # still be split over consecutive files.  The rows are kept, as finding the
    # ranges and writing them are two passes.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        tagged.repartitionByRange(num_partitions, *order, "_tie")
        if num_partitions
        else tagged.repartitionByRange(*order, "_tie")
    )
    try:
        ranged.sortWithinPartitions(*order, "_tie").drop("_tie").write.mode(mode).parquet(path)
    finally:
        tagged.unpersist()


def read_csv_infer(
    spark: SparkSession,
    path: str,
    trim_names: bool = True,
    options: Mapping[str, str] | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a headed CSV file, naming columns from the header and inferring types.

    ``types`` fixes the types of some columns, whose values say too little or
    mislead: digits that are a name, or a column without any value.

    Header names are stripped of blanks when ``trim_names`` is set; values are
    kept as they are.  Empty fields read as null; with a ``nullValue`` of their
    own in ``options``, quoted ones read as empty strings.  Inference costs an extra pass over the file, so
    production jobs should pass a schema instead.
    """
    reader = spark.read.options(**dict(options or {}))
    df = reader.csv(path, header=True, inferSchema=True)
    if types:
        columns = ", ".join(f"`{f.name}` {types.get(f.name.strip(), f.dataType.simpleString())}" for f in df.schema.fields)
        df = reader.csv(path, header=True, schema=columns)
    if trim_names:
        df = df.toDF(*[c.strip() for c in df.columns])
    return df


def source_literal(
    spark: SparkSession, rows: Iterable, schema: T.StructType | str
) -> DataFrame:
    """A table made from a list of rows or scalars and a schema."""
    return spark.createDataFrame(list(rows), schema)


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A small table of literal rows built inside the JVM.

    Meant for results computed on the driver from a bounded aggregate (a
    handful of coefficients, a few counts); no Python worker is started.
    An empty ``rows`` gives an empty table with the schema.
    """
    values = list(rows)
    if not values:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in values
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def source_range(spark: SparkSession, n: int, name: str = "id") -> DataFrame:
    """The integers 1 to ``n`` inclusive, generated in parallel."""
    return spark.range(1, n + 1).withColumnRenamed("id", name)
