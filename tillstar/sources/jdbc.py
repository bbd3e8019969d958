"""Transfer warehouse tables to and from a relational database over JDBC.

Connection settings come from the Spark configuration (``spark.tillstar.jdbc.url``, ``.user``,
``.password``, ``.driver``), never from code. Writes go out in batches from every partition in
parallel (``batchsize``, ``numPartitions``); reads are split into parallel range queries on a numeric
key (``partitionColumn`` with bounds taken from the key's minimum and maximum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONF_PREFIX = "spark.tillstar.jdbc."


def connection_options(spark: SparkSession, url: str | None = None) -> dict[str, str]:
    """JDBC options from the session configuration; ``url`` overrides the configured one."""
    opts = {}
    for key in ("url", "user", "password", "driver"):
        value = spark.conf.get(CONF_PREFIX + key, None)
        if value:
            opts[key] = value
    if url:
        opts["url"] = url
    if "url" not in opts:
        raise ValueError(f"no JDBC url: set {CONF_PREFIX}url")
    return opts


def write_table(
    df: DataFrame,
    table: str,
    options: dict[str, str],
    mode: str = "overwrite",
    batch_size: int = 1000,
    partitions: int | None = None,
    truncate: bool = True,
) -> None:
    """Write ``df`` to ``table`` in batches, one connection per task; ``partitions`` limits the connections."""
    (
        (df.coalesce(partitions) if partitions else df)
        .write.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
        .mode(mode)
        .save()
    )


def read_table(
    spark: SparkSession,
    table: str,
    options: dict[str, str],
    partition_column: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` the read is split into range queries."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column:
        bounds = (
            spark.read.format("jdbc")
            .options(**options)
            .option("query", f'SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM {table}')
            .load()
            .first()
        )
        lo, hi = bounds[0], bounds[1]
        if lo is not None and hi is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(int(lo)))
                .option("upperBound", str(int(hi) + 1))
                .option("numPartitions", str(partitions))
            )
    return reader.load()


def round_trip(
    tables: dict[str, tuple[DataFrame, str]], options: dict[str, str], prefix: str = ""
) -> DataFrame:
    """Write each table, read it back in parallel and compare: rows written, read, and equality."""
    spark = next(iter(tables.values()))[0].sparkSession
    rows = []
    for name, (df, key) in tables.items():
        target = f"{prefix}{name}".upper()
        write_table(df, target, options)
        back = read_table(spark, target, options, partition_column=key)
        back = back.select([F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in df.columns])
        cols = df.columns
        written = df.count()
        read = back.count()
        same = (
            df.select(*cols).exceptAll(back.select(*[F.col(c).cast(df.schema[c].dataType) for c in cols])).limit(1).count() == 0
            and written == read
        )
        rows.append((name, target, written, read, same))
    return spark.createDataFrame(rows, "table_name string, target string, rows_written bigint, rows_read bigint, identical boolean")
