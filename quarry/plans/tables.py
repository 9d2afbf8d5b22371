"""Table-level utilities: column profiles and format conversion round trips."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.operators.compare import same_rows
from quarry.session import output_path, prepare
from quarry.sources.store import cluster_for_write
from quarry.sources.tables import read_table, schema

# ---------------------------------------------------------------- profile_columns


def profile_df(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, rows, nulls, distinct non-null values
    and min/max rendered as text.

    Distinct values are counted for each column on its own: counting them in one pass would
    repeat every row for every column. All else takes a single pass over the table.
    """
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"_nulls{i}"),
            F.min(c).cast("string").alias(f"_min{i}"),
            F.max(c).cast("string").alias(f"_max{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("bigint").alias("n_rows"),
            F.col(f"_nulls{i}").cast("bigint").alias("n_nulls"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    distinct = reduce(DataFrame.union, (
        df.select(F.col(f"`{f.name}`").alias("v")).distinct().agg(F.lit(i + 1).alias("position"), F.count("v").alias("n_distinct"))
        for i, f in enumerate(df.schema.fields)))
    return df.agg(*aggs).select(F.inline(rows)).join(F.broadcast(distinct), "position").select(
        "position", "column_name", "data_type", "n_rows", "n_nulls", "n_distinct", "min_value", "max_value")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return profile_df(read_table(spark, tables_dir, "customer"))


# ---------------------------------------------------------------- convert_format

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "allowNonNumericNumbers": "true",
    "ignoreNullFields": "false",
}


def _strings(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def write_csv(df: DataFrame, path: str) -> None:
    """Null is written as a backslash and N. So texts that begin with a backslash get
    another one in front, which ``read_csv`` takes away."""
    df = _strings(df, lambda c: F.concat(F.lit("\\"), c))
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    return _strings(spark.read.schema(declared).options(**CSV_OPTIONS).csv(path), lambda c: F.substr(c, F.lit(2)))


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    return spark.read.schema(declared).options(**JSON_OPTIONS).json(path)


def write_partitioned_parquet(df: DataFrame, path: str, by: str, spread: str | None = None) -> None:
    if spread:
        df = cluster_for_write(df, [by], spread)
    df.write.mode("errorifexists").partitionBy(by).parquet(path)


def convert_orders(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """Write orders as CSV with a header, JSON lines and Parquet partitioned by order
    year under ``target``; read every copy back with a declared schema and check it
    holds exactly the source rows (raises otherwise). Returns the Parquet copy."""
    src = orders.withColumn("order_year", F.year("o_orderdate").cast("int"))
    declared = StructType(schema("orders").fields + [
        StructType.fromDDL("order_year int").fields[0]])
    write_csv(src, f"{target}/csv")
    write_json(src, f"{target}/json")
    write_partitioned_parquet(src, f"{target}/parquet", "order_year", spread="o_orderkey")
    copies = {
        "csv": read_csv(spark, f"{target}/csv", declared),
        "json": read_json(spark, f"{target}/json", declared),
        "parquet": spark.read.schema(declared).parquet(f"{target}/parquet"),
    }
    for name, back in copies.items():
        if not same_rows(src, back.select(*src.columns)):
            raise ValueError(f"{name} copy of orders differs from the source")
    return copies["parquet"].select(*src.columns)


def convert_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return convert_orders(spark, read_table(spark, tables_dir, "orders"),
                          output_path(spark, "convert_format"))


PROFILE_COLUMNS_SQL = r"""
SELECT 1 AS position, 'c_custkey' AS column_name, 'bigint' AS data_type, count(*) AS n_rows,
       count(*) - count(c_custkey) AS n_nulls, count(DISTINCT c_custkey) AS n_distinct,
       CAST(min(c_custkey) AS VARCHAR) AS min_value, CAST(max(c_custkey) AS VARCHAR) AS max_value FROM customer
UNION ALL SELECT 2, 'c_name', 'string', count(*), count(*) - count(c_name), count(DISTINCT c_name),
       min(c_name), max(c_name) FROM customer
UNION ALL SELECT 3, 'c_nationkey', 'int', count(*), count(*) - count(c_nationkey), count(DISTINCT c_nationkey),
       CAST(min(c_nationkey) AS VARCHAR), CAST(max(c_nationkey) AS VARCHAR) FROM customer
UNION ALL SELECT 4, 'c_acctbal', 'double', count(*), count(*) - count(c_acctbal), count(DISTINCT c_acctbal),
       CAST(min(c_acctbal) AS VARCHAR), CAST(max(c_acctbal) AS VARCHAR) FROM customer
UNION ALL SELECT 5, 'c_mktsegment', 'string', count(*), count(*) - count(c_mktsegment), count(DISTINCT c_mktsegment),
       min(c_mktsegment), max(c_mktsegment) FROM customer
"""


CONVERT_FORMAT_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       CAST(year(o_orderdate) AS INT) AS order_year
FROM orders
"""
