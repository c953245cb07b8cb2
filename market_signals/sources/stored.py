"""Read stored prices, news or features written by this library or by external tools."""

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_signals.columns import OHLCV
from market_signals.functions import with_columns
from market_signals.functions.time import MICROS_PER_DAY, epoch_day
from market_signals.operators.normalize import coerce_numbers, normalize_date
from market_signals.sources.datasets import Dataset

_NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


def read_dataset_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned ``Dataset`` if one exists, otherwise fall back to ``read_parquet``."""
    dataset = Dataset(spark, path)
    return dataset.read() if dataset.exists() else read_parquet(spark, path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet and convert the ``date`` column to a date, regardless of its stored type.

    Spark has no type for the nanosecond timestamps that pandas writes, so they are read as integers
    with no time zone conversion. An empty directory returns an empty DataFrame.
    """
    df = spark.read.schema(_infer_parquet_schema(spark, str(path))).parquet(str(path))
    if dict(df.dtypes)["date"] == "bigint":
        return with_columns(df, {"date": epoch_day("date", MICROS_PER_DAY * 1000)})
    return normalize_date(df, shift_to_utc=False)


def read_price_layouts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union several price datasets, adding each one's key in ``paths`` as the ``layout`` column."""
    layout_dfs = [
        coerce_numbers(read_dataset_or_parquet(spark, path)).select(
            "date", "ticker", *OHLCV, F.lit(layout).alias("layout")
        )
        for layout, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, layout_dfs)


def _infer_parquet_schema(spark: SparkSession, path: str) -> StructType | str:
    original_value = spark.conf.get(_NANOS_AS_LONG_CONF, None)
    spark.conf.set(_NANOS_AS_LONG_CONF, "true")
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return "date DATE, ticker STRING"
    finally:
        if original_value is None:
            spark.conf.unset(_NANOS_AS_LONG_CONF)
        else:
            spark.conf.set(_NANOS_AS_LONG_CONF, original_value)
