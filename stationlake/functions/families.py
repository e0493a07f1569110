"""Parameter families and the scheduler's task names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEATHER = "METEO"
POLLUTANT = "CONTAMINANTE"

# Parameter codes of each family, in the export's column order.
POLLUTANT_PARAMETERS = ["PM10", "PM25", "NO2", "O3", "SO2", "CO", "CO2"]
WEATHER_PARAMETERS = ["R", "DD", "VV", "TMP", "PRB", "HR"]

FAMILY_PARAMETERS = {WEATHER: WEATHER_PARAMETERS, POLLUTANT: POLLUTANT_PARAMETERS}

# Scheduler task of each family; the weather task runs first in a monthly run.
WEATHER_TASK = "web_scrapers.scraper_meteo"
POLLUTANT_TASK = "web_scrapers.scraper_contaminante"
TASK_FAMILY = {WEATHER_TASK: WEATHER, POLLUTANT_TASK: POLLUTANT}

PARAMETER_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType(), False),
        T.StructField("parameter", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
    ]
)


def family_parameter_list(family: Column) -> Column:
    """The ordered parameter list a request family selects.

    ``family`` must already be upper-cased. Only ``CONTAMINANTE`` selects the
    pollutant list; any other name, unknown ones included, selects weather.
    """
    pollutants = F.array(*[F.lit(p) for p in POLLUTANT_PARAMETERS])
    weather = F.array(*[F.lit(p) for p in WEATHER_PARAMETERS])
    return F.when(family == F.lit(POLLUTANT), pollutants).otherwise(weather)


def selects_pollutants(family: Column) -> Column:
    """Whether a request family selects the pollutant list; see :func:`family_parameter_list`."""
    return F.coalesce(family == F.lit(POLLUTANT), F.lit(False))


def is_pollutant(parameter: Column) -> Column:
    """Whether a parameter is in the pollutant list: false in the weather list, null in neither."""
    return F.when(parameter.isin(POLLUTANT_PARAMETERS), F.lit(True)).when(
        parameter.isin(WEATHER_PARAMETERS), F.lit(False)
    )


def task_family(task_id: Column) -> Column:
    """Family landed by a scheduler task, null for other tasks."""
    return (
        F.when(task_id == F.lit(WEATHER_TASK), F.lit(WEATHER))
        .when(task_id == F.lit(POLLUTANT_TASK), F.lit(POLLUTANT))
    )


def parameter_dimension(spark: SparkSession, codes: DataFrame | None = None) -> DataFrame:
    """The 13-row ``family, parameter, position`` dimension.

    Built from a ``parameter_codes`` table when one is given (rows equal in
    ``parameter`` are copies and collapse to one), else from the fixed lists.
    """
    if codes is not None:
        return codes.select("family", "parameter", "position").dropDuplicates(["parameter"])
    rows = [
        (family, code, pos)
        for family, codes_ in FAMILY_PARAMETERS.items()
        for pos, code in enumerate(codes_)
    ]
    return spark.createDataFrame(rows, PARAMETER_SCHEMA)
