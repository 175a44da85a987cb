"""Text-line sources: ``sensorId,count`` lines from a socket or landing files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# A count: an optional sign and ASCII digits, with nothing after them, not even a line break.
_COUNT = r"^[+-]?[0-9]+\z"


def read_lines_stream(
    spark: SparkSession, folder: str | None = None, host: str | None = None, port: int | None = None
) -> DataFrame:
    """Lines as a stream with a ``value`` column: from text files landing in
    ``folder`` (replayable, so it survives restarts), or from a socket."""
    if folder is not None:
        return spark.readStream.text(folder)
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def sensor_id_of(line: Column) -> Column:
    return F.get(_fields(line), 0)


def sensor_count_of(line: Column) -> Column:
    """The count field when the line parses, else null.

    Splitting at commas and dropping trailing empty fields leaves at least two
    fields exactly when the second field is non-empty; the count must be an
    optional sign followed by ASCII digits and fit a 32-bit int."""
    second = F.get(_fields(line), 1)
    return F.when(second.rlike(_COUNT), second.try_cast("int"))


def parse_sensor_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``sensor_id``, ``count`` (both null when rejected) and ``rejected``."""
    cnt = sensor_count_of(F.col(line))
    ok = cnt.isNotNull()
    return lines.select(
        "*",
        F.when(ok, sensor_id_of(F.col(line))).alias("sensor_id"),
        cnt.alias("count"),
        (~ok).alias("rejected"),
    )


def sensor_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Only the lines that parse."""
    return parse_sensor_lines(lines, line).where(~F.col("rejected")).drop("rejected")


def reject_reason(line: Column) -> Column:
    """Why a line does not parse: ``too_few_fields``, ``bad_count`` or ``overflow``; null when it does."""
    number = F.get(_fields(line), 1).rlike(_COUNT)
    return (
        F.when(line.rlike(r"^[^,]*,*\z"), "too_few_fields")
        .when(~number, "bad_count")
        .when(sensor_count_of(line).isNull(), "overflow")
    )


def sensor_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """The quarantine: lines that do not parse, with their ``seq`` and text."""
    return parse_sensor_lines(lines, line).where(F.col("rejected")).select("seq", line)
