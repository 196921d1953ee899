"""Weather readings: parse raw CSV lines, then per-zip, per-city and per-year reports.

Readings arrive as raw headerless lines (``weather_lines``); zips map to cities through the
small, fixed ``zip_cities`` lookup. One zip holds a large share of the readings, so every
per-zip report is an aggregate with a map-side partial step, never a per-zip window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.aggregates import mergeable_stats, merge_stats
from lakeshore.session import reliable_checkpoint, work_path
from lakeshore.sources.tables import read_table
from lakeshore.sources.weather_lines import parse_weather_lines, valid_readings


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines").select("file_name", "line_no", "line")


# DuckDB form of the line validation, shared by the SQL statements of results below.
VALID_READINGS_SQL = r"""
WITH split_lines AS (
  SELECT file_name, line_no, string_split(line, ',') AS parts FROM weather_lines
), trimmed AS (
  SELECT file_name, line_no, len(parts) AS n,
         trim(parts[1], ' ' || chr(9) || chr(13)) AS d,
         trim(parts[2], ' ' || chr(9) || chr(13)) AS z,
         trim(parts[3], ' ' || chr(9) || chr(13)) AS t
  FROM split_lines
), typed AS (
  SELECT file_name, line_no, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS obs_date, z AS zip,
         TRY_CAST(t AS BIGINT) AS temp
  FROM trimmed
  WHERE n = 3 AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(z, '[0-9]{6}') AND regexp_full_match(t, '-?[0-9]+')
), valid_readings AS (
  SELECT file_name, line_no, obs_date, zip, CAST(temp AS INTEGER) AS temp FROM typed
  WHERE obs_date IS NOT NULL AND temp BETWEEN -90 AND 60
)
"""


def weather_lines_parse(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Load raw lines into typed readings; invalid lines go to a quarantine table.

    One scan parses every line; the parsed rows are written once, split into a readings
    folder and a quarantine folder by validity, and the readings are read back.
    """
    out = out_dir or work_path(spark, "weather_load")
    parsed = parse_weather_lines(_lines(spark, data_dir))
    loaded = (parsed.withColumn("part", F.when(F.col("valid"), "readings").otherwise("quarantine"))
              .select("part", "file_name", "line_no", "obs_date", "zip", "temp", "reason"))
    loaded.write.partitionBy("part").parquet(out)
    # With its schema given, a load without any valid line reads back as an empty table.
    return (spark.read.schema(loaded.schema).parquet(out).where(F.col("part") == "readings")
            .select("file_name", "line_no", "obs_date", "zip", "temp"))


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid weather lines with the reason each was rejected."""
    return (parse_weather_lines(_lines(spark, data_dir)).where(~F.col("valid"))
            .select("file_name", "line_no", "line", "reason"))


WEATHER_LINES_PARSE_SQL = VALID_READINGS_SQL + "SELECT * FROM valid_readings"

WEATHER_QUARANTINE_SQL = r"""
WITH parts AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p FROM weather_lines
), f AS (
  SELECT file_name, line_no, line, len(p) AS n,
         trim(p[1], ' ' || chr(9) || chr(13)) AS d, trim(p[2], ' ' || chr(9) || chr(13)) AS z,
         trim(p[3], ' ' || chr(9) || chr(13)) AS t
  FROM parts
), r AS (
  SELECT file_name, line_no, line, CASE
    WHEN trim(line, ' ' || chr(9) || chr(13)) = '' THEN 'blank line'
    WHEN n <> 3 THEN 'field count'
    WHEN NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(d, '%Y-%m-%d') IS NULL
      THEN 'bad date'
    WHEN NOT regexp_full_match(z, '[0-9]{6}') THEN 'bad zip'
    WHEN NOT regexp_full_match(t, '-?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL THEN 'bad temperature'
    WHEN TRY_CAST(t AS BIGINT) NOT BETWEEN -90 AND 60 THEN 'temperature out of range'
  END AS reason FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def yearly_max_temperature(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Highest valid reading of each calendar year, over all zips.

    The lines are loaded as in :func:`weather_lines_parse` (typed readings plus a
    quarantine of invalid lines with their reasons), and the yearly maxima are computed
    from the stored readings.
    """
    readings = weather_lines_parse(spark, data_dir, out_dir)
    return (readings.groupBy(F.year("obs_date").cast("int").alias("year"))
            .agg(F.max("temp").alias("max_temp")))


YEARLY_MAX_TEMPERATURE_SQL = VALID_READINGS_SQL + """
SELECT CAST(year(obs_date) AS INTEGER) AS year, max(temp) AS max_temp
FROM valid_readings GROUP BY 1
"""


def zip_cities_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(zip, city)`` pairs with the city trimmed; NULL cities dropped."""
    return (read_table(spark, data_dir, "zip_cities")
            .where(F.col("city").isNotNull())
            .select("zip", F.trim("city").alias("city")).distinct())


def city_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid temperature per zip, joined to the zip's city names.

    The per-zip maximum is a partial-then-final aggregate (the hot zip is combined
    map-side), and the lookup is a fixed table of about two thousand rows, so it is
    broadcast instead of shuffling the readings. Two zips of one city stay two rows.
    """
    per_zip = (valid_readings(_lines(spark, data_dir))
               .groupBy("zip").agg(F.max("temp").alias("max_temp")))
    cities = zip_cities_clean(spark, data_dir)
    return per_zip.join(F.broadcast(cities), "zip").select("zip", "city", "max_temp")


CITY_MAX_TEMPERATURE_SQL = VALID_READINGS_SQL + """
, cities AS (SELECT DISTINCT zip, trim(city) AS city FROM zip_cities WHERE city IS NOT NULL)
SELECT r.zip, c.city, max(r.temp) AS max_temp
FROM valid_readings r JOIN cities c ON r.zip = c.zip GROUP BY r.zip, c.city
"""


def mean_temperature_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip, mergeable (count, sum, min, max) states finished as a mean.

    States are built per input file and then merged, which gives the same result as one
    pass over all lines: the merge is associative and commutative.
    """
    readings = valid_readings(_lines(spark, data_dir))
    per_file = mergeable_stats(readings, ["file_name", "zip"], "temp")
    merged = merge_stats(per_file, ["zip"])
    return merged.select(
        "zip", F.col("n").alias("readings"), F.col("total").alias("sum_temp"),
        F.col("lo").alias("min_temp"), F.col("hi").alias("max_temp"),
        (F.col("total") / F.col("n")).alias("mean_temp"))


MEAN_TEMPERATURE_BY_ZIP_SQL = VALID_READINGS_SQL + """
SELECT zip, count(*) AS readings, CAST(sum(temp) AS BIGINT) AS sum_temp,
       min(temp) AS min_temp, max(temp) AS max_temp, sum(temp) / count(*) AS mean_temp
FROM valid_readings GROUP BY zip
"""


def shared_scan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, zip and month maxima from one parse of the lines.

    The parsed readings are checkpointed once (to the shared checkpoint folder, which
    survives executor loss) and all three reports read that one stored copy.
    """
    readings = valid_readings(_lines(spark, data_dir)).select("obs_date", "zip", "temp")
    shared = reliable_checkpoint(readings)

    def report(name: str, key) -> DataFrame:
        return (shared.groupBy(key.alias("group_key"))
                .agg(F.max("temp").alias("max_temp"), F.count(F.lit(1)).alias("readings"))
                .select(F.lit(name).alias("report"), "group_key", "max_temp", "readings"))

    return (report("year", F.year("obs_date").cast("string"))
            .unionByName(report("zip", F.col("zip")))
            .unionByName(report("month", F.date_format("obs_date", "yyyyMM"))))


SHARED_SCAN_REPORTS_SQL = VALID_READINGS_SQL + """
SELECT 'year' AS report, CAST(year(obs_date) AS VARCHAR) AS group_key, max(temp) AS max_temp,
       count(*) AS readings FROM valid_readings GROUP BY 2
UNION ALL
SELECT 'zip', zip, max(temp), count(*) FROM valid_readings GROUP BY 2
UNION ALL
SELECT 'month', strftime(obs_date, '%Y%m'), max(temp), count(*) FROM valid_readings GROUP BY 2
"""


def observe_load_counters(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Load the valid readings as a table and count lines during that same pass.

    The counters are gathered with ``DataFrame.observe``: they ride along the write job
    as named metrics, so no second pass over the lines is needed.
    """
    out = out_dir or work_path(spark, "weather_readings")
    parsed = parse_weather_lines(_lines(spark, data_dir))
    obs = Observation("weather_load")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.count_if(F.col("reason") == "blank line").alias("blank_lines"),
    )
    (observed.where("valid").select("file_name", "line_no", "obs_date", "zip", "temp")
     .write.parquet(out))
    counts = obs.get
    return spark.createDataFrame(
        [(counts["total_lines"], counts["valid_lines"], counts["invalid_lines"],
          counts["blank_lines"])],
        "total_lines bigint, valid_lines bigint, invalid_lines bigint, blank_lines bigint")


OBSERVE_LOAD_COUNTERS_SQL = VALID_READINGS_SQL + """
SELECT (SELECT count(*) FROM weather_lines) AS total_lines,
       (SELECT count(*) FROM valid_readings) AS valid_lines,
       (SELECT count(*) FROM weather_lines) - (SELECT count(*) FROM valid_readings) AS invalid_lines,
       (SELECT count(*) FROM weather_lines WHERE trim(line, ' ' || chr(9) || chr(13)) = '') AS blank_lines
"""


def zip_temperature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip, max minus min temperature through a user-defined create/combine/merge
    reducer: partial states per partition, then merged per zip."""
    from lakeshore.operators.udfs import reduce_by_key

    readings = valid_readings(_lines(spark, data_dir)).select("zip", "temp")
    spread = reduce_by_key(
        readings, "zip", "temp",
        create=lambda t: (t, t),
        combine=lambda s, t: (min(s[0], t), max(s[1], t)),
        merge=lambda a, b: (min(a[0], b[0]), max(a[1], b[1])),
        state_fields=[("min_temp", "int"), ("max_temp", "int")],
    )
    return spread.select("zip", "min_temp", "max_temp",
                         (F.col("max_temp") - F.col("min_temp")).alias("spread"))


ZIP_TEMPERATURE_SPREAD_SQL = VALID_READINGS_SQL + """
SELECT zip, min(temp) AS min_temp, max(temp) AS max_temp, max(temp) - min(temp) AS spread
FROM valid_readings GROUP BY zip
"""


def singleton_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zips that occur in exactly one ``zip_cities`` row, with that row's city."""
    return (read_table(spark, data_dir, "zip_cities").groupBy("zip")
            .agg(F.count(F.lit(1)).alias("n"), F.first("city").alias("city"))
            .where("n = 1").select("zip", "city"))


SINGLETON_ZIPS_SQL = """
SELECT zip, min(city) AS city FROM zip_cities GROUP BY zip HAVING count(*) = 1
"""
