import pytest

from lakeshore.plans import weather
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (weather.city_max_temperature, weather.CITY_MAX_TEMPERATURE_SQL),
    (weather.yearly_max_temperature, weather.YEARLY_MAX_TEMPERATURE_SQL),
    (weather.mean_temperature_by_zip, weather.MEAN_TEMPERATURE_BY_ZIP_SQL),
    (weather.weather_lines_parse, weather.WEATHER_LINES_PARSE_SQL),
    (weather.shared_scan_reports, weather.SHARED_SCAN_REPORTS_SQL),
    (weather.observe_load_counters, weather.OBSERVE_LOAD_COUNTERS_SQL),
    (weather.zip_temperature_spread, weather.ZIP_TEMPERATURE_SPREAD_SQL),
    (weather.singleton_zips, weather.SINGLETON_ZIPS_SQL),
    (weather.weather_quarantine, weather.WEATHER_QUARANTINE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_weather_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_city_max_broadcasts_the_lookup(spark, data_dir):
    plan = weather.city_max_temperature(spark, data_dir)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_parse_reasons(spark):
    # Made-up lines covering each rejection reason.
    rows = [("f", 1, "2015-03-01,012345,17"), ("f", 2, ""), ("f", 3, "2015-02-30,012345,1"),
            ("f", 4, "2015-03-01,12345,1"), ("f", 5, "2015-03-01,012345,NA"),
            ("f", 6, "2015-03-01,012345,-999"), ("f", 7, " 2015-03-01 , 012345 ,\t-5\r"),
            ("f", 8, "2015/03/01,012345,3"), ("f", 9, "2015-03-01,012345,17.0"),
            ("f", 10, "2015-03-01,012345"), ("f", 11, "date,zip,temp")]
    from lakeshore.sources.weather_lines import parse_weather_lines
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: (r.valid, r.reason, r.temp, r.zip)
           for r in parse_weather_lines(df).collect()}
    assert got[1] == (True, None, 17, "012345")
    assert got[7] == (True, None, -5, "012345")
    assert got[2][1] == "blank line"
    assert got[3][1] == "bad date"
    assert got[4][1] == "bad zip"
    assert got[5][1] == "bad temperature"
    assert got[6][1] == "temperature out of range"
    assert got[8][1] == "bad date"
    assert got[9][1] == "bad temperature"
    assert got[10][1] == "field count"
    assert got[11][1] == "bad date"
