"""Delivered text files of bars. All files and prices here are made up for the test."""

import datetime as dt
import tempfile
from equitylake.sources.schemas import BAR_FILES
from equitylake.warehouse import loaders as ld

PLAIN = "date,close,High , low,open,volume,adj close\r\n2024-01-02,2,3,1,1.5,1200.0,9\r\n\r\n2024-01-03 00:00:00,4,5,3,3.5,70,9\n2024-01-04,NaN,5,3,3.5,70,9\n2024-01-05,4,5"
TWO_LEVEL = "Price,Close,High,Low,Open,Volume\nTicker,AB,AB,AB,AB,AB\nDate,,,,,\n2024-01-03,40,50,30,35,700\n2024-01-08,4,5,3,3.5,n/a"
QUOTED = 'name,date,open,high,low,close,volume\n"Alpha, Beta","2024-01-09","1","2","0.5","1.5","10"'
JSON = '[{"Date":"2024-01-10T00:00:00.000","Open":1,"High":2.25,"LOW":0.5,"close":1.5,"volume":10,"x":null},{"date":"2024-01-11","open":null,"high":2,"low":1,"close":1,"volume":1}]'
CONTENTS = [("csv", PLAIN), ("csv", TWO_LEVEL), ("csv", QUOTED), ("json", JSON), ("json", JSON[:-30]), ("csv", "<html>later</html>"), ("csv", None), ("json", ""), ("json", "[]"), ("csv", "date,open,high,low,close,volume")]


def files(spark):
    return spark.createDataFrame([(i, " ab " if i else "AB", kind, dt.datetime(2024, 2, 1, i // 2), text) for i, (kind, text) in enumerate(CONTENTS)], BAR_FILES)


def test_reload_adds_nothing(spark):
    wh = ld.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first, again = ld.load_bar_files(wh, files(spark)), ld.load_bar_files(wh, files(spark))
    assert (first.appended, first.rejected, again.appended, again.rejected) == (4, 8, 0, 0)
