"""Default date ranges for jobs."""

DATA_START = "2013-06-01"
LAST_MONTH_START = "2013-12-01"
PREVIOUS_DATA_END = "2013-12-25"
DATA_END = "2014-01-01"
REPORT_YEAR = 2013
FORECAST_DAYS = 7
TEST_WINDOWS = 2

# Loads on or after this date are treated as incremental; earlier loads seed the stored tables.
FIRST_NEW_LOAD = "2014-01-01"
