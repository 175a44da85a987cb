"""ordertide: real-time order and event analytics as composable Spark DataFrame jobs.

The library turns database change feeds, JSON topics, sensor text lines and
sales streams into running totals, time and count windows, retract changelogs,
top-k lists and day-to-date leaderboards.  Every job is a function from
DataFrames to a DataFrame; the stream forms run on Structured Streaming.
"""

__version__ = "0.1.0"
