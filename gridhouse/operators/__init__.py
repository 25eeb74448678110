"""Reusable DataFrame operators for time series that may be heavily skewed by area.

No operator sends all of an area's readings to a single task. Raw readings are partitioned by area
and day. Window functions over an entire area run only on hourly or daily aggregates, whose row
count is bounded by the time range.
"""
