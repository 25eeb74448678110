"""Reports on load, forecasts and generation.

Unless stated otherwise, functions expect current rows as returned by `operators.current`: one
row per area and timestamp.
"""
