"""Satellite raster time series as Spark tables.

Imagery is handled as ordinary DataFrames: stored band segments are decoded into
pixel rows, clouds are masked, the coarse daily sensor is corrected for sun and
view angle with a rolling BRDF fit, products are regridded and mosaicked onto
fine tiles, and sparse fine observations are fused with daily coarse ones by a
moving-window Kalman filter.  Every job is a function from DataFrames (or a
table folder) to a DataFrame, so Catalyst plans whole chains at once.
"""

__all__ = ["session", "schemas"]
