"""Band names and spectral indices as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fine-sensor band codes for the common band names, per sensor.
FINE_BANDS = {
    "S30": {"B02": "blue", "B03": "green", "B04": "red", "B8A": "nir", "B11": "swir1", "B12": "swir2"},
    "L30": {"B02": "blue", "B03": "green", "B04": "red", "B05": "nir", "B06": "swir1", "B07": "swir2"},
}
COMMON_BANDS = ["blue", "green", "red", "nir", "swir1", "swir2"]

# Broadband albedo from the nine coarse M bands: coefficient per band, then the offset.
ALBEDO_COEFFICIENTS = {
    "M1": 0.2418, "M2": -0.201, "M3": 0.2093, "M4": 0.1146, "M5": 0.1348,
    "M7": 0.2251, "M8": 0.1123, "M10": 0.0860, "M11": 0.0803,
}
ALBEDO_OFFSET = -0.0131


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip keeping NULL as NULL (``least``/``greatest`` would skip NULLs)."""
    return F.when(x.isNull(), None).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def ndvi(red: Column, nir: Column) -> Column:
    """(nir - red) / (nir + red) clipped to [-1, 1]; NULL when either is NULL or the sum is 0."""
    return clip(F.try_divide(nir - red, nir + red), -1.0, 1.0)


def broadband_albedo(bands: dict[str, Column]) -> Column:
    """Nine-band linear combination; NULL when any band is NULL."""
    total = F.lit(ALBEDO_OFFSET)
    for band, coef in ALBEDO_COEFFICIENTS.items():
        total = total + F.lit(coef) * bands[band]
    return total


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)
