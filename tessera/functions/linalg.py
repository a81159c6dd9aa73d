"""Closed-form 3 x 3 symmetric algebra on columns (normal equations of small fits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative determinant threshold below which a Gram matrix counts as singular.
SINGULAR_TOL = 1e-12


def sym3_inverse(a11, a12, a13, a22, a23, a33) -> dict[str, Column]:
    """Inverse of a symmetric 3 x 3 matrix by the adjugate, as six entries plus ``det``.

    Entries are NULL when the determinant is small relative to the product of the
    diagonal (a scale-free singularity test).
    """
    c11 = a22 * a33 - a23 * a23
    c12 = a13 * a23 - a12 * a33
    c13 = a12 * a23 - a13 * a22
    c22 = a11 * a33 - a13 * a13
    c23 = a12 * a13 - a11 * a23
    c33 = a11 * a22 - a12 * a12
    det = a11 * c11 + a12 * c12 + a13 * c13
    scale = F.abs(a11 * a22 * a33)
    ok = (F.abs(det) > F.lit(SINGULAR_TOL) * scale) & (scale > 0)
    inv = {k: F.when(ok, c / det) for k, c in
           dict(s11=c11, s12=c12, s13=c13, s22=c22, s23=c23, s33=c33).items()}
    inv["ok"] = ok
    return inv


def sym3_solve(s: dict[str, Column], b1, b2, b3) -> tuple[Column, Column, Column]:
    """``S b`` for the symmetric inverse ``S`` given as six entries."""
    return (
        s["s11"] * b1 + s["s12"] * b2 + s["s13"] * b3,
        s["s12"] * b1 + s["s22"] * b2 + s["s23"] * b3,
        s["s13"] * b1 + s["s23"] * b2 + s["s33"] * b3,
    )


def sym3_quad(s: dict[str, Column], g1, g2, g3) -> Column:
    """``gᵀ S g`` for the symmetric ``S`` given as six entries."""
    return (
        s["s11"] * g1 * g1 + s["s22"] * g2 * g2 + s["s33"] * g3 * g3
        + 2 * (s["s12"] * g1 * g2 + s["s13"] * g1 * g3 + s["s23"] * g2 * g3)
    )
