"""Blending detector scores.

The blend is a weighted sum of the *raw* scores, added left to right in the order
iso, ae, gmm: ``(w_iso*iso + w_ae*ae) + w_gmm*gmm``.  The scores live on very
different scales, so weights are not importances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_COLUMNS = ("iso_score", "ae_score", "gmm_score")


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def blend(w_iso, w_ae, w_gmm, iso="iso_score", ae="ae_score", gmm="gmm_score") -> Column:
    """Weighted sum of three score columns; weights may be numbers or columns."""
    return (_as_col(w_iso) * F.col(iso) + _as_col(w_ae) * F.col(ae)) + _as_col(w_gmm) * F.col(gmm)


def effective_weights(w_iso: Column, w_ae: Column, w_gmm: Column, normalise: Column) -> tuple[Column, Column, Column]:
    """Divide the weights by their sum when asked and the sum is not zero."""
    total = (w_iso + w_ae) + w_gmm
    use = normalise & (total != F.lit(0.0))
    return (
        F.when(use, w_iso / total).otherwise(w_iso),
        F.when(use, w_ae / total).otherwise(w_ae),
        F.when(use, w_gmm / total).otherwise(w_gmm),
    )
