"""Column expressions shared by the operators: validity rules, labels, hashing, clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted rating values: half steps from 0.5 to 5.0 stars.
RATING_MIN = 0.5
RATING_MAX = 5.0
RATING_STEP = 0.5

# Rejection reasons of the ratings ingest, in the order they are tested.
RATING_REASONS = ("null_user", "null_item", "null_rating", "nan_rating", "rating_out_of_range")

# Rejection reasons of the relevance-grid ingest, in the order they are tested.
SCORE_REASONS = (
    "null_item",
    "null_tag",
    "null_relevance",
    "nan_relevance",
    "relevance_out_of_range",
    "conflicting_relevance",
)

# 13 hex digits of md5 = 52 bits, exactly representable in a double.
_HASH_HEX_DIGITS = 13
_HASH_SCALE = float(16**_HASH_HEX_DIGITS)


def on_rating_scale(rating: Column) -> Column:
    """True when ``rating`` is one of 0.5, 1.0, ..., 5.0 (NULL-safe: NULL/NaN give false)."""
    doubled = rating * F.lit(1.0 / RATING_STEP)
    return (
        rating.isNotNull()
        & ~F.isnan(rating)
        & (rating >= F.lit(RATING_MIN))
        & (rating <= F.lit(RATING_MAX))
        & (doubled == F.floor(doubled))
    )


def valid_rating_row(user: Column, item: Column, rating: Column) -> Column:
    """Row predicate of the ratings ingest: both ids present and the rating on the scale."""
    return user.isNotNull() & item.isNotNull() & on_rating_scale(rating)


def rating_reject_reason(user: Column, item: Column, rating: Column) -> Column:
    """First failed rule of a ratings row, NULL when the row is valid."""
    return (
        F.when(user.isNull(), F.lit("null_user"))
        .when(item.isNull(), F.lit("null_item"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
        .when(~on_rating_scale(rating), F.lit("rating_out_of_range"))
    )


def usable_relevance(relevance: Column) -> Column:
    """A relevance value that can enter a feature cell: present and not NaN."""
    return relevance.isNotNull() & ~F.isnan(relevance)


def score_reject_reason(item: Column, tag: Column, relevance: Column) -> Column:
    """First failed row rule of a relevance row, NULL when the row itself is valid."""
    return (
        F.when(item.isNull(), F.lit("null_item"))
        .when(tag.isNull(), F.lit("null_tag"))
        .when(relevance.isNull(), F.lit("null_relevance"))
        .when(F.isnan(relevance), F.lit("nan_relevance"))
        .when((relevance < 0.0) | (relevance > 1.0), F.lit("relevance_out_of_range"))
    )


def scaled_label(rating: Column, max_rating: float | None) -> Column:
    """``rating / max * 100`` truncated toward zero to an int, in that order; NULL if max <= 0."""
    if max_rating is None or not max_rating > 0:
        return F.lit(None).cast("int")
    scaled = rating / F.lit(float(max_rating)) * F.lit(100.0)
    return F.when(~F.isnan(scaled), scaled.try_cast("int"))


def clamp(value: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (greatest/least alone would turn NULL into a bound)."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def _hash_text(seed: int, *cols: Column) -> Column:
    parts = [F.lit(str(seed))] + [c.cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def hash_unit(seed: int, *cols: Column) -> Column:
    """Seeded pseudo-random number in [0, 1) from the values of ``cols`` (md5 based, repeatable)."""
    prefix = F.substring(_hash_text(seed, *cols), 1, _HASH_HEX_DIGITS)
    return F.conv(prefix, 16, 10).cast("double") / F.lit(_HASH_SCALE)


def hash_long(seed: int, *cols: Column) -> Column:
    """Seeded 52-bit non-negative integer from the values of ``cols``."""
    prefix = F.substring(_hash_text(seed, *cols), 1, _HASH_HEX_DIGITS)
    return F.conv(prefix, 16, 10).cast("long")


def hash_signed_unit(seed: int, *cols: Column) -> Column:
    """Seeded pseudo-random number in [-1, 1), used for fixed pseudo-random weights."""
    return hash_unit(seed, *cols) * F.lit(2.0) - F.lit(1.0)
