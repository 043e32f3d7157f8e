"""tablekiln: turn raw tables into model-ready features with Spark.

Profiles columns, finds and treats outliers, analyses and fills missing
values, encodes categories, scales and bins numbers, derives text, date and
interaction features, and scores tree classifiers on the result. Every
operator is a DataFrame-to-DataFrame function or a fit/transform pair whose
fitting runs as distributed aggregates.
"""

__version__ = "0.1.0"
