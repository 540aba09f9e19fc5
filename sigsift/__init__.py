"""sigsift: signal-versus-background classification of large labelled event tables on Spark.

The library loads and validates raw event records, keeps the current version of each
event, cleans missing values, derives kinematic features, splits and standardises the
rows, trains MLlib classifiers (boosted trees, random forests, logistic regression, a
feed-forward network and a stacking ensemble) and compares them with exact,
distributed ROC and AUC computations. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.

Subpackages:

- ``sources``: typed reads of event tables and raw comma-separated event lines,
  result sinks.
- ``functions``: column expressions (physics features, keyed hash draws, vector
  elements).
- ``operators``: DataFrame-to-DataFrame building blocks (versions, cleaning, splits,
  scaling, ROC/AUC, models, stacking).
- ``plans``: whole jobs over a folder of tables, each returning a DataFrame.
- ``streaming``: Structured Streaming versions of ingestion, preparation and scoring.
"""

from sigsift.layout import DERIVED_FEATURES, FEATURES, LABEL, RAW_FEATURES, VALUE_COLUMNS

__all__ = ["DERIVED_FEATURES", "FEATURES", "LABEL", "RAW_FEATURES", "VALUE_COLUMNS"]
