"""riskloom: subscriber behaviour analytics and risk scoring on Spark.

The package turns call, text-message and web/app usage logs into one feature
row per subscriber, profiles traffic over time, and trains, tunes, evaluates
and stacks binary risk classifiers on those features.  Every operator is a
function from DataFrames to DataFrames so that Catalyst sees the whole plan.

Sub-packages:

* ``sources``   - fixed-schema readers, validation and quarantine, sinks.
* ``functions`` - column expressions shared by the operators (packed times,
  carrier prefixes, closed-form statistics).
* ``operators`` - per-subscriber feature aggregates, day ranges, traffic.
* ``plans``     - multi-step jobs: feature merge, training matrix, SQL summary.
* ``ml``        - training matrix handling, models, metrics, tuning, stacking.
* ``streaming`` - Structured Streaming versions of the running counters.
"""

__version__ = "0.1.0"
