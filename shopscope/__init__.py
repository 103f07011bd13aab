"""shopscope: Spark-native analytics for web-shop sessions, purchase models,
salary surveys and stored product pages.

The package is organised as

* ``sources``   - typed readers and writers for the raw tables (Parquet, CSV)
* ``functions`` - reusable column expressions (month order, NaN handling, text strip)
* ``operators`` - DataFrame operators: profiles, quantiles, histograms, ranks,
  splits, feature encoding, oversampling, metrics, model fitting, HTML fields
* ``plans``     - the named jobs built from the operators, one function per job
* ``streaming`` - Structured Streaming versions of the load, report and scoring jobs
"""

__version__ = "0.1.0"
