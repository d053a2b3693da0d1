"""immostar: a PySpark toolkit that turns delivered real-estate listing files
into a cleaned, feature-rich star schema.

Sub-packages:

* ``functions`` - column expressions (NA tokens, number and date parsing,
  text normalisation, keyword labels, bins).
* ``sources``   - readers and writers (raw deliveries, cleaned listings, CSV,
  parquet-backed catalog tables).
* ``operators`` - generic ``DataFrame -> DataFrame`` building blocks
  (deduplication, imputation, exact and approximate quantiles, outliers,
  profiling, star-schema modelling, connected components).
* ``plans``     - the listing jobs and reports composed from the operators.
* ``streaming`` - Structured Streaming versions of the staging and monitoring
  jobs.
"""

__version__ = "0.1.0"
