"""tillscope: retail till-export and tender-notice analytics on Apache Spark.

Two families of jobs live here, both written as Spark DataFrame plans:

* sales: raw till export lines are conformed, de-duplicated and written as a
  partitioned table, then joined point-in-time to versioned product and price
  masters for revenue reports and a reconciliation against finance totals;
* notices: tender notices are normalised, cut into word shingles, signed with
  MinHash and indexed with banded LSH to find near-duplicates, with accuracy,
  recall and bucket-skew reports.
"""

__version__ = "0.1.0"
