"""tidemark: Spark-native first-touch attribution and school-directory consolidation.

The package is organised by role:

* ``functions``  - Column expressions (text rules, fiscal calendar, similarity scoring).
* ``sources``    - readers and writers (catalog tables, fixed-width text, CSV, workbooks).
* ``operators``  - DataFrame transforms (first touch, fixed-width parsing, harmonising,
  outer merge, fuzzy consensus, survivorship, touch quality checks).
* ``plans``      - end-to-end jobs that compose operators over named tables.
* ``streaming``  - incremental and Structured Streaming versions of the jobs.

Every job takes a ``SparkSession`` and paths as arguments and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
