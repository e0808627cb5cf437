"""ledgerflow: payment processing and analytics on Apache Spark.

The library turns raw payment messages into validated, enriched warehouse
rows, keeps wide-column cell tables in five key layouts, and answers
customer, date and transaction questions over both.  Every operator is a
plain function of DataFrames or Columns, so the same code runs in batch
jobs and in Structured Streaming queries.

Packages:

* ``functions``  - Column helpers: strict JSON, money, keys, time, draws.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - table readers and writers (warehouse, errors, layouts).
* ``streaming``  - streaming readers, stateful operators and runners.
* ``plans``      - ready-to-run jobs of ``(spark, root, **params)`` that read
  the tables under ``root`` and return a DataFrame.
"""

__version__ = "0.1.0"
