"""terrace: layered (bronze, silver, gold) market, ESG and renewable-energy analytics on Spark.

Every job is a DataFrame-to-DataFrame transformation built from Spark's public
API. I/O sits at the edges (``terrace.sources``); column formulas live in
``terrace.functions``; reusable table operators in ``terrace.operators``; the
table jobs and reports in ``terrace.plans``; incremental and streaming jobs in
``terrace.streaming``.
"""

__version__ = "0.1.0"
