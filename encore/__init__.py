"""encore: social-feed recommendation jobs written as Spark DataFrame plans.

The package turns follow graphs, action and feed logs, post tables and packed
list snapshots into affinity scores, ranked lists, recall candidates with
reasons, feature tables, Spark ML models and reports.

Layout:
  sources    reading the raw tables and writing snapshots, serving text, models
  functions  column expressions shared by many jobs (id parsing, list unpacking)
  operators  DataFrame -> DataFrame building blocks, one module per family
  plans      runnable jobs: (spark, data_dir, out_dir=None) -> DataFrame
  streaming  Structured Streaming versions of the near-real-time jobs
"""

__version__ = "0.1.0"
