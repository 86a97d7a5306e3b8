"""riskframe: churn preparation, training, evaluation, scoring, drift and alarm jobs on Spark.

``functions`` holds column expressions, ``sources`` readers and writers, ``operators`` the
DataFrame operators, ``plans`` the jobs of (spark, data_dir) and ``streaming`` the Structured
Streaming jobs.
"""
