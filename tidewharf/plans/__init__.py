"""Pipeline jobs, with one package per business domain.

Each domain has three layers: DataFrame transformations, jobs that take a `Run` and maintain
persisted tables, and a `queries` module that runs either once given `(spark, data_dir)`.
"""
