"""dunlin: batch and streaming analytics jobs on Spark DataFrames.

The package turns raw operational tables (taxi trips, flights, visitor sessions,
insured drivers, a product catalogue and pages of a location API) into reporting
marts, data-quality reports, validated warehouse tables and tree-based models.

Layout:

* ``sources``   - readers and writers at the edge: Parquet, CSV text lines, JSON
                  pages, warehouse tables, JDBC, file manifests.
* ``functions`` - column expressions: code lists, calendar helpers, safe ratios.
* ``operators`` - reusable DataFrame operators: top-k, data-quality analyzers,
                  de-duplication, seeded hash splits and samples, quantiles,
                  shortest hops on a graph, guarded broadcast joins.
* ``plans``     - the end-to-end jobs, one module per domain.  Each job is a
                  function from DataFrames to a DataFrame plus a ``*_job``
                  wrapper taking ``(spark, data_dir)`` that reads the inputs.
* ``ml``        - feature pipelines, tuning and scoring with Spark ML.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
