"""listory: a Spark-native warehouse for property-advert change feeds.

The library turns a raw, messy change feed of property adverts into a clean,
versioned and searchable warehouse:

* ``sources``   scans and sinks (CSV, Parquet warehouse tables, reports)
* ``functions`` column-level normalisation rules (pure ``Column`` expressions)
* ``operators`` table-level jobs: profiling, cleaning, dimension/master upserts,
                type-2 history, search and data-quality checks
* ``plans``     end-to-end pipelines (clean, load) and runnable jobs
* ``streaming`` micro-batch loading of a feed directory that keeps growing

Every operator is ``DataFrame -> DataFrame`` built from Spark's own relational
operators, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
