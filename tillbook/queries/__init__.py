"""Entry points for every job and report, each of the form `query(spark, data_dir) -> DataFrame`.

`data_dir` is a directory of `<table>.parquet` or the root of live books, and is never modified. A
query that writes tables or documents is a dry run: it works on a fork of the books in scratch
space. To persist the results, call the job in `tillbook.plans` or `tillbook.streaming`.

Dates and times default to the values in `defaults`. Each module has a `<module>_sql` counterpart
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

QUERY_MODULES = (
    "loading",
    "settlement",
    "documents",
    "formats",
    "fraud",
    "inquiries",
    "controls",
    "corrections",
    "operations",
    "streams",
    "estimates",
)
