"""Entry points for all jobs and reports, each callable on a dataset as `query(spark, data_dir)`.

Jobs write to a scratch warehouse initialized with a copy of the dataset's tables, so they show the effect of a
run without modifying the dataset. Queries that can be expressed in plain SQL are followed by a `<NAME>_SQL`
constant containing the DuckDB equivalent, and the tests compare the two results.
"""

from datetime import UTC, datetime

# Fixed load timestamps keep results reproducible: one after the archive's last change, one after the feed's.
ARCHIVE_RUN_TS = datetime(2024, 2, 1, tzinfo=UTC)
FEED_RUN_TS = datetime(2024, 4, 1, tzinfo=UTC)

# Maximum number of entries processed by a capped run.
BATCH_SIZE = 20
