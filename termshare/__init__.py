"""termshare: weekly search-interest layers on Spark.

The library keeps three date-partitioned Parquet tables:

* raw      - one wide row per region, interval and fetch (append only),
* staging  - one long row per region, term and interval (insert if absent),
* final    - staging plus the rank of each term in its region and interval.

It loads landed extracts or computes shares from a search log, keeps the
latest fetch of each key, unpivots, ranks with the searched-for term that
loses ties, appends only unseen keys, and reports data-quality checks and
analytics over the layers.  Everything is a Spark DataFrame plan.
"""

from termshare.schemas import DEMOTED_TERM, TERMS

__all__ = ["TERMS", "DEMOTED_TERM"]
