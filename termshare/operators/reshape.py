"""Wide-to-long reshaping and the small projections between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.schemas import STAGING_SCHEMA, TERMS


def unpivot_terms(
    wide: DataFrame,
    id_columns=("geoName", "start_date", "end_date"),
    terms=TERMS,
    name_column: str = "search_term",
    value_column: str = "search_term_interest",
) -> DataFrame:
    """One row per input row and term, keeping zeros and NULL values.

    ``stack`` emits the rows inside the same stage as its input, so rows that
    were already clustered by their key stay clustered (no extra shuffle, no
    distinct needed).
    """
    pairs = []
    for t in terms:
        pairs += [F.lit(t), F.col(t).cast("long")]
    stacked = F.stack(F.lit(len(terms)), *pairs).alias(name_column, value_column)
    return wide.select(*id_columns, stacked)


def to_staging_rows(latest_raw: DataFrame, terms=TERMS) -> DataFrame:
    """Latest raw rows as staging rows: ``geoName`` becomes ``country``."""
    long = unpivot_terms(latest_raw, ("geoName", "start_date", "end_date"), terms)
    return project_rename(long, {"geoName": "country"}).select(*STAGING_SCHEMA.fieldNames())


def project_rename(rows: DataFrame, renames: dict[str, str], constants: dict | None = None) -> DataFrame:
    """Rename columns and add constant label columns."""
    cols = [F.col(c).alias(renames.get(c, c)) for c in rows.columns]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return rows.select(*cols)
