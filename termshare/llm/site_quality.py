"""Document quality that borrows evidence from the rest of the site.

A text model gives each document its own evidence.  Hosts and the paths on
them have a rate of good documents, estimated from that evidence and shrunk
toward the level above: sparse paths toward their host, sparse hosts toward
all documents.  The shrunk rate of the others on its path shifts the odds of
each document, so its own evidence counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from termshare.llm.linear import TextModel, fit_text_model, labelled_sample
from termshare.llm.tables import stored
from termshare.llm.text import column_texts

#: Own evidence stays this far from certainty, so that odds are finite.
MARGIN = 1e-6


def _evidence(model: TextModel):
    """The last column, a text, becomes its probability of being good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [np.empty(0)]
            for _, texts in column_texts(batch.column(batch.num_columns - 1)):
                quality, harmless = model.probabilities(texts)
                good.append(np.where(np.diff(texts.words[2]) > 0, quality * harmless, 0))
            own = np.clip(np.concatenate(good), MARGIN, 1 - MARGIN)
            yield pa.record_batch([*batch.columns[:-1], pa.array(own)], names=[*batch.schema.names[:-1], "own"])

    return run


def _shrunk(total: Column, count: Column, prior: Column, strength: float) -> Column:
    return (total + strength * prior) / (count + strength)


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the level above is worth, from how much more the
    groups' rates differ than chance would make them (method of moments)."""
    rate = F.col("total") / F.col("count")
    within = F.col("spread") / F.col("count")
    found = groups.agg(
        F.sum(F.col("count") * ((rate - prior) ** 2 - within / F.col("count"))) / F.sum("count"),
        F.sum(F.col("count") * prior * (1 - prior)) / F.sum("count"),
    ).first()
    between, whole = (x or 0.0 for x in found)
    return min(max(whole / between - 1, 1.0), 1e6) if between > 0 else 1e6


def site_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    columns: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    quality_column: str = "quality",
    toxic_column: str = "toxic",
    threshold: float = 0.5,
    max_labelled: int = 6000,
) -> DataFrame:
    """Verdict for every row of ``documents`` from its text and its site.

    A document is good when it is of high quality and not toxic; models for
    both are fitted on at most ``max_labelled`` labelled ids.  ``host`` and
    ``path`` are expressions over ``documents``; a null host or path is a
    group of its own.  A null or blank text is bad evidence.  Repeated rows
    are judged alike and each counts for its site.  Without labels, every
    text's evidence is a quarter, and all are rejected.

    Returns ``row`` (a struct of the given ``columns``, so that their names
    can't clash with others), ``own`` (the text's probability), ``path_rate``
    (of the other documents there), ``posterior`` and ``kept``.
    """
    marks = labels.select(id_column, F.col(quality_column).alias("good"), (1 - F.col(toxic_column)).alias("harmless"))
    sample = labelled_sample(documents.select(id_column, text_column), marks, id_column, ["good", "harmless"], max_labelled)
    model = fit_text_model(sample, text_column, ["label_0", "label_1"], max_labelled)

    rows = documents.select(
        F.struct(*columns).alias("row"), host.cast("string").alias("host"), path.cast("string").alias("path"), F.col(text_column).cast("string").alias("text")
    )
    site = [*(StructField(x, StringType()) for x in ("host", "path")), StructField("own", DoubleType())]
    # Texts are judged once for the sites' rates and once for the result, as a
    # table that keeps the evidence would hold a second copy of all documents.
    evidence = rows.select("host", "path", "text").mapInArrow(_evidence(model), StructType(site))
    scored = rows.mapInArrow(_evidence(model), StructType([rows.schema["row"], *site]))

    paths = evidence.groupBy("host", "path").agg(
        F.count("*").alias("count"), F.sum("own").alias("total"), F.sum(F.col("own") * (1 - F.col("own"))).alias("spread")
    )
    paths = stored(paths, "path-counts")
    hosts = paths.groupBy("host").agg(*[F.sum(x).alias(x) for x in ("count", "total", "spread")])
    overall = hosts.agg(F.sum("total") / F.sum("count")).first()[0]
    prior = F.lit(0.5 if overall is None else overall)
    host_strength = _strength(hosts, prior)
    sums = hosts.select(
        F.col("host").alias("site"),
        F.col("count").alias("host_count"),
        F.col("total").alias("host_total"),
        _shrunk(F.col("total"), F.col("count"), prior, host_strength).alias("host_rate"),
    )
    paths = paths.join(sums, F.col("host").eqNullSafe(F.col("site")))
    path_strength = _strength(paths, F.col("host_rate"))
    rates = paths.select("site", F.col("path").alias("part"), "count", "total", "host_count", "host_total")
    # Its size is known once it is stored, so a small one is sent to the documents.
    rates = stored(rates, "path-rates")

    def log_odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    others_on_host = _shrunk(F.col("host_total") - F.col("own"), F.col("host_count") - 1, prior, host_strength)
    others_on_path = _shrunk(F.col("total") - F.col("own"), F.col("count") - 1, others_on_host, path_strength)
    posterior = 1 / (1 + F.exp(-(log_odds(F.col("own")) + log_odds(F.col("path_rate")) - log_odds(prior))))
    return (
        scored.join(rates, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
        .withColumn("path_rate", others_on_path)
        .withColumn("posterior", posterior)
        .select("row", "own", "path_rate", "posterior", (F.col("posterior") >= threshold).alias("kept"))
    )
