"""Document quality by hierarchical empirical Bayes.

A small logistic model judges each document by its own text. Its site, and the section of the site,
then add what their other documents suggest: their mean quality is estimated by grouped aggregation
and shrunk, sections towards their site and sites towards the corpus. How strongly follows from how
much the groups differ, so a site with a handful of documents hardly moves a verdict, while a large
one speaks for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read, stored
from spindle.llm.words import hashed_words

#: Most labelled documents that the text model is fitted on: those with the least hashes.
LABELLED_ROWS = 20_000
#: A document is kept from this score on.
KEEP_FROM = 0.5
#: Bounds for the number of documents that a parent's mean counts for.
LEAST_STRENGTH, MOST_STRENGTH = 5.0, 1000.0
#: Log-odds of every text where there are no labels to learn from.
NO_LABELS = 3.0
FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "lines", "repeated_runs", "repeated_words")


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of ``FEATURES`` for a text column; a text without words has zeros for most of them."""
    kinds = np.zeros((4, 256))
    for b in range(128):
        c = chr(b)
        kinds[:, b] = not (c.isalnum() or c.isspace() or c in ".,_"), c.isupper(), c.isdigit(), c == "\n"
    for part in hashed_words(texts):
        size = np.maximum(np.diff(part.row_bytes), 1)
        counts = np.diff(part.offsets)
        shares = []
        for kind in kinds:
            total = np.concatenate([[0.0], np.cumsum(kind[part.data])])
            shares.append((total[part.row_bytes[1:]] - total[part.row_bytes[:-1]]) / size)
        letters = np.concatenate([[0], np.cumsum(part.ends - part.starts)])
        length = (letters[part.offsets[1:]] - letters[part.offsets[:-1]]) / np.maximum(counts, 1)
        runs, bounds = part.shingles(3)
        again = np.array([1 - len(np.unique(runs[a:b])) / max(b - a, 1) if b > a else 0.0 for a, b in zip(bounds[:-1], bounds[1:])])
        same = np.concatenate([[0], np.cumsum(np.append(part.hashes[1:] == part.hashes[:-1], False))])
        twice = (same[part.offsets[1:]] - same[part.offsets[:-1]]) / np.maximum(counts, 1)
        yield np.column_stack([np.log1p(counts), length, *shares, again, twice])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.concatenate([*text_features(batch.column(1)), np.zeros((0, len(FEATURES)))])
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v) for v in values.T)], ["key", *FEATURES])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(mean, scale, weights)`` of a ridge logistic regression by Newton steps; the last weight is constant."""
    mean, scale = x.mean(0), x.std(0) + 1e-6
    design = np.column_stack([np.clip((x - mean) / scale, -6, 6), np.ones(len(x))])
    weights, penalty = np.zeros(design.shape[1]), ridge * np.eye(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + penalty, slope)
    return mean, scale, weights


def _strength(groups: DataFrame) -> float:
    """How many documents a parent's mean counts for, by the method of moments.

    ``groups`` holds ``total, n, parent``. The spread of the groups' means beyond what chance gives for
    their sizes is the true spread; the smaller it is, the more the parent counts.
    """
    parent = F.col("parent")
    chance = parent * (1 - parent)
    excess = F.sum(F.col("n") * (F.col("total") / F.col("n") - parent) ** 2 - chance) / F.sum("n")
    between, within = groups.where("n > 1").agg(excess, F.avg(chance)).first()
    if not within:
        return MOST_STRENGTH
    return min(max(within / max(between, 1e-6) - 1, LEAST_STRENGTH), MOST_STRENGTH)


def _towards(parent: Column, strength: float) -> Column:
    """A group's mean, shrunk towards its parent's."""
    return (F.col("total") + strength * parent) / (F.col("n") + strength)


def _log_odds(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def _fitted_evidence(sample: pd.DataFrame) -> Column:
    """Log-odds of quality as a column over ``FEATURES``, fitted on rows with these features and ``y``."""
    if sample["y"].nunique() < 2:
        return F.lit(NO_LABELS)
    mean, scale, weights = fit_logistic(sample[list(FEATURES)].to_numpy(), sample["y"].to_numpy())
    evidence = F.lit(float(weights[-1]))
    for name, m, s, w in zip(FEATURES, mean.tolist(), scale.tolist(), weights.tolist()):
        evidence += w * F.greatest(F.least((F.col(name) - m) / s, F.lit(6.0)), F.lit(-6.0))
    return evidence


def _scored(docs: DataFrame, labels: DataFrame, site: Column, section: Column, doc_id: str, text: str, label: str) -> DataFrame:
    id_type = docs.schema[doc_id].dataType.simpleString()
    key = F.struct(
        F.xxhash64(docs[doc_id], docs[text]).alias("h"), docs[doc_id].alias("id"),
        F.coalesce(site.cast("string"), F.lit("")).alias("site"), F.coalesce(section.cast("string"), F.lit("")).alias("section"),
    )
    schema = f"key struct<h:long,id:{id_type},site:string,section:string>, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = docs.select(key.alias("key"), docs[text].cast("string").alias("text"))
    measured = stored(rows.mapInArrow(_featured, schema).select("key.*", *FEATURES), "quality-features")
    known = labels.select(labels[doc_id].alias("id"), labels[label].cast("double").alias("y")).where("y is not null")
    sample = measured.join(known, "id").orderBy("h").limit(LABELLED_ROWS).select("y", *FEATURES).toPandas()
    judged = measured.select("h", "id", "site", "section", (1 / (1 + F.exp(-_fitted_evidence(sample)))).alias("text_score"))

    sections = stored(judged.groupBy("site", "section").agg(F.sum("text_score").alias("total"), F.count(F.lit(1)).alias("n")), "quality-sections")
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("site").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    site_mean = _towards(F.lit(overall), _strength(sites.withColumn("parent", F.lit(overall))))
    nested = sections.join(sites.select("site", site_mean.alias("parent")), "site")
    section_mean = _towards(F.col("parent"), _strength(nested))
    means = stored(nested.select("site", "section", F.col("parent").alias("site_mean"), section_mean.alias("section_mean")), "quality-means")

    log_odds = _log_odds(F.col("text_score")) + _log_odds(F.col("section_mean")) - _log_odds(F.lit(overall))
    return judged.join(means, ["site", "section"]).select(
        "h", "id", "text_score", "site_mean", "section_mean", (1 / (1 + F.exp(-log_odds))).alias("score")
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, site: Column, section: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """``<doc_id>, text_score, site_mean, section_mean, score, keep``: one row per input row.

    ``labels`` holds ``<doc_id>`` and the 0/1 ``label`` of some documents; null labels are ignored.
    ``site`` and ``section`` are columns of ``docs``; null is the same group as the empty string. Null
    and empty texts are judged as texts without words; repeated rows get equal scores. Without labels
    of both kinds the text gives no reason to reject anything. Other columns are ignored.
    """
    return _scored(docs, labels, site, section, doc_id, text, label).select(
        F.col("id").alias(doc_id), "text_score", "site_mean", "section_mean", "score", (F.col("score") >= KEEP_FROM).alias("keep")
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, site: Column, section: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`score_quality` keeps."""
    good = _scored(docs, labels, site, section, doc_id, text, label).where(F.col("score") >= KEEP_FROM).select(F.col("h").alias("good"))
    return docs.join(good, F.xxhash64(docs[doc_id], docs[text]) == good["good"], "left_semi")


def document_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; its source is the site, and the source's texts in one language a section."""
    docs = read(spark, folder, "documents")
    return score_quality(docs, read(spark, folder, "labels"), docs["source"], docs["lang"])
