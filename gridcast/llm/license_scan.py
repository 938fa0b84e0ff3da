"""Find licence notices by voting for diagonals.

All runs of ``RUN_WORDS`` words of every text are joined to the places where
the templates have the same run.  A match at word p of the text and word q of
the template votes for the diagonal p - q, where the template would start.
Votes on neighbouring diagonals belong to one notice with words added or left
out, so they are merged, and a notice counts where enough of the template's
runs are found within its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import words as w
from gridcast.llm.storage import saved

RUN_WORDS = 2
#: Diagonals at most this far apart are one notice.
MAX_SHIFT = 3
MIN_COVERAGE = 0.85
#: Stands after the runs of every text, so that a text without votes has a row.
END_OF_TEXT = -1

#: Phrases that must stand word for word, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wording of licence notices, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
}


def _runs(text: np.ndarray, offsets: np.ndarray) -> tuple[w.Words, np.ndarray]:
    text = w.LOWER[text]
    words = w.find_words(text, offsets, w.LETTERS_DIGITS)
    return words, w.hash_runs(w.hash_ranges(text, words.starts, words.ends), RUN_WORDS).view(np.int64)


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each run of each template, as many as the templates have
    words, and one for the end of a text."""
    rows = [(END_OF_TEXT, None, None, None, None, None)]
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            data = np.frombuffer(text.encode(), np.uint8)
            runs = _runs(data, np.array([0, len(data)]))[1].tolist()
            rows += [(run, text, label, exact, q, len(runs)) for q, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run BIGINT, template STRING, label STRING, exact BOOLEAN, q INT, runs INT")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> tuple[DataFrame, DataFrame]:
    """Return the texts (row_id, doc_id, n_words) and the notices found in them
    (row_id, template, label, exact, first_word, coverage).

    Words are runs of digits, a-z and non-ASCII characters after lower-casing
    A-Z; null text has none.  Templates have two words or more.  Each row of
    ``docs`` has a row_id of its own, so repeated rows are scanned alike.
    """
    spark = docs.sparkSession
    w.bound_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows, end = [], [], np.array([END_OF_TEXT])
            for _, _, data, offsets in w.blocks(batch.column(2)):
                words, runs = _runs(data, offsets)
                counts.append(words.counts())
                for a, b in zip(words.first, words.first[1:]):
                    rows += [runs[a : max(a, b - RUN_WORDS + 1)], end]
            ends = np.cumsum([0, *map(len, rows)])[::2]
            runs = pa.LargeListArray.from_arrays(ends, np.concatenate(rows)) if rows else pa.array([], pa.large_list(pa.int64()))
            counts = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            columns = [*batch.columns[:2], counts, runs.cast(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row_id", "doc_id", "n_words", "runs"])

    schema = "row_id BIGINT, doc_id BIGINT, n_words BIGINT, runs ARRAY<BIGINT>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), docs["doc_id"].cast("long"), docs["text"])
    texts = numbered.mapInArrow(read, schema)
    # The templates are constants of a few hundred runs, so they fit every task.
    templates = F.broadcast(template_runs(spark, phrases, notices))
    votes = texts.select("row_id", "doc_id", "n_words", F.posexplode("runs").alias("p", "run")).join(templates, "run")
    votes = saved(votes.withColumn("diagonal", F.col("p") - F.col("q")).drop("run", "p"), "license-votes")

    diagonals = (
        votes.where("template IS NOT NULL")
        .groupBy("row_id", "template", "label", "exact", "runs", "diagonal")
        .agg(F.collect_set("q").alias("at"))
    )
    along = Window.partitionBy("row_id", "template").orderBy("diagonal")
    near = F.flatten(F.collect_list("at").over(along.rangeBetween(0, MAX_SHIFT)))
    runs_found = F.when(F.col("exact"), F.size("at")).otherwise(F.size(F.array_distinct(near)))
    found = (
        diagonals.withColumn("coverage", runs_found / F.col("runs"))
        .where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE))
        .withColumn("gap", F.col("diagonal") - F.lag("diagonal").over(along))
        .where("exact OR gap IS NULL OR gap > %d" % MAX_SHIFT)
        .select("row_id", "template", "label", "exact", F.col("diagonal").alias("first_word"), "coverage")
    )
    return votes.where("template IS NULL").select("row_id", "doc_id", "n_words"), found


def license_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, n_base (places of the
    exact phrases), first_word and last_word (smallest and largest start among
    them), base_labels, labels (with those of the notices) and score, the best
    coverage of any template."""
    texts, found = scan_licenses(docs)
    base = F.when(F.col("exact"), F.col("first_word"))
    labels = found.groupBy("row_id").agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.sort_array(F.collect_set("label"))).alias("labels"),
        F.max("coverage").alias("score"),
    )
    return texts.join(labels, "row_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
