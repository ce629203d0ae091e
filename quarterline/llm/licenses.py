"""License notices in documents, whole or slightly edited.

Documents and notices are cut into rolling runs of three words.  A join finds
the places where a document has a run of a notice.  Runs of one copy of a
notice lie at the same distance from their places in the notice: they vote for
that diagonal.  Neighbouring diagonals, which a word more or less causes, are
merged into one span, and a span counts if it holds most of the notice and
little else.

Short phrases are notices of two or three words, so each place of one is a
single run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.llm.tables import written

RUN = 3
SCORE = 0.8
NEAR = 3  # diagonals apart within one copy
ROWS_AT_ONCE = 256
# A-Z in lower case; every other ASCII byte that is no letter or digit parts words.
PARTED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class Notice(NamedTuple):
    """A text that stands for a license."""

    label: str
    text: str


PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# The notices that licenses ask for or that are commonly written.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the"
                         " License at http://www.apache.org/licenses/LICENSE-2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                  " provided that the following conditions are met"),
    Notice("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    Notice("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                      " General Public License as published by the Free Software Foundation, either version 3 of the"
                      " License, or (at your option) any later version"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
                  " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                  " associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, A-Z in lower case."""
    return (text or "").encode().translate(PARTED).split()


def runs(codes: np.ndarray, size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of all runs of `size` known words.

    Words are numbered from 1 and 0 is an unknown word, so different runs have
    different keys.
    """
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    key, known = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(RUN):
        part = codes[k:k + n] if k < size else np.zeros(n, np.int64)
        key = key * base + part
        if k < size:
            known &= part > 0
    at = np.flatnonzero(known)
    return at, key[at]


def _known(notices: list[Notice]) -> tuple[dict[bytes, int], dict[int, set[int]]]:
    """Numbers of all notice words, and per length of run the words it may hold."""
    numbers: dict[bytes, int] = {}
    sizes: dict[int, set[int]] = {}
    for notice in notices:
        found = [numbers.setdefault(w, len(numbers) + 1) for w in split_words(notice.text)]
        sizes.setdefault(min(RUN, len(found)), set()).update(found)
    return numbers, sizes


def _notice_runs(spark: SparkSession, notices: list[Notice], phrases: int) -> DataFrame:
    numbers, _ = _known(notices)
    rows = []
    for k, notice in enumerate(notices):
        codes = np.array([numbers[w] for w in split_words(notice.text)], np.int64)
        for place, key in zip(*runs(codes, min(RUN, len(codes)), len(numbers) + 1)):
            rows.append((k, notice.label, k < phrases, len(codes), int(place), int(key)))
    return spark.createDataFrame(rows, "notice int, label string, phrase boolean, length int, notice_place int, key bigint")


def scan(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
         id_col: str = "doc_id", text_col: str = "text", least: float = SCORE) -> DataFrame:
    """License phrases and notices of every document.

    Returns the id; `n_words`; `n_base`, the places of all phrases;
    `first_word` and `last_word`, the first and last of these, counted in
    words from 0, or null; `base_labels` of the phrases and `labels` of phrases
    and notices, each sorted and joined by commas, or empty; and `score`, the
    share of the best notice that was found, 1 for a phrase and 0 for nothing.

    Null and empty texts have no words.  Repeated rows and rows with a null id
    stay, each with its own result.  Other columns are ignored.
    """
    spark, listed = docs.sparkSession, [*phrases, *notices]
    if any(not split_words(n.text) for n in listed) or any(len(split_words(p.text)) > RUN for p in phrases):
        raise ValueError(f"notices need words, and phrases at most {RUN}")
    numbers, sizes = _known(listed)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                counts, places, keys = [], [], []
                for text in some.column(1).to_pylist():
                    words = split_words(text)
                    codes = np.fromiter(map(numbers.get, words, [0] * len(words)), np.int64, len(words))
                    found = [runs(np.where(np.isin(codes, list(of)), codes, 0) if size < RUN else codes, size,
                                  len(numbers) + 1) for size, of in sizes.items()]
                    counts.append(len(words))
                    places.append(np.concatenate([f[0] for f in found]))
                    keys.append(np.concatenate([f[1] for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                     pa.array(keys, pa.list_(pa.int64()))], ["id", "n_words", "places", "keys"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    found = rows.mapInArrow(find, f"id {id_type}, n_words bigint, places array<bigint>, keys array<bigint>")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "notice-words")
    known = F.broadcast(_notice_runs(spark, listed, len(phrases)))  # as long as the notices above
    hits = found.select("row", F.explode(F.arrays_zip("places", "keys")).alias("run")).select(
        "row", F.col("run.places").alias("place"), F.col("run.keys").alias("key")).join(known, "key")

    base = hits.where("phrase").groupBy("row").agg(
        F.count("*").alias("n_base"), F.min("place").alias("first_word"), F.max("place").alias("last_word"),
        F.collect_set("label").alias("base"))
    of_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    voted = hits.where("NOT phrase").groupBy("row", "notice", "label", "length", (F.col("place") - F.col("notice_place")).alias(
        "diagonal")).agg(F.collect_set("notice_place").alias("votes"), F.min("place").alias("start"), F.max("place").alias("end"))
    apart = F.col("diagonal") - F.lag("diagonal").over(of_notice) > NEAR
    merged = voted.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn(
        "span", F.sum("apart").over(of_notice)).groupBy("row", "notice", "label", "length", "span").agg(
        F.array_distinct(F.flatten(F.collect_list("votes"))).alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "votes", lambda v: F.sequence(v, F.least(v + RUN - 1, F.col("length") - 1))))))
    share = covered / F.greatest("length", F.col("end") - F.col("start") + F.least(F.lit(RUN), F.col("length")))
    spans = merged.withColumn("share", share).groupBy("row").agg(
        F.max("share").alias("share"), F.collect_set(F.when(F.col("share") >= least, F.col("label"))).alias("more"))
    none = F.array().cast("array<string>")
    first, more = F.coalesce("base", none), F.coalesce("more", none)
    return found.select("row", "id", "n_words").join(base, "row", "left").join(spans, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word",
        "last_word", F.array_join(F.array_sort(first), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(first, more)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
