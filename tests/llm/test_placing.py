"""Sharding, mixing, quality scores and licences."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drivelens.llm.license_texts import LICENSES
from drivelens.llm.licenses import license_matches
from drivelens.llm.mixing import apply_mix, mix_sources
from drivelens.llm.quality import FactorisationMachine, features, fit_quality_model, keep_good, quality_scores
from drivelens.llm.slots import new_slot_map, rebalanced_slot_map, shard_by_slots

DOCS = "doc_id bigint, text string, source string, size int"


def documents(spark, n=600):
    rows = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1 + i * 37 % 120)), "abcde"[i % 5] if i % 9 else None, 0) for i in range(n)]
    return spark.createDataFrame(rows + [(None, "no id", "a", 0), (n, None, "a", 0), (n + 1, "", "f", 0), (3, "tie", "a", 0), (3, "tie", "a", 0)], DOCS)


def test_shards_hold_near_equal_bytes_and_gapless_positions(spark):
    docs = documents(spark)
    rows = shard_by_slots(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    places, sizes = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.position)
        sizes[r.shard] += r.size
        if r.doc_id != 3:
            raw = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert sorted(places) == list(range(8)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert shard_by_slots(docs.limit(0)).count() == 0


def test_rebalancing_moves_few_slots(spark):
    sizes = spark.range(64).select(F.col("id").cast("int").alias("slot"), (F.col("id") * 10 + 100).alias("bytes"))
    first = new_slot_map(sizes, 4, 64)
    grown = sizes.withColumn("bytes", F.when(F.col("slot") == 0, F.lit(3000)).otherwise(F.col("bytes")))
    old = {r.slot: r.shard for r in first.collect()}
    for shards in (4, 5):
        second = rebalanced_slot_map(first, grown, shards).collect()
        load = Counter()
        held = {r.slot: r.bytes for r in grown.collect()}
        for r in second:
            load[r.shard] += held[r.slot]
        assert {r.version for r in second} == {2} and sorted(r.slot for r in second) == list(range(64))
        assert len(load) == shards and max(load.values()) < 1.1 * min(load.values())
        assert sum(old[r.slot] != r.shard for r in second) < 64 * (0.15 if shards == 4 else 0.4)


def test_a_stored_map_keeps_most_documents_in_their_shards(spark, tmp_path):
    docs, store = documents(spark).filter("doc_id <> 3"), str(tmp_path / "slots")
    grown = docs.union(spark.createDataFrame([(10_000 + i, "new " * (i % 50), "a", 0) for i in range(60)], DOCS))
    first = {r.doc_id: r.shard for r in shard_by_slots(docs, slots=256, store=store).collect()}
    second = shard_by_slots(grown, slots=256, store=store).collect()
    load = Counter()
    for r in second:
        load[r.shard] += r.size
    assert len(second) == grown.count() and max(load.values()) < 1.1 * min(load.values())
    assert sum(first[r.doc_id] != r.shard for r in second if r.doc_id in first) < 0.25 * len(first)
    versions = spark.read.parquet(store).groupBy("version").count().orderBy("version").collect()
    assert [tuple(v) for v in versions] == [(1, 256), (2, 256)]
    with pytest.raises(ValueError, match="128 slots"):
        shard_by_slots(docs, slots=128, store=store)


def expected_targets(sizes):
    """Share the total by weight, and the excess over three times a source's size again, until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while True:
        share = left / max(sum(weight[s] for s in open_sources), 1)
        full = {s for s in open_sources if share * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_sources}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full


def test_mix_reaches_the_targets(spark):
    docs = documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target, longest = Counter(), Counter(), {}, Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 3
    expected = expected_targets(sizes)
    for source in sizes:
        assert abs(target[source] - expected[source]) < 1e-6 * max(1, expected[source])
        assert abs(taken[source] - target[source]) <= longest[source] / 2 + 1e-6
    again = mix_sources(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.copies) for r in rows) == Counter((r.doc_id, r.copies) for r in again)
    mixed = apply_mix(docs.filter("doc_id > 3"))
    alone = {r.doc_id: r.copies for r in mix_sources(docs.filter("doc_id > 3")).collect() if r.copies}
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == alone
    assert mix_sources(docs.limit(0)).count() == 0


def test_machine_equals_the_sum_over_all_pairs():
    feature, value, text = features(pa.array(["some words and some more", ""]))
    model = FactorisationMachine()
    score = model.score(feature, value, text)
    for row in (0, 1):
        f, x = feature[text == row], value[text == row]
        raw = model.bias + model.weights[f, 0] @ x + sum(
            x[i] * x[j] * (model.weights[f[i], 1:] @ model.weights[f[j], 1:]) for i in range(len(f)) for j in range(i))
        assert abs(score[row] - 1 / (1 + np.exp(-raw))) < 1e-12


def test_quality_on_held_out_rows(spark):
    # Bad texts repeat a word; the good ones don't.
    rows = [(i, " ".join(f"w{i * 7 + j * 13}" for j in range(30)) if i % 4 else f"w{i} " * 30, i % 4 > 0) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    labelled = docs.filter("doc_id % 5 > 0").select("text", F.col("good").cast("int").alias("label")).union(spark.createDataFrame([(None, None)], "text string, label int"))
    fitted = fit_quality_model(labelled)
    good = dict(docs.select("doc_id", "good").collect())
    held = quality_scores(docs.filter("doc_id % 5 = 0"), fitted).collect()
    assert np.mean([(r.score >= 0.5) == good[r.doc_id] for r in held]) > 0.97
    kept = keep_good(docs, fitted)
    assert kept.columns == docs.columns and kept.filter("good").count() >= 590 and kept.filter("NOT good").count() <= 10
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (2, "x " * 100_000, 3)], "doc_id bigint, text string, score int")
    scores = {r.doc_id: r.score for r in quality_scores(odd, fitted).collect()}
    assert scores[None] == scores[1] and all(0 <= s <= 1 for s in scores.values())
    assert fit_quality_model(labelled.limit(0)) is None and quality_scores(docs.limit(0), None).count() == 0


def test_licences_are_found_in_other_clothes(spark):
    mit = LICENSES[0][0]
    dressed = "Copyright (c) 2020 Somebody\n" + mit.upper().replace(", ", " ,\n").replace("SUBLICENSE", "SUB-LICENCE")
    rows = [(1, dressed), (2, mit.replace("free of charge", "for a fee")), (3, "text\nreleased under the MIT licence\nmore"), (4, None), (None, ""), (1, dressed)]
    rows += [(10 + i, text) for i, (text, _) in enumerate(LICENSES)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("license", F.lit("clash"))
    found = [(r.doc_id, r.license, r.notices) for r in license_matches(docs).collect()]
    by_id = {i: (name, notices) for i, name, notices in found}
    assert len(found) == len(rows) and by_id[1][0] == "MIT" and by_id[2] == by_id[4] == by_id[None] == (None, [])
    assert by_id[3] == (None, ["MIT"])
    assert [by_id[10 + i][0] for i in range(len(LICENSES))] == [name for _, name in LICENSES]
    assert license_matches(docs.limit(0)).count() == 0


def test_long_licences_are_found_whatever_their_line_breaks(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    whole = {name: text for text, name in reversed(LICENSES)}
    wide = [re.sub(r"(?<=[a-z,;]) *\n *(?=[a-z])", " ", whole[name]) for name in names]
    moved = whole["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    titled = "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\n\n" + next(text for text, name in LICENSES if name == "BSD-3-Clause")
    # A clause made up for the test.
    changed = whole["Apache-2.0"].replace("(c) You must retain", "(c) You may drop")
    texts = [*[whole[name] for name in names], *wide, moved, titled, changed]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.license for r in license_matches(docs).orderBy("doc_id").collect()] == [*names, *names, "GPL-2.0", "BSD-3-Clause", None]


def test_headers_of_source_files_name_their_licence(spark):
    apache = """# Copyright 2020 Somebody
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    texts = [apache, gpl, mpl, "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", f"{mpl}\n\n{apache}\ncode"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.notices for r in license_matches(docs).orderBy("doc_id").collect()] == [
        ["Apache-2.0"], ["GPL-3.0"], ["MPL-2.0"], ["GPL-2.0"], ["MPL-2.0", "Apache-2.0"]]
