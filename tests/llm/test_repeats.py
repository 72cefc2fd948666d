import random
import re

import numpy as np

from drivelens.llm import repeats
from drivelens.llm.repeats import first_equal, rolling_hashes, sliding_minimum, without_repeats

SCHEMA = "doc_id bigint, text string, key string, start int"


def expected(texts, size=20):
    """The definition, by a dictionary of all windows: doc_id to (words, removed, kept text)."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, out = {}, {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), (i, at))
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] != (i, at) for k in range(size)}
        out[i] = len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)
    return out


def documents():
    """Made-up texts with shared passages, whole copies, self-repetition and unusual white space."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "naïve x", "|"]
    passages = [" ".join(draw.choices(vocabulary, k=k)) for k in (20, 25, 60, 19)]
    texts = {}
    for i in range(1, 160):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 60))) for _ in range(3)]
        texts[i] = "  \t".join([parts[0], draw.choice(passages), parts[1], *draw.choices(passages, k=i % 2), parts[2]])
    for i in range(160, 190):
        texts[i] = texts[3]
    line = " ".join(draw.choices(vocabulary, k=12))  # common line with different surroundings
    for i in range(190, 260):
        texts[i] = " ".join([*draw.choices(vocabulary, k=15), line, *draw.choices(vocabulary, k=15)])
    return texts | {260: None, 261: "", 262: " \n ", 263: "la " * 500, 264: "a b " * 9, 265: " ".join(vocabulary * 20)}


def test_passages_match_the_definition(spark):
    texts = documents()
    rows = [(i, t, "", 0) for i, t in texts.items()]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, texts[3], "", 0), (5, texts[5], "", 0)], SCHEMA).repartition(5)
    found = without_repeats(table).collect()
    true = expected(texts)
    assert len(found) == len(texts) + 2
    for r in found:
        if r.doc_id is None:
            assert (r.n_removed, r.text) == (0, " ".join(re.findall(r"[^\x20\x09-\x0D]+", texts[3])))
        else:
            assert (r.n_words, r.n_removed, r.text) == true[r.doc_id]
    assert without_repeats(table.limit(0)).count() == 0


def test_crowded_buckets_are_dealt_out_again(spark, monkeypatch):
    texts, phrases, made = documents(), [], repeats._settle
    monkeypatch.setattr(repeats, "_settle", lambda size, phrase, slice_bytes: phrases.append(phrase) or made(size, phrase, slice_bytes))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    try:
        found = without_repeats(spark.createDataFrame([(i, t, "", 0) for i, t in texts.items()], SCHEMA), slice_bytes=600).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    true = expected(texts)
    assert phrases == [6, 12, 20] and all((r.n_words, r.n_removed, r.text) == true[r.doc_id] for r in found)


def test_equal_hashes_are_no_proof():
    words = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3])
    assert first_equal(np.zeros(7, np.uint64), words, np.arange(7), 3).tolist() == [0, 1, 2, 3, 4, 5, 0]


def test_rolling_hashes_and_minima():
    words = np.array([5, 6, 7, 5, 6, 7, 8], np.uint64)
    hashes = rolling_hashes(words, 3)
    assert len(hashes) == 5 and hashes[0] == hashes[3] and len(set(hashes.tolist())) == 4 and len(rolling_hashes(words, 8)) == 0
    values = np.array([4, 2, 9, 7, 8, 1, 3])
    for size in range(1, 8):
        assert sliding_minimum(values, size).tolist() == [min(values[i:i + size]) for i in range(8 - size)]
