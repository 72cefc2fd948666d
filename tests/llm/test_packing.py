import os
import random

import numpy as np
import pytest

from drivelens.llm.packing import best_fit, packed_matrices
from drivelens.llm.tier_packing import balanced_steps, pack, pack_documents
from drivelens.llm.tokens import WordTokenizer, read_tokenizer

ROWS = [(1, "Hello, World! it's 42"), (2, None), (3, ""), (None, "naïve  café\x1cx"), (1, "Hello, World! it's 42"), (4, "long words " * 5000),
        (5, "<|endoftext|> within"), (6, " \n lead and trail \t ")]


def reference_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(read_tokenizer()).encode(text or "", add_special_tokens=False).ids + [2]


def assert_each_token_once(rows, lengths):
    reached = [0] * len(lengths)
    for doc, start, length in sorted(piece for row in rows for piece in row):
        assert start == reached[doc] and length > 0
        reached[doc] += length
    assert reached == lengths


@pytest.mark.parametrize("count", [0, 1, 7, 300])
def test_every_token_lies_in_one_piece(count):
    source = random.Random(count)
    lengths = [source.choice([1, 4095, 4096, 4097, 9000, source.randint(1, 3000)]) for _ in range(count)]
    windows, rows = pack(lengths), best_fit(lengths, 2048)
    assert_each_token_once(windows, lengths)
    assert_each_token_once(rows, lengths)
    full = [sum(n for _, _, n in w) for w in windows]
    assert all(n & (n - 1) == 0 and n <= 4096 for n in full)
    assert all(sum(n for _, _, n in r) <= 2048 for r in rows)
    if count == 300:
        assert len(rows) <= 1.03 * sum(lengths) / 2048
        steps = balanced_steps(windows, 65_536)
        by_step = {}
        for step, n in zip(steps, full):
            by_step.setdefault(step, []).append(n)
        assert all(len(set(s)) == 1 and sum(s) <= 65_536 for s in by_step.values())


def test_best_fit_takes_the_fullest_row_with_room():
    assert best_fit([6, 5, 4, 3], 10) == [[(0, 0, 6), (2, 0, 4)], [(1, 0, 5), (3, 0, 3)]]


def test_pieces_give_back_the_ids(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").selectExpr("*", "1 AS start", "2 AS ids").coalesce(1)
    found = {}
    for r in pack_documents(docs).collect():
        found.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, text in ROWS:
        expected = reference_ids(text)
        pieces = sorted(found[doc_id, len(expected)])
        copies = ROWS.count((doc_id, text))
        assert sum((ids for _, ids in pieces[::copies]), []) == expected
    assert pack_documents(docs.limit(0)).count() == 0


def test_matrices_give_back_the_ids(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").coalesce(1)
    found = {}
    for r in packed_matrices(docs, size=256).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == 256
        for doc, start, low, high in zip(r.documents, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            found.setdefault(doc, []).append((start, ids[low:high].tolist()))
            assert positions[low:high].tolist() == list(range(high - low))
    for doc_id, text in ROWS:
        assert sum((ids for _, ids in sorted(found[doc_id])[::ROWS.count((doc_id, text))]), []) == reference_ids(text)
    assert packed_matrices(docs.limit(0)).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        WordTokenizer(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
