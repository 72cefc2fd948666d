import random
from collections import Counter

import numpy as np

from drivelens.llm.near_dedup import dart_signatures, keep_one_of_each_group, near_duplicate_groups


def similarity(a, b):
    """Weighted Jaccard similarity of five-word shingles, by definition."""
    bags = []
    for text in (a, b):
        words = (text or "").lower().split()
        bags.append(Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))))
    low, high = sum((bags[0] & bags[1]).values()), sum((bags[0] | bags[1]).values())
    return low / high if high else 0.0


def groups_by_definition(rows):
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if i < j and similarity(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_signatures_agree_as_often_as_the_weighted_sets_are_similar():
    elements = np.arange(1, 41, dtype=np.uint64)
    a, b = np.linspace(0.2, 3.1, 40), np.linspace(3.1, 0.2, 40)
    first = dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 40), 2, 4000)
    assert np.isfinite(first).all()
    assert abs((first[0] == first[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_groups_match_comparison_of_all_pairs(spark):
    source = random.Random(4)
    rows = []
    for _ in range(12):
        words = [f"w{source.randrange(5000)}" for _ in range(source.choice([3, 40, 150]))]
        for copy in range(source.choice([1, 2, 12])):
            changed = [f"c{source.randrange(5000)}" if copy and source.random() < 0.012 else w for w in words]
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows), "Again and again " * 60), (len(rows) + 1, "again  and again\n" * 58)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), block=4)
    assert {r.doc_id: r.group_id for r in found.collect()} == groups_by_definition(rows)


def test_odd_rows(spark):
    rows = [(1, "", 0), (2, None, 0), (3, "  ", 0), (4, "", 0), (5, "one two", 0), (6, "one two", 0), (7, "one two three", 0), (None, "one two", 0),
            (8, "x", 0), (8, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, group_id int")
    found = sorted(((r.doc_id or 0), r.group_id) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, 5), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7), (8, 8), (8, 8)]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
