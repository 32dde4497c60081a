"""Passage search against a plain edit distance."""

import random

from slotwise.llm.decontaminate import PassageFinder, best_match, find_leaks, without_leaks


def plain_distance(item, passage):
    row = [0] * (len(passage) + 1)
    for i, a in enumerate(item, 1):
        row, last = [i], row
        for j, b in enumerate(passage, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def edited(text, edits, source):
    signs = list(text)
    for _ in range(edits):
        at = source.randrange(len(signs))
        signs[at : at + 1] = source.choice([[], ["q"], ["q", signs[at]]])
    return "".join(signs)


def test_distance():
    source = random.Random(1)
    for _ in range(300):
        item = "".join(source.choices("abc", k=source.randint(1, 70)))
        passage = "".join(source.choices("abc", k=source.randint(0, 90)))
        assert best_match(item, passage)[0] == plain_distance(item, passage)


def test_every_passage_within_the_budget_is_found(prose):
    source = random.Random(2)
    items = [(i, prose(30, i)) for i in range(8)]
    finder = PassageFinder(items, 0.05)
    for trial in range(120):
        item_id, item = items[trial % 8]
        passage = edited(item, trial % 12, source)
        text = f"{prose(20, trial)} {passage} {prose(20, trial + 1)}"
        found = finder.find(text)
        distance = plain_distance(item, text)
        assert ({i: f[0] for i, f in found.items()}) == ({item_id: distance} if distance <= len(item) // 20 else {})
        for distance, start, end in found.values():
            assert plain_distance(item, text[start:end]) == distance


def test_short_items_are_whole_lines_and_unspaced_ones_are_passages():
    question, name = "哪一个城市是这个国家的首都，并且拥有最多的居民和最古老的大学？", "Blue Whale?"
    finder = PassageFinder([(1, question), (2, name.lower()), (3, "")], 0.05)
    assert finder.find(f"前面的话{question}后面的话") == {1: (0, 4, 4 + len(question))}
    assert finder.find("The answer is the blue whale? No.") == {}
    assert finder.find("First  line\n\n  Blue\twhale? \nlast") == {2: (0, 11, 22)}


def test_leaking_documents_go(spark, table, prose):
    items = [(1, prose(40, 1)), (2, prose(40, 2)), (2, prose(40, 2)), (None, prose(40, 3)), (4, None), (5, "too short"), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [prose(300, 9), f"Before.\n{items[0][1].upper()}\n after", items[1][1], items[3][1], None, "", "too short"]
    docs = table(texts + [items[1][1] * 3], ", item_id int, edits int")
    leaks = find_leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in leaks.collect()) == [(1, 1, 0), (2, 2, 0), (6, 5, 0), (7, 2, 0)]
    blocks = find_leaks(docs, benchmark, block_chars=100)
    assert sorted(blocks.collect()) == sorted(leaks.collect())
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [0, 3, 4, 5]
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0
