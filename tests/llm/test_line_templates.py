"""Lines that recur across made-up documents."""

import random
import re

from slotwise.llm.line_templates import LEVELS, without_recurring_lines


def cleaned(docs):
    return {r.doc_id: r.text for r in without_recurring_lines(docs).collect()}


def test_templates_with_variable_fields(table, prose):
    own = [prose(30, i) for i in range(8)]
    passage = prose(60, 100)
    varied = passage.split()
    varied[20] = "another"
    texts = [
        f"{own[0]}\n{passage}\nPage 12 of 40 printed",
        f"{passage}\n{own[1]}",
        f"{own[2]}\n{' '.join(varied)}\nPage 3 of 7 printed\n",
        f"{own[3]}\n{own[3]}\n{own[3]}",
        "Well then\nyes",
        "Well then\nyes",
        None,
        "",
        f"{own[0]}\n{passage}\nPage 12 of 40 printed",
    ]
    docs = table(texts, ", line_no int, template int")
    assert cleaned(docs) == {
        0: texts[0],
        1: own[1],
        2: f"{own[2]}\n",
        3: texts[3],
        4: texts[4],
        5: "",
        6: None,
        7: "",
        8: "",
    }
    rows = without_recurring_lines(docs)
    assert rows.columns == docs.columns
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.collect())


def test_scattered_words_and_leading_words_vary(table, prose):
    line = prose(40, 1).split()

    def changed(*places):
        return " ".join("other" if i in places else word for i, word in enumerate(line))

    texts = [
        " ".join(line),
        changed(10, 35),
        changed(0, 5, 10, 15, 20, 25, 30, 35),
        " ".join(line[:-1]),
        "Posted by ann on 3 May",
        "Posted by joe on 17 May",
        "Posted for joe in 17 May",
    ]
    assert cleaned(table(texts)) == {**dict(enumerate(texts)), 1: "", 2: "", 5: ""}


def test_lines_that_differ_in_more_than_one_fifth_stay(table, prose):
    line = prose(40, 1).split()
    changed = ["other" if i % 4 == 0 else word for i, word in enumerate(line)]
    texts = [" ".join(line), " ".join(changed), " ".join(line[:-1])]
    assert cleaned(table(texts)) == dict(enumerate(texts))


def test_rows_of_numbers_recur_only_as_exact_text(table):
    texts = ["1 2 3 4\nTotal 10 20 30 40", "5 6 7 8\nTotal 11 21 31 41", "9 9 9 9\n1 2 3 4"]
    assert cleaned(table(texts)) == {0: texts[0], 1: texts[1], 2: "9 9 9 9"}


def test_long_texts_repeated_rows_null_ids_and_no_rows(table, prose):
    lines = [prose(8, i) for i in range(20_000)]
    docs = table([(1, "\n".join(lines)), (2, "\n".join([*lines, "the end of it all"])), (None, lines[0]), (1, "\n".join(lines))])
    found = sorted(((r.doc_id or 0), r.text) for r in without_recurring_lines(docs).collect())
    assert found == [(0, lines[0]), (1, "\n".join(lines)), (1, "\n".join(lines)), (2, "the end of it all")]
    assert without_recurring_lines(table([])).count() == 0


def test_short_and_unspaced_lines(table):
    sentence = "这是一个没有空格的很长的句子，它在两个文档中都出现。"
    texts = [f"{sentence}\nThree more words\n}}\n\n---", f"{sentence}\nother\n}}\n\n---\nThree more words", "Three other words"]
    assert cleaned(table(texts)) == {0: texts[0], 1: "other\n}\n\n---", 2: texts[2]}


def test_a_line_goes_only_if_an_alike_one_stays(table, prose):
    line = prose(10, 7).split()

    def changed(*places):
        return " ".join("other" if i in places else word for i, word in enumerate(line))

    # the second is like both others, which are not like each other
    texts = [changed(4, 5), changed(5, 6), changed(6, 7)]
    assert cleaned(table(texts)) == {0: texts[0], 1: "", 2: texts[2]}


def test_rows_that_share_an_id_keep_their_own_lines(table, prose):
    first, own, other = prose(9, 1), prose(9, 2), prose(9, 3)
    rows = [(1, first), (2, f"{own}\n{first}"), (2, f"{first}\n{other}\n{own}")]
    found = without_recurring_lines(table(rows)).collect()
    assert sorted(r.text for r in found) == sorted([first, own, f"{other}\n{own}"])


def plain_result(texts):
    """The same trees, built one line at a time."""

    def alike(a, b):
        same = [x for x, y in zip(a, b) if x == y]
        constant = sum(x != "<*>" for x in same)
        return (len(a) - len(same)) * 5 <= len(a) and constant >= 3 and constant * 2 >= len(a)

    first, opened = {}, {}
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            words = tuple("<*>" if re.search("[0-9]", word) else word for word in line.split())
            constant = sum(word != "<*>" for word in words)
            words = words if constant >= 3 and constant * 2 >= len(words) else (line,)
            opened[line] = words
            first.setdefault(words, doc_id)

    def descend(lines, holders, order):
        gone = {}
        for level in LEVELS:
            nodes = {}
            for words in lines:
                depth = min(level, len(words) // 2)
                nodes.setdefault((len(words), order(words)[:depth]), []).append(words)
            lines = []
            for members in nodes.values():
                # the earliest one stays; lines of one document never meet in this test
                kept, *others = sorted(members, key=first.get)
                for words in others:
                    if first[words] > first[kept] and words not in holders and alike(words, kept):
                        gone[words] = kept
                    else:
                        lines.append(words)
        return gone

    lines = [words for words in first if len(words) >= 5]
    gone = descend(lines, set(), lambda words: words)
    gone |= descend([w for w in lines if w not in gone], set(gone.values()), lambda words: words[::-1])
    return {
        doc_id: "\n".join(line for line in text.split("\n") if opened[line] not in gone and first[opened[line]] == doc_id)
        for doc_id, text in enumerate(texts)
    }


def test_trees_match_a_plain_version(table):
    source = random.Random(5)
    words = ["ash", "birch", "cedar", "elm"]
    patterns = [[source.choice(words) for _ in range(source.choice([5, 6, 10, 15, 30]))] for _ in range(25)]
    texts = []
    for _ in range(700):
        line = list(source.choice(patterns))
        for _ in range(source.randrange(4)):
            line[source.randrange(len(line))] = source.choice([*words, "7"])
        texts.append(" ".join(line))
    found = cleaned(table(texts))
    assert found == plain_result(texts)
    assert 200 < sum(text == "" for text in found.values()) < 690
