"""Near duplicates, repeated passages, leaks and components, against brute force on made-up texts."""

import random

from quarterline.llm.components import components
from quarterline.llm.decontamination import contaminated
from quarterline.llm.near_duplicates import aligned_share, near_duplicates
from quarterline.llm.passages import cut_repeated_passages
from quarterline.llm.words import shingles, word_hashes


def invented(pick, count):
    """Made-up prose of that many words."""
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 7))) for _ in range(count))


def edited(pick, text, share):
    """The text with that share of its words replaced."""
    return " ".join(w if pick.random() > share else "changed" for w in text.split())


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, id string, class_id int")


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(row[k + 1], new[k]))
        row = new
    return row[-1]


def test_alignment_equals_the_full_table():
    pick = random.Random(4)
    for _ in range(1500):
        a = [pick.choice("abcdefgh") for _ in range(pick.randint(1, 30))]
        b = [pick.choice("abcdefgh") if pick.random() < 0.15 else x for x in a if pick.random() > 0.1] or ["a"]
        share = longest_common(a, b) / max(len(a), len(b))
        found = aligned_share(" ".join(a), " ".join(b), 0.7)
        assert found == share if share >= 0.7 else found < 0.7


def test_near_duplicates_form_classes(spark):
    pick = random.Random(5)
    base = [invented(pick, 200) for _ in range(4)]
    rows = [(10 * k, t) for k, t in enumerate(base)]
    rows += [(10 * k + j, edited(pick, t, 0.03)) for k, t in enumerate(base[:3]) for j in range(1, 6)]
    rows += [(100, base[3].upper()), (101, base[3]), (200, None), (201, None), (202, ""), (203, ""), (204, "a b"), (None, "a b")]
    shuffled = base[0].split()
    pick.shuffle(shuffled)
    rows.append((300, " ".join(shuffled)))
    found = {r.doc_id: (r.class_id, r.copies) for r in near_duplicates(docs_of(spark, rows)).collect()}
    assert len(found) == len(rows) - 1
    for k in range(3):
        assert all(found[10 * k + j] == (10 * k, 6) for j in range(6))
    assert found[100] == found[101] == found[30] == (30, 3)
    assert found[200] == (200, 1) and found[201] == (201, 1)
    assert found[202] == found[203] == (202, 2)
    assert found[204] == (204, 1) and found[300] == (300, 1)
    assert near_duplicates(docs_of(spark, [])).collect() == []


def test_copies_among_documents_with_shared_boilerplate(spark):
    pick = random.Random(8)
    top, end = invented(pick, 75), invented(pick, 75)
    rows = [(2 * k, f"{top} {invented(pick, 50)} {end}") for k in range(60)]
    rows += [(k + 1, edited(pick, t, 0.03)) for k, t in rows]
    found = {r.doc_id: (r.class_id, r.copies) for r in near_duplicates(docs_of(spark, rows)).collect()}
    assert found == {k: (k // 2 * 2, 2) for k in range(120)}


def test_copies_with_edits_all_over_are_found(spark):
    pick = random.Random(9)
    rows = [(2 * k, invented(pick, 200)) for k in range(60)]
    rows += [(k + 1, edited(pick, t, 0.12)) for k, t in rows]
    found = {r.doc_id: (r.class_id, r.copies) for r in near_duplicates(docs_of(spark, rows)).collect()}
    assert found == {k: (k // 2 * 2, 2) for k in range(120)}


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3), (7, 6)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


def test_passages_are_cut_from_later_documents_only(spark):
    pick = random.Random(6)
    passage, short = invented(pick, 70), invented(pick, 30)
    rows = [(k, f"{invented(pick, 40)} {passage}, {invented(pick, 30)}\n{short} {invented(pick, 25)}") for k in range(1, 6)]
    rows += [(6, rows[0][1]), (7, None), (8, ""), (None, rows[0][1]), (9, "same " * 300)]
    found = cut_repeated_passages(docs_of(spark, rows))
    assert found.columns == ["doc_id", "text", "id", "class_id", "cut_words"]
    after = {r.doc_id: r for r in found.collect()}
    texts = dict(rows)
    held = set(shingles(word_hashes(texts[1]), 50).tolist())
    assert after[1].text == texts[1] and after[9].text == texts[9]
    for k in range(2, 6):
        assert after[k].cut_words == 70 and passage not in after[k].text and short in after[k].text
        assert not held & set(shingles(word_hashes(after[k].text), 50).tolist())
    assert after[6].text == "" and after[7].text is None and after[8].text == "" and after[None].text == texts[1]
    assert cut_repeated_passages(docs_of(spark, [])).collect() == []


def test_passages_with_a_changed_word_are_cut(spark):
    pick = random.Random(10)
    passages = [invented(pick, 60).split() for _ in range(30)]
    rows = [(k, f"{invented(pick, 80)} {' '.join(p)} {invented(pick, 60)}") for k, p in enumerate(passages)]
    rows += [(100 + k, f"{invented(pick, 50)} {' '.join(p[:30] + ['changed'] + p[31:])} {invented(pick, 90)}") for k, p in enumerate(passages)]
    after = {r.doc_id: (r.cut_words, r.text) for r in cut_repeated_passages(docs_of(spark, rows)).collect()}
    for k, text in rows:
        assert after[k] == (0, text) if k < 100 else after[k][0] == 60 and "changed" not in after[k][1]


def test_edited_passages_among_documents_with_a_common_line(spark):
    pick = random.Random(11)
    line = invented(pick, 20)
    passages = [f"{line} {invented(pick, 40)}".split() for _ in range(12)]
    rows = [(k, f"{invented(pick, 60)} {line} {invented(pick, 60)}") for k in range(12)]
    rows += [(100 + k, f"{invented(pick, 60)} {' '.join(p)} {invented(pick, 60)}") for k, p in enumerate(passages)]
    rows += [(200 + k, f"{invented(pick, 60)} {' '.join(p[:30] + ['changed'] + p[31:])} {invented(pick, 60)}") for k, p in enumerate(passages)]
    after = {r.doc_id: r.cut_words for r in cut_repeated_passages(docs_of(spark, rows)).collect()}
    assert after == {k: 60 if k >= 200 else 0 for k, _ in rows}


def test_whole_and_edited_test_items_are_found(spark):
    pick = random.Random(7)
    items = [(k, invented(pick, 40)) for k in range(5)] + [(5, None), (6, "two words")]
    rows = [(k, f"{invented(pick, 80)} {t} {invented(pick, 50)}") for k, t in items[:5]]
    rows += [(10 + k, f"{invented(pick, 80)} {edited(pick, t, 0.06)} {invented(pick, 50)}") for k, t in items[:5]]
    rows += [(30 + k, invented(pick, 150)) for k in range(10)] + [(50, None), (51, ""), (None, items[0][1]), (52, "two words")]
    found = contaminated(docs_of(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    pairs = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert set(pairs) == {(k, k) for k in range(5)} | {(10 + k, k) for k in range(5)}
    assert all(pairs[k, k] == 1 for k in range(5))
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert contaminated(docs_of(spark, rows), empty).collect() == []
