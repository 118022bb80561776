import random

from direct_answers import contamination, near_groups, passages

from ordersieve.llm.decontaminate import decontaminate
from ordersieve.llm.line_dedup import patience_match, remove_shared_lines
from ordersieve.llm.near_dedup import near_duplicates
from ordersieve.llm.substring_dedup import remove_repeated_passages

# Texts made up for the tests: words drawn from a short list.
RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def edited(text, changes):
    words = text.split(" ")
    for i in RNG.sample(range(len(words)), changes):
        words[i] = f"new{RNG.randrange(10 ** 6)}"
    return " ".join(words)


def odd_docs():
    base, long, shared = prose(300), prose(4000), prose(80)
    texts = [None, "", " \n\t ", "one", "One", "two words", "two words", base, base, base.upper(), edited(base, 4),
             edited(base, 20), long, edited(long, 30), "ümlaut ÜMLAUT naïve " * 30,
             *[f"{prose(30)}\n{shared} {prose(20)}" for _ in range(6)], "same " * 200, "same " * 220]
    return list(enumerate(texts, 10))


def test_near_duplicates_equal_all_pairs(documents, sample_docs):
    for docs in (odd_docs(), sample_docs):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(docs)).collect()}
        assert got == near_groups(docs)


def test_many_near_copies_form_one_group(documents):
    base = prose(200)
    docs = [(i, edited(base, 3)) for i in range(150)] + [(1000, prose(200)), (1001, None)]
    rows = near_duplicates(documents(docs)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {d: g for d, (_, g) in near_groups(docs).items()}


def test_chained_near_duplicates_are_followed(documents):
    chain = [prose(400)]
    for _ in range(12):
        chain.append(edited(chain[-1], 4))
    docs = list(enumerate(chain))
    RNG.shuffle(docs)
    rows = near_duplicates(documents(docs)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {d: g for d, (_, g) in near_groups(docs).items()}


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates(documents([])).collect() == []


def test_decontamination_equals_a_plain_search(spark, documents, sample_docs, data_root):
    bench = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    items = [(r.item_id, r.text) for r in bench.collect()]
    for limit in ({}, {"block_items": 9}, {"block_bytes": 600}):
        rows = decontaminate(documents(sample_docs), bench, **limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == contamination(sample_docs, items)
        assert any(r.contaminated for r in rows)


def test_decontamination_of_odd_rows(spark, documents):
    item = prose(25)
    items = [(1, item), (2, "only three words"), (3, "one"), (4, None), (5, "..."), (6, item), (20, prose(10))]
    docs = odd_docs() + [(90, f"x {item.upper()} y"), (91, item[:60]), (92, f"only three words, {item}; ONE"),
                         (93, "only three"), (94, f"{item} {item}")]
    bench = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 AS doc_id", "2 AS n_words")
    rows = decontaminate(documents(docs), bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == contamination(
        docs, [x for x in items if x[1] is not None])
    none = decontaminate(documents(docs), bench.limit(0)).collect()
    assert len(none) == len(docs) and not any(r.contaminated for r in none)
    assert decontaminate(documents([]), bench).collect() == []


def test_repeated_passages_equal_a_plain_search(documents, sample_docs):
    for docs in (odd_docs(), sample_docs):
        rows = remove_repeated_passages(documents(docs)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == passages(docs)
    short = [(i, prose(3) + " a b c d e " * 5) for i in range(9)]
    rows = remove_repeated_passages(documents(short), window=6).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == passages(short, 6)


def test_repeated_passages_of_repeated_and_unnamed_rows(documents):
    text = prose(70)
    docs = [(1, text), (1, text), (2, text), (None, text)]
    rows = remove_repeated_passages(documents(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 70)]
    assert remove_repeated_passages(documents([])).collect() == []


def test_patience_match_keeps_order():
    every = set(range(10))
    assert patience_match([1, 2, 3, 4, 5], [9, 2, 3, 8, 5], every) == [1, 2, 4]
    assert patience_match([0, 1, 2, 0], [9, 2, 1, 9], {2}) == [1]
    assert patience_match([7, 7, 7], [7, 7], every) == [0, 1]
    assert patience_match([], [1], every) == []


def test_shared_lines_leave_the_later_document(documents):
    a, b, c = prose(12), prose(15), prose(11)
    docs = [(1, f"{a}\n{b}\nshort"), (2, f"own line\n{a}\n{b}\nshort\n{c}"), (3, f"{c}\nshort"), (4, None), (5, ""),
            (6, f"{a}\n{b}\nshort"), (None, a)]
    frame = documents(docs).selectExpr("*", "7 AS n_lines", "doc_id AS first", "1 AS words")
    rows = {r.doc_id: r for r in remove_shared_lines(frame).collect()}
    assert {d: r.text for d, r in rows.items()} == {
        1: docs[0][1], 2: f"own line\n{c}", 3: "short", 4: None, 5: "", 6: "", None: a}
    assert (rows[2].n_lines, rows[2].n_removed, rows[2].first) == (5, 3, 2)
    assert remove_shared_lines(documents([])).collect() == []


def test_lines_that_the_first_holder_repeats_or_reorders_stay_once(documents):
    def around(*lines):
        return "\n".join([prose(12), *lines, prose(12)])
    twice, a, b = prose(14), [prose(12) for _ in range(3)], [prose(13) for _ in range(2)]
    docs = [(1, around(twice, prose(12), twice)), *[(i, around(twice)) for i in range(2, 6)],
            (10, around(*a, *b)), *[(i, around(*b, *a)) for i in range(11, 15)]]
    rows = {r.doc_id: r for r in remove_shared_lines(documents(docs)).collect()}
    assert {d: r.n_removed for d, r in rows.items()} == {
        1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 10: 0, 11: 3, 12: 5, 13: 5, 14: 5}


def test_passages_of_short_lines_leave_the_later_document(documents):
    verse = "\n".join(prose(n) for n in (8, 4, 7, 8, 3, 8))
    docs = [(1, verse), (2, verse), (3, f"{prose(6)}\n{prose(5)}\n{verse}\n{prose(7)}"), (4, "just\nsix words\nin three lines"),
            (5, "just\nsix words\nin three lines")]
    rows = {r.doc_id: r for r in remove_shared_lines(documents(docs)).collect()}
    assert {d: r.n_removed for d, r in rows.items()} == {1: 0, 2: 6, 3: 6, 4: 0, 5: 0}


def test_first_copy_of_every_long_line_stays(documents, sample_docs):
    def long_lines(texts):
        return {tuple(line.split()) for t in texts if t for line in t.split("\n") if len(line.split()) >= 10}
    rows = remove_shared_lines(documents(sample_docs)).collect()
    assert long_lines(r.text for r in rows) == long_lines(t for _, t in sample_docs)
    assert sum(r.n_removed for r in rows) > 0
