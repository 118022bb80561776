import hashlib
import heapq
import os
import random
from collections import Counter

import pytest
from direct_answers import lower
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersieve.llm import jobs
from ordersieve.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from ordersieve.llm.conversations import join_chunks, parse_chunk, repair_conversations
from ordersieve.llm.spelling import spelling_variants, words_one_edit_apart

RNG = random.Random(11)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Texts made up for the test: repeats, white space, special tokens and characters of all kinds."""
    mixed = ["".join(RNG.choices("aeinst hr'lL\n\t019.-ÄéßЖ́", k=200)) for _ in range(300)]
    wild = ["".join(chr(RNG.choice([RNG.randrange(1, 0xD800), RNG.randrange(0xE000, 0x110000), 32])) for _ in range(40))
            for _ in range(300)]
    return ["", " ", "a", "a" * 3001, "ab" * 2000, "  \n\n x", "it's we'll I'D", "<|endoftext|>", "x <|endoftext|><|endoftext|> y",
            "漢字 \x1c\x85\xa0 😀", "one " * 30_000, *mixed, *wild]


def test_tokens_and_decoded_texts_equal_the_library(vocabulary):
    coder, library = BytePairCodec(vocabulary), Tokenizer.from_file(vocabulary)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
        assert coder.decode(coder.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_cut_characters_decode_as_the_library_does(vocabulary):
    coder, library = BytePairCodec(vocabulary), Tokenizer.from_file(vocabulary)
    ids = coder.encode("漢字😀 é")
    for n in range(len(ids)):
        assert coder.decode(ids[n:]) == library.decode(ids[n:].tolist(), skip_special_tokens=False)


def test_encoded_documents_round_trip(spark, documents, vocabulary):
    docs = [(i, t) for i, t in enumerate(["", None, "same", "same", *odd_texts()[:40]])]
    table = documents([*docs, (None, "no id")]).withColumn("ids", F.lit("clashing"))
    rows = decode_documents(encode_documents(table, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in docs} | {None: "no id"} and len(rows) == len(docs) + 1
    assert encode_documents(documents([]), vocabulary).collect() == []


def test_encoded_documents_job(spark, data_root, vocabulary):
    folder = f"{data_root}/odd"
    library = Tokenizer.from_file(vocabulary)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or "")] += 1
    assert Counter(map(tuple, jobs.encoded_documents(spark, folder).collect())) == expected


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def variants(texts):
    """Every word compared with every other."""
    found = Counter()
    for text in texts:
        word = ""
        for c in lower(text) + " ":
            if c.isascii() and c.isalpha() or "\xc0" <= c <= "\xff":
                word += c
            elif word:
                found[word] += 1
                word = ""
    n = {w: c for w, c in found.items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def word_texts():
    """Words made up for the test, few letters so that many are near each other."""
    words = ["".join(RNG.choices("abé", k=RNG.randrange(4, 9))) for _ in range(250)]
    texts = [" ".join(RNG.choices(words, weights=range(1, 251), k=400)).title() for _ in range(30)]
    return [*texts, None, "", "aaaaaa" * 5000 + " x" * 3, "Ünder×score_÷ " * 4, *["chain " * n + "chainé " * 3 * n for n in (5, 5)]]


def test_spelling_variants_equal_all_pairs(documents):
    texts = word_texts()
    docs = documents(enumerate([*texts, "aaaaaa" * 5000, "aaaaaa" * 5000])).withColumn("word", F.lit("clashing"))
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == variants([*texts, "aaaaaa" * 5000, "aaaaaa" * 5000])
    assert spelling_variants(documents([])).collect() == []


def test_halves_of_many_words_are_compared_in_tiles(spark):
    words = sorted({"".join(RNG.choices("ab", k=RNG.randrange(5, 10))) for _ in range(400)})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for tile_rows in (7, 4096):
        pairs = [tuple(sorted(p)) for p in words_one_edit_apart(table, 5, tile_rows).collect()]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == {(a, b) for a in words for b in words if a < b and one_edit_apart(a, b)}


NEXT = {("0", "s"): "1", ("0", "u"): "2", ("1", "u"): "2", ("2", "a"): "3", ("3", "u"): "2"}


def cheapest_repair(marks):
    """(cost, audit) by trying all edits, cheapest first, over the states of the pattern (s?(ua)+)?."""
    waiting, done = [(0, "", 0, "0")], set()
    while True:
        cost, audit, i, state = heapq.heappop(waiting)
        if i == len(marks) and state in "03":
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(marks):
            heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, state))
            role, fault = marks[i]
            if fault not in "bd":
                more = 5 * (fault == "t")
                steps += [(more, "K", i + 1, role), *((1 + more, "R", i + 1, r) for r in "ua")]
        for more, edit, at, role in steps:
            if (state, role) in NEXT:
                heapq.heappush(waiting, (cost + more, audit + edit, at, NEXT[state, role]))


def test_repairs_are_the_cheapest_whole_and_in_chunks():
    for length in [*range(12), 700] * 12:
        marks = ["".join((RNG.choice("suuaa-"), RNG.choice(".....btd"))) for _ in range(length)]
        cuts = [0, *sorted(RNG.choices(range(length + 1), k=RNG.randrange(3))), length]
        chunks = ["".join(marks[a:b]) for a, b in zip(cuts, cuts[1:])]
        steps = [[{"entry": e, "exit": top, "cost": c, "audit": a} for e in ("", "s", "u", "P")
                  for top, c, a in parse_chunk(chunk, e, i == len(chunks) - 1)] for i, chunk in enumerate(chunks)]
        cost, parts = join_chunks([{"steps": s} for s in steps])
        assert (cost, "".join(audit for _, audit in parts)) == cheapest_repair(marks)


def test_repaired_conversations(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
             (2, None, "user", "First?"), (2, 3, "user", "Again?"), (2, 3, "user", "Again?"), (2, 6, "assistant", "cut o"),
             (3, 0, None, None), (3, 1, "assistant", " \n"), (None, 0, "user", "Nobody's."),
             *[(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]]
    table = spark.createDataFrame([(*t, 7) for t in turns], "conv_id bigint, turn bigint, role string, text string, row int")
    found = repair_conversations(table.repartition(5))
    rows = {r.conv_id: r.asDict() for r in found.conversations.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["cost"] == 0 and rows[1]["audit"] == "KKK" and rows[4]["audit"] == "K" * 3000
    assert rows[2] == {"conv_id": 2, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 5,
                       "audit": "KRDD"}
    assert (rows[3]["blank"], rows[3]["cost"], rows[3]["audit"]) == (2, 4, "DD")
    said = {}
    for r in found.messages.orderBy("conv_id", "position").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said[2] == [("user", "First?"), ("assistant", "Again?")] and 3 not in said
    assert said[4] == [t[2:] for t in turns if t[0] == 4]
    assert repair_conversations(table.limit(0)).conversations.collect() == []
