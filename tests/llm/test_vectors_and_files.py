import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from direct_answers import groups

from ordersieve.llm.embedding_dedup import near_duplicate_vectors
from ordersieve.llm.packing import best_fit, pack_documents
from ordersieve.llm.warc import frame_places, parse_records, read_archives, read_frame, write_archives

VECTORS = "vec_id bigint, embedding array<float>, label int"


def expected_links(rows, least=0.93):
    usable = {}
    for i, v, label in rows:
        x = np.array([np.nan if y is None else y for y in v or [0.0]], float)
        if label is not None and np.isfinite(x).all() and x.any():
            usable[i] = (x / np.linalg.norm(x), label)
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][1] == usable[b][1]
             and usable[a][0] @ usable[b][0] >= least]
    ends = [x for pair in links for x in pair]
    return {i: (ends.count(i), g) for i, g in groups([r[0] for r in rows], links).items()}


def test_vector_groups_equal_all_pairs(spark, data_root):
    # Made-up vectors: tight groups, exact copies and unusable ones.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[0][1], 0) for i in range(30)] + [(400, rows[0][1], None), (401, None, 0), (402, [0.0] * 16, 0),
             (403, [float("nan")] * 16, 0), (404, [None, *[1.0] * 15], 0), (405, [], 0), (406, [float("inf")] * 16, 1)]
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS id", "2 AS cell")
    for options in ({}, {"cell_vectors": 40, "block": 25}):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame, **options).collect()}
        assert got == expected_links([(i, np.float32(v).tolist() if v and None not in v else v, x) for i, v, x in rows])
    assert near_duplicate_vectors(frame.limit(0)).collect() == []
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, cell_vectors=50).collect()}
    assert got == expected_links([(r.vec_id, r.embedding, r.label) for r in table.collect()])


def test_vectors_that_vary_in_few_directions_keep_links_across_cells(spark):
    # Made-up vectors: 384 dimensions, of which three hold nearly all differences.
    values = np.random.default_rng(8).normal(size=(600, 384)) * np.where(np.arange(384) < 3, 1, 0.002)
    rows = [(i, np.float32(v).tolist(), 0) for i, v in enumerate(values)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), cell_vectors=40).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected_links(rows)


def test_intermediate_copies_of_vectors_stay_small(spark):
    # Made-up vectors in all directions: nearly every cell border is close to every vector.
    values = np.random.default_rng(5).normal(size=(4_000, 64))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(values)], VECTORS)
    folder = spark.conf.get("spark.checkpoint.dir")

    def stored():
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored()
    near_duplicate_vectors(frame, cell_vectors=100)
    assert stored() - before < 4_000 * 64 * 4


def test_repeated_vectors_give_as_many_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/ 2\n", "<p>x</p>"), (3, None, None), (4, "u", ""),
             (5, "http://ü", "é\r\n\r\nWARC/1.1 " * 5000), (0, "late", "<p>x</p>"), (None, "n", "<p>x</p>")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 AS digest")
    archives = write_archives(frame, frame_bytes=1000, bundle_bytes=100_000)
    got = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 0, 2: 0, 4: 3}
    assert got[5].payload == pages[4][2]
    for bundle in archives.collect():
        for entry in bundle["index"]:
            unpacked = read_frame(bundle.content, frame_places(bundle.content)[entry.frame])
            fields, _ = next(parse_records(unpacked[entry.offset:entry.offset + entry.length]))
            assert fields["WARC-Record-ID"] == f"<{entry.record_id}>"
    small = {r.page_id: r.record_type for r in read_archives(write_archives(frame, min_payload=9)).collect()}
    assert set(small.values()) == {"response"}
    assert read_archives(write_archives(frame.limit(0))).collect() == []


def test_best_fit_fills_the_tightest_open_bin():
    assert best_fit([6, 5, 4, 3, 2], 10, 8) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])
    # With one open bin, the fuller of two is closed.
    assert best_fit([6, 5, 4, 5], 10, 1)[0] == [0, 1, 2, 1] or best_fit([6, 5, 4, 5], 10, 1)[0] == [0, 1, 1, 2]


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_holds_every_token_once(documents, sample_docs, length):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts with odd spaces, signs and a special token's string.
    docs = sample_docs + [(10_000, None), (10_001, ""), (10_002, "a b c 'S they'll <|endoftext|>x É é \x1c z"),
                          (10_004, "near İstanbul and İzmir"),
                          (10_003, " ".join(random.Random(1).choices("ab cd-ef 12,5 ÄÖ".split(" "), k=9000)))]
    pieces = pack_documents(documents(docs), path, length=length, group_pieces=100).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        mine = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(mine.ids), "<u4").tolist() == ids
        assert mine.start.tolist() == list(range(0, len(ids), length))
        assert all(zlib.crc32(i) == c for i, c in zip(mine.ids, mine.ids_crc32))
    filled = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in filled:
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= length
    assert filled.ngroups <= 1.05 * pieces.length.sum() / length + 4
    assert pack_documents(documents([]), path).collect() == []
