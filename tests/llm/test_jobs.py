"""The jobs' columns on whole tables, against plain statements of their results."""

import base64
import hashlib

from direct_answers import contamination, near_groups, passages, sha256

from ordersieve.llm import jobs


def _pairs(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def test_overlap_with_the_benchmark(spark, data_root, sample_docs):
    folder = f"{data_root}/sf0.001"
    items = [(i, t) for i, t in _pairs(spark, folder, "benchmark", "item_id", "text") if i is not None and t is not None]
    expected = {d: (n, hit, len(named), sha256(",".join(named)), hit > 0)
                for d, (n, hit, named) in contamination(sample_docs, items).items()}
    rows = jobs.benchmark_overlap(spark, folder).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected and any(r.contaminated for r in rows)


def test_near_duplicate_documents(spark, data_root, sample_docs):
    rows = jobs.near_duplicate_documents(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == near_groups(sample_docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and not all(r.kept for r in rows)


def test_removed_passages(spark, data_root, sample_docs):
    rows = jobs.passages_removed(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == {
        d: (n, gone, sha256(kept)) for d, (n, gone, kept) in passages(sample_docs).items()}


def test_archived_pages(spark, data_root):
    folder, first, expected = f"{data_root}/sf0.001", {}, {}
    for page_id, html in sorted(_pairs(spark, folder, "pages", "page_id", "html")):
        payload = (html or "").encode()
        same = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (len(payload), digest, "response" if same == page_id else "revisit", None if same == page_id else same)
    rows = jobs.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == expected


def test_packed_documents_lie_gapless(spark, data_root, sample_docs):
    rows = jobs.packed_documents(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id for r in rows} == {d for d, _ in sample_docs}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096
    assert len(sequences) <= 1.02 * sum(sequences.values()) / 4096 + 1


def test_vectors_of_the_table(spark, data_root):
    rows = jobs.near_duplicate_embeddings(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").count()
    assert all(r.kept == (r.vec_id == r.component_id) and (r.n_links > 0 or r.kept) for r in rows)
