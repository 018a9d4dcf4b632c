import hashlib
import os
import random

import numpy as np
import pytest

from tessera.llm.decontamination import drop_contaminated, find_contamination
from tessera.llm.exact_search import top_inner_products
from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tessera.llm.packing import pack_documents
from tessera.llm.token_counts import MODEL, TokenCounter, count_tokens
from tessera.llm.web_archive import archive_pages, find_captures
from tessera.session import scratch_path

COLUMNS = "doc_id long, text string"


def _text(seed, words=200):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefgh", k=5)) for _ in range(words))


def _edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = _text(1)
    rows = [
        (5, base), (3, _edited(base, 10)), (9, _edited(base, 10, 100)), (4, base.upper()), (1, _text(2)),
        (2, _edited(_text(2), *range(0, 200, 8))), (7, None), (8, None), (10, "!!"), (11, "!!"), (12, ""), (6, "a b"), (13, "A, b"), (None, _text(3)),
    ]
    docs = spark.createDataFrame([(*row, 0) for row in rows], COLUMNS + ", class_id int")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert [found[k] for k in (5, 3, 9, 4)] == [3] * 4
    assert (found[1], found[2], found[7], found[8], found[11], found[12], found[13]) == (1, 2, 7, 8, 10, 12, 6)
    kept = drop_near_duplicates(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 7, 8, 10, 12]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], COLUMNS)).count() == 0


def test_edited_benchmark_items_are_found(spark):
    item, other = _text(7, 40), _text(8, 30)
    edited = _edited(item, 5, 17, 30)
    rows = [(1, f"{_text(20)} {item} {_text(21)}"), (2, f"{_text(22)} {edited}"), (3, _text(23)), (4, None), (5, " ".join(item.split()[:12])), (6, "")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], COLUMNS + ", item_id int")
    items = spark.createDataFrame([(2, item), (1, item), (3, other), (4, None), (5, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, items).collect()}
    assert found.keys() == {(1, 1), (2, 1)}
    assert (found[1, 1].score, found[1, 1].first_word, found[1, 1].last_word) == (1.0, 200, 239)
    assert 0.6 <= found[2, 1].score < 1
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_edited_copies_of_short_items_are_found(spark):
    items = [(1, "alpha beta gamma delta epsilon"), (2, "one two three four"), (3, "red green blue")]
    texts = ["alpha beta changed delta epsilon", "one two more three four", "red green changed", "red green blue", "alpha beta changed delta", "one two"]
    docs = spark.createDataFrame([(k, f"{_text(100 + k)} {text} {_text(200 + k)}") for k, text in enumerate(texts)], COLUMNS)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, round(r.score, 3)) for r in found} == {(0, 1, 0.7), (1, 2, 0.875), (3, 3, 1.0)}


def test_items_with_regular_edits_are_found_without_another_copy(spark):
    items = [_text(30 + k, 40) for k in range(4)]
    copies = [_edited(items[k], *range(k + 3, 40, k + 4)) for k in range(3)]
    words = items[3].split()
    copies.append(" ".join(f"{a} {b} extra" for a, b in zip(words[::2], words[1::2])))
    docs = spark.createDataFrame([(k, f"{_text(40 + k)} {copy} {_text(50 + k)}") for k, copy in enumerate(copies)], COLUMNS)
    found = find_contamination(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(4)]


def test_items_with_a_passage_inserted_are_aligned_as_a_whole(spark):
    rows, items = [], []
    for k, (length, inserted) in enumerate([(20, 12), (40, 22), (40, 32), (40, 34)]):
        words = _text(60 + k, length).split()
        items.append((k, " ".join(words)))
        rows.append((k, " ".join([_text(70 + k), *words[: length // 2], _text(80 + k, inserted), *words[length // 2 :], _text(90 + k)])))
    found = find_contamination(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(items, "item_id long, text string"))
    places = {r.doc_id: (r.item_id, round(r.score, 3), r.first_word, r.last_word) for r in found.collect()}
    assert places == {0: (0, 0.7, 200, 231), 1: (1, 0.725, 200, 261), 2: (2, 0.6, 200, 271)}


def test_packing_covers_every_byte_once_without_overlap(spark):
    texts = ["x" * n for n in [1, 7, 64, 65, 200, 30, 30, 16, 15]] + ["é" * 20, None, ""]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), COLUMNS), (16, 64)).collect()
    for doc_id, text in enumerate(texts):
        at = 0
        for row in sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.start):
            assert row.start == at
            at += row.length
        assert at == len((text or "").encode())
    for sequence in {r.sequence_id for r in packed}:
        own = sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        used = sum(r.length for r in own)
        assert own[0].capacity == (16 if used <= 16 else 64)


def test_search_matches_a_full_product(spark):
    source = np.random.Generator(np.random.PCG64(1))
    rows = [(k, source.integers(-2, 3, 4).astype(float).tolist()) for k in range(300)]
    rows += [(300, None), (350, [1.0, None, 1.0, 1.0]), (400, [float("nan")] * 4), (450, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_inner_products(table.where("vec_id % 50 = 0"), table, 5).collect()
    vectors = np.floor(256 * np.array([v for _, v in rows[:300]]))
    for query in range(0, 300, 50):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n + 1, k, scores[k]) for n, k in enumerate(best)]
    assert len(found) == 30
    query = table.where("vec_id = 50")
    twice = top_inner_products(query.union(query), table, 5).collect()
    assert sorted((r.rank, r.vec_id) for r in twice) == sorted(2 * [(r.rank, r.vec_id) for r in found if r.query_id == 50])


def test_products_are_spread_over_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tessera.llm import exact_search

    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 20)
    parts, keep = [], exact_search.cut_lineage

    def counted(df):
        if "list" in df.columns:
            parts.append(df.select(F.spark_partition_id().alias("part")).distinct().count())
        return keep(df)

    monkeypatch.setattr(exact_search, "cut_lineage", counted)
    source = np.random.Generator(np.random.PCG64(1))
    table = spark.createDataFrame([(k, source.normal(size=4).tolist()) for k in range(400)], "vec_id long, embedding array<double>")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    assert top_inner_products(table.where("vec_id % 50 = 0"), table, 5).count() == 40
    for name in settings:
        spark.conf.unset(name)
    assert parts[0] >= 6  # of eight


def test_queries_are_copied_to_a_bounded_number_of_strips(spark, monkeypatch):
    from tessera.llm import exact_search

    for name, value in (("CANDIDATE_BLOCK", 7), ("QUERY_BLOCK", 3), ("MAX_STRIPS", 4), ("GROUP_VALUES", 40)):
        monkeypatch.setattr(exact_search, name, value)
    lists, keep = [], exact_search.cut_lineage

    def kept(df):
        out = keep(df)
        if "list" in df.columns:
            lists.append(out.select("list").distinct().count())
        return out

    monkeypatch.setattr(exact_search, "cut_lineage", kept)
    vectors = np.random.Generator(np.random.PCG64(2)).integers(-2, 3, (400, 4))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors.astype(float))], "vec_id long, embedding array<double>")
    found = top_inner_products(table.where("vec_id % 20 = 0"), table, 5).collect()
    scores = 65536 * vectors @ vectors.T
    best = {(q, n + 1, k, scores[q, k]) for q in range(0, 400, 20) for n, k in enumerate([k for k in np.lexsort((np.arange(400), -scores[q])) if k != q][:5])}
    assert {tuple(r) for r in found} == best and len(found) == 100
    assert lists == [8]  # two groups of queries, four strips


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_joined_chunks_count_like_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    counter, source = TokenCounter(path, chunk=40, overlap=4), random.Random(4)
    parts = ["a", "the", " ", "  ", "▁", "\n", "é", "漢", "ing", "<s>", "!", "0", "\x00", "\xa0", "z" * 60]
    texts = ["", " ", "x" * 500, *("".join(source.choices(parts, k=source.randrange(90))) for _ in range(500))]
    assert counter.count(texts) == [len(ids) for ids in counter.model.encode(texts)]
    scripts = ["".join(source.choices("漢字世界。aé한국", k=400)) for _ in range(100)]
    assert counter.count(scripts) == [len(ids) for ids in counter.model.encode(scripts)]
    assert len(counter._parts("漢字世界" * 100)) > 100
    row = count_tokens(spark.createDataFrame([(1, None)], COLUMNS), path).first()
    assert (row.n_bytes, row.n_tokens) == (0, 0)


def test_archives_return_every_page(spark):
    long, html = "<p>é</p>" * 200, "<p>short</p>"
    pages = [(1, "http://a.example.com/x?q=1#top", long), (2, "http://b.example.com/", long), (3, None, html), (4, "http://b.example.com/", html), (5, "HTTP://A.example.com/x?q=1", None)]
    path = scratch_path(spark, "archive-test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in archive_pages(table, path).collect()}
    for page_id, _, text in pages:
        payload = (text or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {1: ("revisit", 2), **{k: ("response", None) for k in (2, 3, 4, 5)}}
    captures = find_captures(spark, f"{path}/index", "http://b.example.com/")
    assert [(row["page_id"], payload.decode()) for row, payload in captures] == [(2, long), (4, html)]
    assert [row["page_id"] for row, _ in find_captures(spark, f"{path}/index", pages[0][1])] == [1, 5]
    assert find_captures(spark, f"{path}/index", "http://none.example.com/") == []


def test_records_of_several_parts_stay_in_one_file(spark, monkeypatch):
    from tessera.llm import web_archive

    for name, value in (("MEMBER_BYTES", 3000), ("FILE_BYTES", 4000), ("BLOCK_CAPTURES", 2), ("STRIDE", 3)):
        monkeypatch.setattr(web_archive, name, value)
    pages = [(k, f"http://{chr(97 + k % 5)}.example.com/{k % 11}", _text(k, 100 * (k % 17))) for k in range(60)]
    path = scratch_path(spark, "archive-test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    found = {r.page_id: r for r in archive_pages(table, path).collect()}
    assert {k: r.payload_digest for k, r in found.items()} == {k: hashlib.sha1(text.encode()).hexdigest() for k, _, text in pages}
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{path}/archives").select("length").collect()]
    assert len(sizes) > 10 and max(sizes) < 4000 + 8000
    for url in sorted({url for _, url, _ in pages})[::9]:
        captures = find_captures(spark, f"{path}/index", url)
        assert [(row["page_id"], payload.decode()) for row, payload in captures] == [(k, text) for k, u, text in pages if u == url]


def test_an_archive_of_many_records_needs_no_revisits(spark):
    pages = spark.range(6000).selectExpr("id as page_id", "cast(null as string) as url", "cast(id as string) as html").coalesce(1)
    found = archive_pages(pages, scratch_path(spark, "archive-test"))
    assert found.where("record_type = 'response' and refers_to is null").count() == 6000


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_tokens_are_counted_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (2, None, None)], "doc_id long, text string, `a.b-c` string")
    found = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).collect()
    assert [(r.doc_id, r["a.b-c"], r.n_bytes) for r in found] == [(1, "x", 7), (2, None, 0)] and found[1].n_tokens == 0
