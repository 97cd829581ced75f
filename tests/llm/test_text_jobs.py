"""The jobs on texts against brute force, on small made-up rows with nulls, blanks, repeats and a long text."""

import base64
import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm import decontamination, near_duplicates, packing, quality, repeated_passages
from clickscope.llm import token_files, toxicity, url_reputation, warc
from clickscope.llm.files import deal_files
from clickscope.llm.labelled_pages import labelled_pages
from clickscope.llm.main_text import PageTree, train
from clickscope.llm.suffix_array import suffix_array
from clickscope.llm.tokenization import default_vocabulary
from clickscope.session import materialize, work_folder

SCHEMA = "doc_id long, text string, gram int, spans string"  # the last two clash with names used inside jobs


def make_texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base, shared = prose(150), prose(60)
    edited = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 9)]
    odd = [None, "", " \n\t ", "one", "one", "Two Words", "two words", "same " * 400, prose(30_000)]
    return odd + [base, base.upper(), *edited] + [f"{prose(40)} {shared}\n{prose(9 * k)}" for k in range(5)]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS)]
    return materialize(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-documents")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return [b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]


def test_near_duplicates(documents, nothing):
    sets = [set(shingles(t)) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    found = near_duplicates.find_near_duplicates(documents, 85)
    assert sorted(map(tuple, found.collect())) == expected
    assert near_duplicates.find_near_duplicates(nothing).count() == 0


def test_blocks_find_the_links_of_whole_groups():
    sets = [np.unique(np.array([hash(s) for s in shingles(t)], np.int64).view(np.uint64)) for t in TEXTS[9:19]]
    ids, whole = np.arange(10), np.zeros(10, int)
    together = near_duplicates.link_group(ids, sets, whole, 85)
    assert together.tolist() == [0, 1, *[0] * 8]  # the second has É for é, which is another letter
    across = near_duplicates.link_group(ids, sets, np.arange(10) % 2, 85)
    assert across.tolist() == together.tolist()


@pytest.mark.parametrize("percent, least, most, pairs", [(85, 1_000, 5_000, 600), (80, 100, 5_000, 3_000)])
def test_similar_sets_are_linked(percent, least, most, pairs):
    draw = np.random.default_rng(8)
    width, one_full = np.uint64(2**64 // near_duplicates.REGISTERS), 0
    for size in np.linspace(least, most, pairs).astype(int):
        union = np.unique(draw.integers(0, 1 << 64, size, np.uint64))
        place = draw.permutation(len(union))
        only = len(union) * (100 - percent) // 200
        sets = [np.delete(union, place[:only]), np.delete(union, place[only : 2 * only])]
        common = len(np.intersect1d(*sets))
        assert 100 * common >= percent * len(union)
        one_full += len({len(np.unique(s // width)) == near_duplicates.REGISTERS for s in sets}) == 2
        assert np.isin(*[near_duplicates.bands(near_duplicates.registers(s)) for s in sets]).any()
        assert near_duplicates.link_group(np.arange(2), sets, np.zeros(2, int), percent).tolist() == [0, 0]
    assert one_full > 10  # pairs of which only one text fills all registers


def test_suffix_array():
    draw = random.Random(2)
    for _ in range(500):
        text = draw.choices(range(draw.randint(1, 4)), k=draw.randrange(50))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("group_bytes", [1 << 20, 0])
def test_repeated_passages(documents, nothing, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)  # 0: count all stretches one by one
    contents = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[i : i + 200] for b in contents for i in range(len(b) - 199))
    expected = []
    for i, b in enumerate(contents):
        covered = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                covered[k : k + 200] = True
        expected.append((i, len(b), np.frombuffer(b, np.uint8)[~covered].tobytes()))
    found = repeated_passages.remove_repeats(documents)
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found.collect()) == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_benchmark_passages(spark, documents):
    words = TEXTS[8].split()
    near = " ".join([*words[200:258], "new", "words"])
    items = [(1, " ".join(words[50:90])), (2, near), (3, "nowhere " * 30), (4, None), (5, "ONE"), (6, " ")]
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(3, 5), (4, 5), (8, 1), (8, 2)]


def test_packing_and_token_files(spark, documents):
    vocabulary = default_vocabulary()
    folder = work_folder(spark, "test-tokens")
    files = materialize(token_files.write_tokens(documents, folder, vocabulary), "test-files")
    whole = {r.doc_id: r for r in token_files.read_tokens(files).collect()}
    ids = {r.doc_id: np.frombuffer(r.ids, "<u2").astype("<u4") for r in packing.tokenize(documents, vocabulary).collect()}
    place = 0
    for i in range(len(TEXTS)):
        assert tuple(whole[i]) == (i, place, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        place += len(ids[i])

    sequences, read = defaultdict(int), Counter()
    pieces = packing.pack(materialize(packing.tokenize(documents, vocabulary), "test-ids")).collect()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        sequences[p.sequence_id] += p.length
        read[p.doc_id] += p.length
    assert read == {i: len(x) for i, x in ids.items()}
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences.values())


def test_elias_fano():
    draw = np.random.default_rng(1)
    for count in (0, 1, 7, 3000):
        values = np.sort(draw.integers(0, 1 << 34, count))
        coded = token_files.EliasFano.encode(values)
        assert coded.decode().tolist() == values.tolist()
        assert all(coded[i] == values[i] for i in range(0, count, 41))


def test_archives(spark):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>" * 900), (2, None, "<p>é</p>" * 900), (3, "u", None), (4, "v", "")]
    pages += [(k, "w", f"<p>{k}</p>" * 700) for k in range(5, 40)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = materialize(warc.write_archives(warc.link_revisits(frame), work_folder(spark, "test-warc")), "test-list")
    rows = {r.page_id: r for r in warc.read_archives(files).collect()}
    for page_id, _, html in pages:
        content, row = (html or "").encode(), rows[page_id]
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(content), digest)
        assert row.refers_to == {1: 2, 3: 4}.get(page_id)
        assert (row.payload is None) if row.refers_to else bytes(row.payload) == content
    record = warc.build_record(1, "u", b"text", None)
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"text", b"tex"))


def test_every_file_can_have_a_task_of_its_own(spark):
    files = deal_files(spark.createDataFrame([(f"file-{i}",) for i in range(200)], "path string"))
    assert files.select(F.spark_partition_id()).distinct().count() > 50


def test_quality_measurements(documents):
    for row in quality.build_ledger(documents).collect():
        text = row.text or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected
        assert bool(row.failures & 1) == (len(words) < 20)


def test_url_rules(spark):
    urls = [None, "none", "http://EXAMPLE.net", "http://a.example.net/en/1", "https://b.net/x?q#f", "x://badexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, labels).collect()}
    assert found == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("example.net", "", None, "allow"),
        3: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        4: ("b.net", "/x", "net/", "block"),
        5: ("badexample.com", "/de/", None, "allow"),
    }


def test_registered_domains(spark):
    expected = {
        "a.bad.co.nz": ("bad.co.nz", "co.nz"),
        "x.y.org.uk": ("y.org.uk", "org.uk"),
        "www.example.com": ("example.com", "com"),
        "a.b.c.ck": ("b.c.ck", "c.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "a.b.nowhere": ("b.nowhere", "nowhere"),
        "co.nz": ("co.nz", "co.nz"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(host, 0, 0) for host in expected], "host string, n long, bad long")
    assert {r.host: (r.domain, r.suffix) for r in url_reputation.with_domains(hosts).collect()} == expected


def test_hosts_take_the_reputation_of_their_own_domain(spark):
    hosts = [f"h{k}.{'bad' if k % 2 else 'good'}{k % 20}.co.nz" for k in range(400)]  # made-up hosts
    pages = [(k, f"http://{host}/") for k, host in enumerate(hosts)] + [(400, "http://new.bad1.co.nz/"), (401, "http://new.good2.co.nz/")]
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "page_id long, bad int")
    found = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labels)
    rates = {r.page_id: r.bad_rate for r in found.where("page_id >= 400").collect()}
    assert rates[400] > 0.8 and rates[401] < 0.2


def test_toxicity_on_texts_not_seen(spark):
    draw = random.Random(6)  # made-up insults stand for toxic words
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]
    text = lambda toxic: " ".join(draw.choices(words, k=60) + ["zounds" + draw.choice("xyz")] * toxic)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0), None) for i in range(600)] + [(600, None, 0, "en"), (601, "", 0, "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    network = toxicity.fit_classifier(frame.where("doc_id < 400"), frame)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(frame, network).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 602) if i < 600]) > 0.95


@pytest.fixture(scope="module")
def page_model():
    return train(labelled_pages())


def test_copies_of_a_text_are_one_training_text(spark):
    copies = spark.range(9_000).selectExpr("id doc_id", "'same' text", "int(id % 3 = 0) toxic", "'en' lang")
    assert [(r["text"], r["toxic"], r["lang"]) for r in toxicity.training_texts(copies.drop("toxic"), copies).collect()] == [("same", 0.0, "en")]


def test_every_labelled_text_is_a_training_text(spark):
    """Made-up texts, the last one longer than all others together."""
    rows = spark.range(9_000).selectExpr("id doc_id", "if(id = 8999, repeat('long ', 30000), 'text ' || id) text", "0 toxic", "'en' lang")
    assert toxicity.training_texts(rows.drop("toxic"), rows).count() == 9_000


def test_toxicity_learned_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_BYTES", 20_000)
    test_toxicity_on_texts_not_seen(spark)


def test_main_text_directly_in_the_body(page_model):
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    page = f"<body>{menu}First paragraph<br><br>second<hr>third</body>"
    assert page_model.extract(page) == "First paragraph second\n\nthird"
    long = "The river rose over night and took the bridge with it. " * 4
    page = f"<body>{menu}<article><div><p>{long}</p></div></div></article>{long}<p>{long}</p></body>"
    assert page_model.extract(page) == "\n\n".join([long.strip()] * 3)
    assert page_model.extract("one<hr>two") == "one\n\ntwo"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><p>{}",
        "<html><head><title>T</title>{}",
        "<title>T</title><meta charset=utf-8><p>{}</p>",
        "<body><div><button>Menu</div><p>{}</p><button>Top</button>",
        "<body><div><video><p>No video</p></div><article><p>{}</p></article><video></video>",
        "<body><object data=x><article><p>{}</p></article></body>",
        "<body><noscript><div>Off</div><p>Off</p></noscript><article><p>{}</p></article>",
    ],
)
def test_missing_end_tags_hide_no_text(page):
    text = "The river rose over night."
    assert [found for _, found in PageTree(page.format(text)).texts] == [text]


@pytest.mark.parametrize("menu", ["nav", 'div class="menu"'])
@pytest.mark.parametrize(
    "article",
    [
        '<div class="site-main"><p>{}</p><p>{}</p></div>',
        '<div class="top-story"><p>{}</p><p>{}</p></div>',
        '<div id="main"><p>{}</p></div>',
        "<div><p>{}</p></div>",
        '<div><p>{}</p><div class="ad">Buy now and save</div><p>{}</p></div>',
        '<div class="zq-x"><div class="inner7"><p>{}</p><p>{}</p></div></div>',
        '<div id="wrapper"><div class="row"><div class="col-8"><p>{}</p><p>{}</p></div></div></div>',
    ],
)
def test_main_text_in_common_layouts(page_model, menu, article):
    text = "The river ran past the old mill, and people came down to see it every evening. " * 4
    links = f'<{menu}><a href="/">Home</a> <a href="/n">News</a> <a href="/a">About us</a></{menu.split()[0]}>'
    page = f"<html><body>{links}{article.replace('{}', text)}<footer><p>Copyright example</p></footer></body></html>"
    assert page_model.extract(page) == "\n\n".join([text.strip()] * article.count("{}"))


def test_main_text_on_pages_not_seen(page_model):
    model = page_model
    right = total = 0
    for page in labelled_pages(100, seed=50):
        tree = PageTree(page)
        labels = [0]
        for parent, mark in zip(tree.parents[1:], tree.marks[1:]):
            labels.append(int(mark) if mark is not None else labels[parent])
        belief, _ = model.marginals(tree)
        right += sum((belief[node] > 0.5) == labels[node] for node, _ in tree.texts)
        total += len(tree.texts)
    assert right > 0.95 * total
    assert model.extract("") == "" and model.extract("a &amp;\n b") == "a & b"


def test_sketches_are_gone_before_texts_move(spark, documents, monkeypatch):
    root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    link, left = near_duplicates.link_candidates, []

    def watch(candidates, threshold):
        left.extend(root.glob("clickscope/*/*/sketches"))
        return link(candidates, threshold)

    monkeypatch.setattr(near_duplicates, "link_candidates", watch)
    assert near_duplicates.find_near_duplicates(documents).count() == len(TEXTS)
    assert left == []
