"""Each text operator against a plain version of itself, on small and odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from distresskit.llm import packing, quality, similar_sets
from distresskit.llm.archives import read_archives, write_archives
from distresskit.llm.decontamination import find_benchmark_items
from distresskit.llm.exact_index import find_exact_copies, grow_directory
from distresskit.llm.packing import pack_documents, plan_fillings
from distresskit.llm.page_text import extract_main_text, leaf_blocks
from distresskit.llm.personal_data import find_personal_data, luhn, mod_97
from distresskit.llm.repeated_spans import remove_repeated_spans
from distresskit.llm.similar_sets import near_duplicate_groups
from distresskit.llm.token_files import read_token_files, write_token_files
from distresskit.llm.tokens import default_tokenizer

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(600)]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) + ("." if r.random() < 0.12 else "") for _ in range(n))


def edited(text, changes, seed):
    r, w = random.Random(seed), text.split()
    for i in r.sample(range(len(w)), changes):
        w[i] = "changed"
    return " ".join(w)


PASSAGE = prose(60, 77)


@pytest.fixture(scope="module")
def rows():
    base = [prose(n, n) for n in (1, 4, 5, 6, 9, 30, 80, 200, 700)]
    texts = [*base, *base[3:6], None, "", " \n\t ", "é漢 " * 40, "x" * 200_000, "a  b\n\n c \r\n", prose(3000, 1)]
    texts += [edited(base[7], k, k) for k in range(1, 12)] + [edited(base[6], k, k) for k in (1, 2, 3)]
    texts += [f"{prose(50, 90 + k)}.\n{PASSAGE}.\n{prose(50, 190 + k)}" for k in range(4)]
    return [(i * 3 % 101, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows, one of them twice, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in [*rows, rows[3]]], "doc_id long, text string, tokens string, key string, part int")


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets, parent = {}, {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    links = 0
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * both >= 80 * len(sets[i] | sets[j]):
                links += 1
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert links > 5
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == {(i, len(s), root(i)) for i, s in sets.items()}


def test_sets_of_different_groups_meet_in_one_cell(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "GROUP_ROWS", 2)
    component = {i: 0 if i < 9 else 9 + i // 12 for i in range(15)}
    rows = [(1, i, c, 0, 0, 9, 6) for i, c in component.items()]
    unsettled = spark.createDataFrame(rows, "block long, doc_id long, component long, main long, hub long, inner long, outer long")
    cells = defaultdict(lambda: defaultdict(list))
    for r in similar_sets._cells(unsettled).collect():
        cells[r.low, r.high][r.share].append(r.doc_id)
    met = [tuple(sorted((i, j))) for (low, high), shares in cells.items() for i in shares[low] for j in shares[high] if low != high or i < j]
    assert len(met) == len(set(met))
    assert {(i, j) for i in component for j in component if i < j and component[i] != component[j]} <= set(met)


def test_token_files_round_trip(spark, docs, rows, scratch_dir):
    tokenizer, expected, start = Tokenizer.from_file(default_tokenizer()), [], 0
    for i, t in sorted([*rows, rows[3]]):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    write_token_files(docs, f"{scratch_dir}/tokens", default_tokenizer())
    assert sorted(tuple(r) for r in read_token_files(spark, f"{scratch_dir}/tokens").collect()) == expected


def test_packing_holds_every_token_once(docs, rows):
    tokenizer, found, sequences = Tokenizer.from_file(default_tokenizer()), defaultdict(list), defaultdict(list)
    distinct = docs.dropDuplicates(["doc_id"])
    for r in pack_documents(distinct, default_tokenizer(), capacity=256).collect():
        found[r.doc_id].append((r.start, bytes(r.tokens)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert b"".join(x for _, x in sorted(found[i])) == b"".join(k.to_bytes(4, "little") for k in ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_joins_its_pieces_with_a_row_for_each_part(docs, monkeypatch):
    joined, join = [], packing.join_small
    monkeypatch.setattr(packing, "join_small", lambda rows, few, on: joined.append(few.count()) or join(rows, few, on))
    docs = docs.repartition(3)
    assert pack_documents(docs, default_tokenizer(), capacity=256).count() >= docs.count()
    assert joined == [3]


def test_fillings_use_every_length_and_leave_little_room():
    r = random.Random(3)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[r.randint(1, 1023)] += 1
    plan, used = plan_fillings(dict(counts), 1024), defaultdict(int)
    for times, copies in plan:
        assert sum(k * n for k, n in copies.items()) <= 1024
        for k, n in copies.items():
            used[k] += times * n
    assert used == counts
    # No packing needs fewer sequences than the tokens fill, or than there are pieces of over half a sequence.
    fewest = max(sum(k * n for k, n in counts.items()) / 1024, sum(n for k, n in counts.items() if k > 512))
    assert sum(f.sequences for f in plan) <= 1.01 * fewest


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, t in [*rows, rows[3]]:
        groups[t or ""].append(i)
    expected = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in rows}
    assert {tuple(r)[:4] for r in find_exact_copies(docs, bucket_bytes=5000).collect()} == expected


def test_directory_splits_only_overfull_buckets():
    sizes = [5, 5, 5, 5, 50, 0, 0, 10]
    assert len(set(grow_directory(sizes, 1000))) == 1
    found = grow_directory(sizes, 20)
    assert len(found) == 8 and len(set(found[:4])) == 1 and len(set(found[4:6])) == 2 and len(set(found[6:])) == 1


def test_repeated_passage_stays_once(docs, rows):
    texts = dict(rows)
    holders = sorted(i for i, t in rows if PASSAGE in (t or ""))
    for r in remove_repeated_spans(docs).collect():
        whole, left, done = texts[r.doc_id] or "", "", 0
        for span in r.removed:
            left, done = left + whole[done : span.start], span.end
        assert left + whole[done:] == r.text
        if r.doc_id in holders:
            assert (PASSAGE in r.text) == (r.doc_id == holders[0])
            assert r.text.startswith(whole[:100]) and r.text.endswith(whole[-100:])


def test_passage_goes_wherever_it_begins(spark):
    passage = prose(51, 78).replace(".", "")
    texts = [f"{prose(40 + k, 900 + k).replace('.', '')} first{k} {passage} last{k} {prose(30, 950 + k)}" for k in range(14)]
    texts += ["ha " * 40, f"{passage} {prose(30, 990)} {passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_spans(docs).collect()}
    assert found[0] == texts[0] and found[14] == texts[14]
    assert all(found[k] == texts[k].replace(passage + " ", "") for k in range(1, 14))
    assert found[15].strip() == prose(30, 990)


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    items = [prose(n, 300 + n) for n in (3, 5, 20, 40, 55)]
    texts = [f"{prose(30, 1)} {items[3].upper()}\n{prose(9, 2)}", items[1], edited(items[4], 1, 1), edited(items[4], 6, 1), f"{items[0]} {prose(80, 4)}", None, "", f"{items[2]} {items[3]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 3), (1, 1), (2, 4), (7, 2), (7, 3)}
    assert {r.first_word for r in found if r.doc_id == 0} == {30}


def test_benchmark_items_with_other_last_words_are_found(spark):
    items = [prose(50, 1000 + k) for k in range(60)]
    texts = [f"{prose(9, k)} {item.rsplit(' ', 5)[0]} {prose(20, 2000 + k)}" for k, item in enumerate(items)]
    found = find_benchmark_items(*(spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for name, x in (("doc_id", texts), ("item_id", items))))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(60)}


def test_benchmark_items_are_found_at_the_edges_of_documents(spark):
    item = prose(30, 310)
    without_first, without_last = item.split(" ", 1)[1], item.rsplit(" ", 1)[0]
    texts = [f"{without_first} {prose(20, 1)}", f"{prose(20, 2)} {without_last}", without_first, without_last]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3}


def test_short_benchmark_items_are_found_as_whole_documents(spark):
    docs = spark.createDataFrame([(1, "Name the\nriver"), (2, "name the river now"), (3, "so name the river of this town")], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, "name the river")], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, 1, 1.0)]


def test_personal_data(spark):
    text = "é mail a@b.c_x@d.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.255 not 10.0.0.256, tel +49 (30) 123-4567; IBAN DE89 3704 0044 0532 0130 00"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "a" * 50_000 + "@"), (4, "1" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[1] == [
        ("email", "a@b.c"), ("email", "_x@d.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 123-4567"), ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    assert found[2] == found[3] == found[4] == []
    assert luhn("4111111111111111") and mod_97("DE89370400440532013000")


def test_long_runs_of_zeros_in_an_address(spark):
    text = "0" * 5000 + "1.1.1.1 and 0.0.0.0000"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [text[s.start : s.end] for s in find_personal_data(docs).first().spans if s.kind == "ip"] == ["0" * 5000 + "1.1.1.1", "0.0.0.0000"]


def test_assigned_secrets(spark):
    # Invented keys and passwords.
    texts = ["token = \"9f2c7b1e4a6d8035c1f7\"", "API_KEY: Zq8+xT1/vB4nLm0p", "password=aaaaaaaaaaaa1", "the secret: understanding-people", "token 9f2c7b1e4a6d8035c1f7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "secret"] for r in find_personal_data(docs).collect()}
    assert found == {0: ["9f2c7b1e4a6d8035c1f7"], 1: ["Zq8+xT1/vB4nLm0p"], 2: [], 3: [], 4: []}


def test_archives_round_trip(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1", "<p>a</p>", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages)).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        last = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert found[i].payload_bytes == len((h or "").encode())
        assert i != last or bytes(found[i].payload).decode() == (h or "")


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    scored = quality.score_quality(docs, labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held)


def test_main_text_of_unfamiliar_pages(spark, sf001):
    body = "".join(f"<p>{prose(40, k)} &amp;\n more.</p>" for k in range(5))
    odd = f"""<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies.</p></div>
        <main><h1>Title of it</h1>{body}</main><section id="comments"><p>{prose(30, 9)}</p></section><footer>c</footer><script>var a = "</p>";</script></body>"""
    pages = spark.read.parquet(f"{sf001}/pages.parquet").union(spark.createDataFrame([(-1, "u", odd), (-2, "u", None), (-3, None, "")], "page_id long, url string, html string"))
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert found[-1].text == "\n".join(["Title of it", *(f"{prose(40, k)} & more." for k in range(5))])
    assert found[-2].text == found[-3].text == "" and found[-1].n_chars == len(found[-1].text)


def test_page_goes_on_after_an_open_head_and_an_empty_drawing():
    head = '<html><head><meta charset="utf-8"><title>t</title><style>p { }</style><script>var a = "<p>";</script>'
    for body in ("<body><p>One</p><p>Two</p>", "<p>One</p><p>Two</p>", "</head><body><p>One</p><p>Two</p></body></html>"):
        assert [b.text for b in leaf_blocks(head + body)] == ["One", "Two"]
    assert [b.text for b in leaf_blocks('<head><title>t</head><p>One <svg class="icon" /> more</p><svg><text>no</text></svg><p>Two</p>')] == ["One more", "Two"]


def test_page_goes_on_after_open_elements_and_odd_comments():
    for opened in ("<object data='a'>", "<select>", "<!-- a --!>", "<!-->", "<select><option>x</option></select>", "<object>y</object>", "<object><p>y</object>"):
        assert [b.text for b in leaf_blocks(f"<p>One</p>{opened}<p>Two</p><p>Three</p>")] == ["One", "Two", "Three"]


def test_labeller_learns_from_long_pages_alone(spark):
    def page(k):
        body = "".join(f"<p>{prose(60, 40 * k + j)}.</p>" for j in range(260))
        return f'<body><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav><article>{body}</article><footer><p>Imprint {k}</p></footer></body>'

    pages = spark.createDataFrame([(k, "u", page(k)) for k in range(12)], "page_id long, url string, html string")
    for r in extract_main_text(pages).collect():
        assert r.text == "\n".join(f"{prose(60, 40 * r.page_id + j)}." for j in range(260))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicate_groups(none), pack_documents(none, default_tokenizer()), remove_repeated_spans(none), find_benchmark_items(docs, benchmark), find_personal_data(none),
        read_archives(write_archives(pages)), find_exact_copies(none), quality.score_quality(none, labels), extract_main_text(pages),
    ):
        assert result.collect() == []
    assert len({r.score for r in quality.score_quality(docs, labels).collect()}) == 1
