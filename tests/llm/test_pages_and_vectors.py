"""Page extraction, archives and nearest neighbours against exact results."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random

import numpy as np
import pytest

from folio.llm import captures, main_text, neighbours
from folio.llm.html_tree import Node, parse
from folio.llm.layouts import labelled_page


@pytest.fixture(scope="module")
def trees():
    return main_text.fit_trees()


def runs(html):
    return [node.text for node in parse(html) if not node.tag]


def test_blocks_white_space_and_references():
    html = "<p>a&amp;b <b>c\n d</b>&nbsp;e<br>f<p>g</i> h<div>i<script>x='</div>'</script>j</div>k<!-- l --><li>m<li>n <"
    assert runs(html) == ["a&b c d e f", "g h", "ij", "k", "m", "n <"]
    assert runs("") == [] and runs("<title>x</title><script>never closed") == []


def test_formulas_stay_in_their_line_of_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    assert runs(f"<p>Here {formula} holds.</p>") == ["Here x=2 holds."]


def test_trees_classify_pages_they_have_not_seen(trees):
    rows, labels = main_text.labelled_nodes(range(5000, 5150))
    assert ((trees.log_odds(rows) > 0) == labels).mean() > 0.96


def test_decoding_never_keeps_inside_a_dropped_block(trees):
    for seed in range(6000, 6040):
        nodes = parse(labelled_page(seed))
        kept = main_text.decode(nodes, trees.log_odds(main_text.features(nodes)).tolist())
        assert all(kept[node.parent] for node, k in list(zip(nodes, kept))[1:] if k)


def test_decoding_equals_trying_every_choice():
    choose = random.Random(13)
    for _ in range(150):
        nodes = [Node("html", "", -1)]
        for _ in range(choose.randrange(1, 9)):
            blocks = [i for i, node in enumerate(nodes) if node.tag]
            nodes.append(Node(choose.choice(["div", "", ""]), "", choose.choice(blocks), "x"))
        votes = [choose.uniform(-3, 3) for _ in nodes]

        def consistent(kept):
            inside = lambda i: any(k and node.parent == i for k, node in zip(kept, nodes))
            return all(not k or ((i == 0 or kept[nodes[i].parent]) and (not nodes[i].tag or inside(i))) for i, k in enumerate(kept))

        total = lambda kept: sum(vote if k else -vote for vote, k in zip(votes, kept))
        choices = [c for c in itertools.product([False, True], repeat=len(nodes)) if consistent(c)]
        assert tuple(main_text.decode(nodes, votes)) == max(choices, key=total)


@pytest.mark.parametrize("around", ["<div class='css-3'>{}</div>", "<div class='contenido'>{}</div>", "<div id='page'><div class='col-md-8'>{}</div></div>", "<article>{}</article>"])
def test_an_article_is_found_whatever_its_container_is_called(trees, around):
    # A made-up article of eight long paragraphs.
    lines = ["A river", *(f"{'the river runs to the sea and the boats follow it slowly, ' * 4}{i}" for i in range(8))]
    inside = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    html = f"<header><a href='/'>Logo</a></header><nav><ul><li><a href='/a'>Home</a></li></ul></nav>{around.format(inside)}<footer>&copy; us</footer>"
    assert next(main_text.main_texts([html], trees)) == "\n".join(lines)


def test_hidden_elements_hide_all_that_lies_in_them():
    assert runs("<svg><svg>x</svg>y</svg>z") == ["z"]
    assert runs("<head><script>'</head>'</script>t</head>b<select><option>o</select>c") == ["bc"]
    assert runs("<head><title>t</title><body>b<svg/>c") == ["bc"]


def test_main_text_of_a_page_and_of_odd_rows(spark, trees):
    # A made-up page with every sort of furniture around two paragraphs.
    words = "the river runs to the sea and the boats follow it slowly through the long afternoon"
    html = (
        "<html><head><title>t</title></head><body><header><a href='/'>Logo</a></header><nav><ul><li><a href='/a'>Home</a></li>"
        "<li><a href='/b'>News</a></li></ul></nav><div class='cookie-notice'>We use cookies.</div>"
        f"<article><h1>A river</h1><p>{words}.<p>{words} &amp; more.</article>"
        "<aside class='sidebar'><p>Read this too</p></aside><form class='newsletter'><label>Mail</label><button>Go</button></form>"
        f"<section class='comments'><p>{words}, I think.</p></section><footer>&copy; us</footer></body></html>"
    )
    rows = [(1, "u", html, 5), (1, "u", html, 5), (None, None, None, None), (2, "v", "", 1), (3, "w", "<<>&lt;", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = main_text.extract_main_text(pages, trees).collect()
    assert len(found) == 5
    assert {r.text for r in found if r.page_id == 1} == {f"A river\n{words}.\n{words} & more."}
    assert [r.text for r in found if r.page_id in (None, 2)] == ["", ""]
    assert main_text.extract_main_text(pages.where("false"), trees).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    large, host = "é" * 600, "http://www.Example.com:80"
    html = [large, large, "small", "small", None, "", large + "x", large]
    rows = [(i, f"{host}/{i % 3}#top" if i != 6 else None, h, "x") for i, h in enumerate(html)]
    rows += [(7, f"{host}/1", large, "x"), (None, f"{host}/1", "no id", "x")]
    rows += [(100 + i, f"http://h{i % 7}.example.org/{i}", f"page {i}", "x") for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    captures.write_archives(pages, f"{scratch_dir}/w")
    found = captures.read_captures(pages, f"{scratch_dir}/w").collect()
    assert len(found) == len(rows)
    payload = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        full, repeats = payload[r.page_id], r.page_id in (0, 1)
        assert (r.payload_bytes, r.payload_digest) == (len(full), hashlib.sha1(full).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if repeats else ("response", None))
        assert r.payload is None if repeats else bytes(r.payload) == full
    one = captures.read_captures(spark.createDataFrame([(99, "http://none.example/")], "page_id long, url string"), f"{scratch_dir}/w")
    assert one.count() == 0
    archives = [n for n in os.listdir(f"{scratch_dir}/w") if n.endswith(".warc.gz")]
    text = b"".join(gzip.open(f"{scratch_dir}/w/{name}").read() for name in archives)
    assert text.count(b"WARC/1.1\r\n") == len(rows)
    assert b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(large.encode()).digest()) in text
    captures.write_archives(pages.where("false"), f"{scratch_dir}/none")
    assert captures.read_captures(pages, f"{scratch_dir}/none").count() == 0


def test_url_keys_sort_by_reversed_host(spark):
    urls = ["HTTP://user@WWW.Example.com:8080/A?b#c", "//x.org", "", None, "mailto", "http://h/\nx"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    keys = [r[0] for r in table.select(captures.url_key(table.url)).collect()]
    assert keys == ["com,example,www)/A?b", "org,x)", ")", ")", "mailto)", "h)/\nx"]


def exact_neighbours(vectors, query, k):
    ids = np.array([i for i in sorted(vectors) if i != query])
    scores = np.array([np.dot(vectors[i], vectors[query]) for i in ids])
    return [(int(ids[i]), scores[i]) for i in np.lexsort((ids, -scores))][:k]


def test_cells_are_visited_by_summed_distance():
    random = np.random.default_rng(2)
    first, second, entries = random.random(6), random.random(5), random.integers(0, 4, (6, 5))
    visited = neighbours.cells_to_visit(first, second, entries, 20)
    total = first[:, None] + second[None, :]
    assert entries[visited].sum() >= 20 and total[visited].max() <= total[~visited].min()


def test_nearest_neighbours_reach_their_recall(spark):
    random = np.random.default_rng(1)
    made = random.normal(size=(3000, 16)).astype(np.float32).astype(float)
    made[100:400] = made[100]  # three hundred equal vectors
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    vectors = dict(enumerate(made))
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {q: exact_neighbours(vectors, q, 20) for q in range(0, 3000, 50)}
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert np.mean(hits) >= 18
    assert [i for i, _ in found[200]][:20] == [i for i in range(100, 121) if i != 200][:20]
    assert all(abs(s - np.dot(vectors[i], vectors[q])) < 1e-9 for q in found for i, s in found[q])


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0])]
    rows += [(7, [1.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.5]), (8, [-1.0, 0.5]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 8), (1, 1, 0), (1, 2, 8), (8, 1, 0), (8, 2, 1)]
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0
