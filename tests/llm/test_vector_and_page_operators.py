"""Hard negatives, page texts and whitening against brute force, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import hard_negatives, page_text, whitening

SCHEMA = "vec_id bigint, embedding array<double>, label int, slab string, n string, text string"


def vector_rows(spark, vectors, labels):
    """Rows whose further columns have the names of columns that the operators add."""
    return spark.createDataFrame([(i, v, label, "x", "y", "z") for i, (v, label) in enumerate(zip(vectors, labels))], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 12))
    near = [(centres[i % 6] + rng.standard_normal(12) * 0.3).tolist() for i in range(150)]
    # NULL, empty, zero, repeated, non-finite and shorter vectors.
    return near + near[:10] + [None, [], [0.0] * 12, [None] * 12, [float("inf")] * 12, [1.0, 2.0]]


def usable(vector):
    return vector is not None and len(vector) == 12 and None not in vector and np.isfinite(vector).all()


def test_hard_negatives_by_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 3)
    labels = [None if i % 31 == 30 else i % 5 for i in range(len(vectors))]
    found = hard_negatives.mine_hard_negatives(vector_rows(spark, vectors, labels), F.col("vec_id") % 4 == 0).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if usable(v) and labels[i] is not None}
    expected = set()
    for anchor in (i for i in whole if i % 4 == 0):
        score = {i: int(v @ whole[anchor]) for i, v in whole.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if labels[i] == labels[anchor]][:5]:
            fits = [i for i in best if labels[i] != labels[anchor] and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            expected |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:5], 1)}
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected


def test_angle_windows_leave_rows_out(spark):
    rng = np.random.default_rng(9)
    rows = [(rng.standard_normal(8) * 0.05 + np.eye(8)[i % 2 * 4]).tolist() for i in range(400)]
    frame = vector_rows(spark, rows, [0] * 400)
    directions = hard_negatives.choose_directions(frame)
    block = hard_negatives.row_blocks(hard_negatives.prepare(frame, directions)).first()
    anchor = hard_negatives.round_down(np.eye(8)[0], 256)
    state = object.__new__(hard_negatives.AnchorSearch)
    state.positives, state.wanted, state.norms = False, np.array([[65_536]]), np.array([256.0])
    state.angles = hard_negatives.angles_to(directions[8], anchor[None])
    blocks = hard_negatives.row_blocks(hard_negatives.prepare(frame, directions)).collect()
    assert block.n and sum(int(end - first) for (first,), (end,) in map(state.windows, blocks) if end > first) < 350


def test_no_vectors_give_no_rows(spark):
    for rows in (vector_rows(spark, [], []), vector_rows(spark, [None, [1.0, 2.0]], [1, 1])):
        assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") >= 0).count() == 0
        assert whitening.whiten(rows).count() == 0


def test_whitening_equals_a_full_decomposition(spark, vectors):
    rows = whitening.whiten(vector_rows(spark, vectors, [0] * len(vectors)), components=4).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in enumerate(vectors) if usable(v)}
    fit = np.unique(np.stack(list(whole.values())), axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in whole for c in range(1, 5)} and len(rows) == 4 * len(whole)
    for component in range(4):
        found = {r.vec_id: r for r in rows if r.component == component + 1}
        exact = {i: (v - fit.mean(axis=0)) @ directions[:, component] / np.sqrt(values[component]) for i, v in whole.items()}
        sign = np.sign(sum(found[i].whitened * exact[i] for i in whole))
        assert [sign * found[i].whitened for i in whole] == pytest.approx(list(exact.values()), abs=1e-9)
        assert found[0].explained == pytest.approx(values[component] / values.sum())
    deviations = {r.vec_id: r.deviation for r in rows}
    assert deviations == {i: int(((n * v - fit.sum(axis=0)) ** 2).sum()) for i, v in whole.items()}
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


def test_filter_finds_close_eigenvalues():
    rng = np.random.default_rng(10)
    directions = np.linalg.qr(rng.standard_normal((80, 80)))[0]
    exact = np.sort(np.append(rng.uniform(50, 66, 79), 150))[::-1]
    matrix = directions * exact @ directions.T
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 80, 16)
    assert values == pytest.approx(exact[:16])
    assert np.abs(vectors.T @ directions[:, :16]) == pytest.approx(np.eye(16), abs=1e-9)


# Made-up pages without an <article>: a fixed notice, a menu, and a story that changes.
STORY = ("<body><div class='top'><a href='/'>Home</a> <a href='/n'>News</a></div><div>This site is kept by volunteers.</div>"
         "<h1>Story {0}</h1><div class='c'><p>First part of {0} &amp; more,<br>same\n line.<p>Second <b>part</b> of {0}</div>"
         "<div class='x'><a href='/1'>Other story {0}</a></div><form><input>Your mail</form></body>")


def read_pages(spark, pages):
    rows = spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(pages)], "page_id bigint, url string, html string, host string")
    return {r.page_id: (r.text, r.n_chars) for r in page_text.extract_main_text(rows).collect()}


def test_a_template_is_deduced_from_the_pages_of_a_host(spark):
    pages = [(f"http://a.example/{i}", STORY.format(f"n{i}")) for i in range(6)]
    texts = read_pages(spark, pages)
    for i in range(6):
        expected = f"Story n{i}\nFirst part of n{i} & more, same line.\nSecond part of n{i}"
        assert texts[i] == (expected, len(expected))


def test_marked_articles_are_read_whole(spark):
    # Made-up pages; the text repeats on every page of the host and must stay.
    page = ("<html><body class='with-sidebar'><header>Site</header><nav>Menu</nav><form id='all'><main><article><header><h1>T&eacute;</h1></header>"
            "<![x[y]]><p>One<script>var a='</p>';</script> two</p><ul><li>a<li>b</ul><div class='ad'>Buy</div><table><tr><td>1<td>2</table></article>"
            "<div id='comments'><article>Nice!</article></div></main></form><footer>End</footer>")
    long = "<article><p>" + "word " * 200_000 + "</p>" + "<div>" * 2000 + "deep"
    pages = [("http://b.example/", page)] * 4 + [(None, page), ("no host", None), ("http://c.example", ""), ("http://d.example", long), ("http://d.example", f"<p>a < b&#{'1' * 5000};</p>")]
    texts = read_pages(spark, pages)
    assert {texts[i][0] for i in range(5)} == {"Té\nOne two\na\nb\n1\n2"}
    assert texts[5] == texts[6] == ("", 0) and texts[7][1] == 1_000_004 and texts[8][0] == "a < b\ufffd"
    assert read_pages(spark, []) == {}
