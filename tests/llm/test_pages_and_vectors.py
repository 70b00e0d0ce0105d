"""Page text and vector links on small made-up rows."""

import numpy as np

from tidemark.llm import page_text, vector_neighbours


def test_main_text_of_pages(spark):
    menu = "<nav><a>Home</a></nav><div class='ad'>Buy</div>"
    rows = [(1, "http://a.example/1", f"<html><body>{menu}<article><h1>T&amp;t</h1><p>One <b>two</b>\n three<p>four"
                                      "<div class=comments><p>me too</p></div></article><footer>c</footer></body>"),
            (2, None, None), (3, "http://b.example", "")]
    rows += [(10 + i, "http://c.example/x", f"<div class=top>Same slogan</div><div class=body>Story {i}</div>") for i in range(8)]
    got = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "T&t One two three four" and got[1].n_chars == 22
    assert got[2].text == got[3].text == ""
    assert [got[10 + i].text for i in range(8)] == [f"Story {i}" for i in range(8)]


def test_repetition_goes_inside_marked_articles_too(spark):
    rows = [(i, "http://a.example/x", f"<article><p>Story {i}</p><div class=x1>Same slogan</div></article>") for i in range(8)]
    rows += [(10 + i, "http://b.example/x", f"<article><p>Read this</p></article><div class=x2>Long story {i}</div>") for i in range(8)]
    rows += [(20 + i, "http://c.example/x", "<main><h1>Copied</h1><p>On all pages</p></main>") for i in range(8)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"Story {i}" for i in range(8)]
    assert [got[10 + i] for i in range(8)] == [f"Long story {i}" for i in range(8)]
    assert {got[20 + i] for i in range(8)} == {"Copied On all pages"}


def test_headings_and_passages_of_an_article_stay(spark):
    """Headings that all articles of a site share, a class with one noise word, and noise inside a line."""
    rows = [(i, "http://a.example/x", f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs<li>salt {i}</ul>"
             f"<h2>Method</h2><p class='related-work'>Stir {i} times<span class='ad'>Buy <b>now</b></span>, then "
             f"<a class=share href=x>Share</a><span class=author>rest</span>.</p><p class=ad>Sale {i}</p>"
             f"<h3>Join us</h3><div class=x>Same slogan</div></article>") for i in range(8)]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Dish {i} Ingredients {i} eggs salt {i} Method Stir {i} times, then rest." for i in range(8)}


def test_unclosed_inline_noise_ends_with_its_block():
    found = page_text.blocks("<article><p>One <span class=ad>Buy<p>Two <a class=share>x<a>y</a></a> three</article>")
    assert [b.text for b in found] == ["One", "Two three"]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16)).astype(np.float32)
    near = base[:80] + rng.normal(size=(80, 16)).astype(np.float32) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:10]]))]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16), (1004, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_neighbours.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    v = np.array([x for _, x in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = (v @ v.T >= 0.95).sum(1) - 1
    assert [got[i].n_links for i in range(len(rows))] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)
    assert all(got[380 + i].component_id <= i and not got[380 + i].kept for i in range(10))


def test_vectors_meet_all_near_ones_but_few_others():
    """The work must not grow with the square of the table."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(8000, 64))
    near = base[:2000] + rng.normal(size=(2000, 64)) * 0.3
    a, b = ((v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32) for v in (base, near))
    linked = np.flatnonzero((a[:2000] * b).sum(1) >= 0.95)
    marks, reach = vector_neighbours.landmarks(a[-2000:], 400)
    (home_a, border_a), (home_b, border_b) = (vector_neighbours.borders(v, marks) for v in (a, b))
    met = np.minimum(border_a[linked, home_b[linked]], border_b[linked, home_a[linked]]) <= reach
    assert len(linked) > 1000 and met.mean() > 0.995
    compared = (border_a <= reach).sum(0) @ np.bincount(home_a, minlength=len(marks))
    assert compared < 0.05 * len(a) ** 2


def test_vector_links_of_split_districts(spark, monkeypatch):
    """One large group of near copies, and pairs near the limit, with districts of several parts."""
    monkeypatch.setattr(vector_neighbours, "_PART_ROWS", 20)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 8))
    rows = np.concatenate([base, base[:200] + rng.normal(size=(200, 8)) * 0.3, base[0] + rng.normal(size=(150, 8)) * 0.2])
    rows = rows.astype(np.float32)
    got = {r.vec_id: r for r in vector_neighbours.link_vectors(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")).collect()}
    v = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    near = v @ v.T >= 0.95
    smallest = np.arange(len(v))
    for _ in range(len(v)):
        smallest = np.where(near, smallest, len(v)).min(1)
    found, links = np.array([got[i].n_links for i in range(len(v))]), near.sum(1) - 1
    assert (found <= links).all() and found.sum() >= 0.999 * links.sum()
    assert np.mean([got[i].component_id == smallest[i] for i in range(len(v))]) > 0.99


def test_empty_vectors(spark):
    assert vector_neighbours.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
