"""Block splitting, gradients, and articles of made-up pages."""

import random

import numpy as np

from earshot.llm.blocks import BlockLabeller, declared, extract, split_blocks, train

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class=top>Site</header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><!-- <p>hidden</p> -->
<article><header><h1>Head &amp; title</h1></header><p><b>First   line.<br><p title="a>b">Second &eacute;&#33; <i>part</i></p>
<div class="comments"><p>Nice!</p></div></article><form><button>Go</button></form><footer>&copy; me</footer></body></html>"""


def made_up(seed, n=150):
    rng = random.Random(seed)
    say = lambda a, b: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(a, b))) + "."
    rows = []
    for k in range(n):
        text = [say(3, 8)] + [say(1, 60) for _ in range(rng.randint(1, 9))]
        body = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
        menu = "".join(f'<li><a href="/{i}">{say(1, 1)}</a></li>' for i in range(rng.randint(2, 7)))
        rows.append((k, f"http://x/{k}", f'<html><body><nav><ul>{menu}</ul></nav><div class="ad">{say(3, 9)}</div><article>{body}</article><footer>{say(2, 6)}</footer></body></html>', "\n".join(text)))
    return rows


def test_blocks_and_declared_article():
    blocks = split_blocks(PAGE)
    assert [t for p, t, _ in blocks if declared(p)] == ["Head & title", "First line.", "Second é! part"]
    assert {t for p, t, _ in blocks if not declared(p)} == {"Site", "One", "Two", "Nice!", "Go", "© me"}


def test_gradients():
    rng = np.random.default_rng(0)
    model = BlockLabeller(inputs=5, hidden=3)
    model.w = [w.astype(np.float64) for w in model.w]
    pages, labels = [rng.standard_normal((n, 5)) for n in (4, 2)], [rng.integers(0, 2, n) for n in (4, 2)]
    x, mask = model._batch(pages)
    y = model._batch([v[:, None].astype(float) for v in labels])[0]
    x = x.astype(np.float64)

    def loss():
        p = model._read(x, mask)[0]
        return -np.where(mask, y * np.log(p) + (1 - y) * np.log(1 - p), 0).sum() / mask.sum()

    p, both, trace, back = model._read(x, mask, keep=True)
    error = np.where(mask, p - y, 0) / mask.sum()
    d = error @ model.w[2].T
    grads = [model._back(trace, d[:, :, :3], model.w[0]), model._back(back, d[::-1, :, 3:6], model.w[1]), np.einsum("tbi,tbo->io", both, error)]
    for w, g in zip(model.w, grads):
        for at in ((0, 0), (w.shape[0] - 1, 0), (1, w.shape[1] - 1)):
            old = w[at]
            w[at] = old + 1e-3
            up = loss()
            w[at] = old - 1e-3
            down = loss()
            w[at] = old
            assert abs((up - down) / 2e-3 - g[at]) < 2e-3


def test_articles(spark):
    rows = made_up(1)
    pages = spark.createDataFrame([(k, u, h, "x") for k, u, h, _ in rows] + [(900, None, None, "x"), (901, "u", "", "x"), (902, "u", "<<>< a <b", "x")], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract(pages, train(pages, most_pages=100)).collect()}
    assert np.mean([got[k] == t for k, _, _, t in rows]) > 0.98
    assert got[900] == got[901] == "" and 902 in got


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract(pages, train(pages)).collect() == []
