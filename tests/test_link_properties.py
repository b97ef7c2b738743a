"""Link extraction equals a direct Python implementation of the rule on random snippets."""

import random
import re

from trafficlens.operators import graph

# The rule, written with Python's re (its \s is Unicode white space).
HREF = re.compile(r"""href\s*=\s*["']?([^"'>\s]+)""", re.IGNORECASE)
TARGET = re.compile(r"[+-]?[0-9]+")

PIECES = ["href", "HREF", "hReF", "data-href", "=", " = ", "\t=", "=　", " ", " ", "\x1c", '"', "'",
          ">", "<a ", "</a>", " ", "\n", "1", "07", "42", "-3", "+9", ".", ".html", "#t", "?q=1", "/", "x",
          "http://h/", "5.0.0.1", "99999999999999999999", "é", "١", "_"]


def _expected(html):
    out = []
    for m in HREF.finditer(html):
        head = m.group(1).split(".", 1)[0]
        if TARGET.fullmatch(head) and -(2 ** 63) <= int(head) < 2 ** 63:
            out.append(int(head))
    return out


def test_random_snippets(spark):
    rng = random.Random(11)
    pages = [(i, "".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 40)))) for i in range(3000)]
    df = spark.createDataFrame(pages, "page_id bigint, html string")
    got = {}
    for r in graph.extract_links(df).collect():
        got.setdefault(r.page_id, []).append((r.position, r.target))
    for page_id, html in pages:
        want = _expected(html)
        have = [t for _, t in sorted(got.get(page_id, []))]
        assert have == want, (page_id, html)
