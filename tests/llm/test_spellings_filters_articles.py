"""Spelling variants, filter interactions and page texts against plain Python on small made-up rows."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from lessonboard.llm.articles import extract_articles, main_text
from lessonboard.llm.filters import filter_interactions
from lessonboard.llm.spellings import near_words, spelling_variants

DOCS = "doc_id BIGINT, text STRING, source STRING, mask INT, key STRING, word STRING"


def edits(a, b):
    """Whether two different words are one inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def variants(counts, ratio=5):
    found = {}
    for word, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if edits(word, v))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


def made_up_words(alphabet, longest, n, seed):
    """Words of few syllables, so that common grams have long lists, and single edits of them."""
    rng = random.Random(seed)
    words = set()
    while len(words) < n:
        word = "".join(rng.choice(["tion", "the", "er", "an", "ä", "on", "re"]) for _ in range(rng.randint(2, longest)))
        words.add(word)
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + rng.choice(alphabet) + word[at:], word[:at] + rng.choice(alphabet) + word[at + 1 :]}
    return sorted(w for w in words if len(w) >= 6)


@pytest.mark.parametrize("seed", [1, 2])
def test_near_words_are_all_found(spark, seed):
    words = made_up_words("aenotä", 5, 1500, seed) + ["q" * 4000, "q" * 4001, "aaaaaa", "aaaaaaa"]
    pairs = near_words(spark.createDataFrame([(w,) for w in words], "word STRING"), 6).collect()
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and edits(a, b)}
    assert {(r.word, r.near) for r in pairs} == expected and len(pairs) == len(expected)


def test_spelling_variants_follow_chains_of_forms(spark):
    counts = {"weather": 400, "wether": 60, "whether": 400, "wetherr": 12, "wetherrs": 5, "planted": 6, "planned": 29, "straße": 5, "strasse": 90, "célèbre": 7}
    rng = random.Random(0)
    spelled = [w for w, n in counts.items() for w in rng.choices([w, w.capitalize(), w.replace("e", "E")], k=n)] + ["rarely"] * 4 + ["tiny"] * 9
    rng.shuffle(spelled)
    rows = [(i, "-1 ".join(spelled[i::7]), None, 1, "x", "y") for i in range(7)] + [(8, None, "a", 1, "x", "y"), (None, "", "a", 1, "x", "y")]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == variants(counts)
    assert found["wetherrs"][:2] == (None, "wetherrs") and found["wetherr"][:2] == ("wether", "weather")


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None, 1, "", "")], DOCS)).count() == 0


def failures(rows):
    """Letters of the filters that each row fails."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        ids = [i for i, t, *_ in rows if (t or "") == text and i is not None]
        found.append({
            letter
            for letter, failed in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": doc_id is not None and doc_id > min(ids),
            }.items()
            if failed
        })
    return found


def made_up_rows():
    rng = random.Random(3)
    texts = []
    for i in range(60):
        words = [f"{'W' if i % 4 == 0 else 'w'}{rng.randrange(30 if i % 3 == 0 else 3000)}{'#' if i % 7 == 0 else ''}" for _ in range(rng.choice([20, 49, 50, 90]))]
        texts.append(" ".join(words))
    texts += texts[:20] + texts[:5] + [None, "", None, "é" * 30_000, "A B"]
    rows = [(i, t, [None, "", "web", "books"][i % 4], 7, "k", "w") for i, t in enumerate(texts)]
    return rows + rows[61:64] + [(None, texts[0], "web", 7, "k", "w"), (90, texts[1], "web", 7, "k", "w"), (90, texts[2] + " x", "web", 7, "k", "w")]


def test_filter_interactions_equal_filters_run_in_every_order(spark):
    rows = made_up_rows()
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(0, 80, 2)] + [(4, 1, 0), (None, 1, 1), (6, None, None)]
    quality = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    expected = {}
    failed = failures(rows)
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        shares = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                all_failed = [d for d in mine if letter in d[1]]
                shares[letter] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), len(all_failed) - len(gone), sum(f == {letter} for _, f in mine),
                    sum(i in quality for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shares[order[step - 1]])
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    table = filter_interactions(docs, spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT"))
    assert table.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in table.collect()} == expected


def test_filter_interactions_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert filter_interactions(spark.createDataFrame([], DOCS), labels).count() == 0


PARTS = ["First part, with a comma.", "Second part &amp; <b>more</b>&nbsp;text &lt;here&gt;.", "Last."]
TEXT = "First part, with a comma.\nSecond part & more text <here>.\nLast."
# Made-up pages around the same article.
PAGES = {
    "article": "<nav><a href=x>Home, sweet, home</a></nav><article><h1>Title</h1>{}</article><footer>&copy; all, rights, reserved</footer>",
    "classes": "<div id=page><div class='site-header'><p>Name, of, site</p></div><div class=story><h1>Title</h1>{}</div>"
    "<div class=sidebar><p>Very long, text, " + "beside, the story " * 40 + "</p></div><div id=comments><p>I, like, this, a, lot.</p></div></div>",
    "forms": "<header>Site, name</header><main><header><h1>Title</h1></header>{}<form><label>Mail</label><button>Go</button></form>"
    "<p style='display: none'>hidden</p><section class='reader-comments'><article>No!</article></section></main><script>var a='<p>x</p>'</script>",
    "links": "<ul><li><a href=1>One, and, more</a><li><a href=2>Two, and, more, again</a></ul><div><h1>Title</h1>{}</div>",
}


@pytest.mark.parametrize("name", PAGES)
@pytest.mark.parametrize("closed", [True, False])
def test_articles_without_what_surrounds_them(name, closed):
    body = "".join(f"<p>{part}{'</p>' if closed else '<br>'}\n" for part in PARTS)
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{PAGES[name].format(body)}</body></html>"
    assert main_text(page) == f"Title\n{TEXT}"


def test_odd_pages(spark):
    long = "word, " * 200_000
    rows = [(1, "a", None, "x", 1), (2, None, "", "x", 1), (3, "a", "<p>", "x", 1), (4, "a", "plain &am", "x", 1), (None, "a", f"<p>{long}", "x", 1),
            (6, "a", "<div>" * 3000 + "deep", "x", 1), (6, "a", "<!-- <p>no</p> --><p>a<b>b</p>c", "x", 1), (7, "a", "<div class=comments>only this</div>", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING, text STRING, n_chars INT")
    found = extract_articles(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = [r.text for r in found.collect()]
    assert texts == ["", "", "", "plain &am", long.strip(), "deep", "ab\nc", "only this"]
    assert [r.n_chars for r in found.collect()] == [len(t) for t in texts]
    assert extract_articles(pages.limit(0)).count() == 0
