import itertools
import math
import random
import time

from sparkexpr.llm import language, maintext

# Two invented languages.
SOUNDS = {"aa": ["tora", "mika", "solu", "fena", "dari"], "bb": ["schna", "kropt", "welch", "brung", "zwick"]}


def made_up(lang, seed, n=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 2))) for _ in range(n))


def test_held_out_texts_are_recognised(docs_of):
    langs = ["aa", "bb"] * 40
    model = language.train_dictionaries(docs_of([made_up(x, i) for i, x in enumerate(langs)], lang=langs))
    fresh = docs_of([made_up(x, 1000 + i, 4 + i) for i, x in enumerate(langs)] + [None, "", "12 !?"], lang=[*langs, None, None, None])
    rows = language.identify_language(fresh, model).orderBy("doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows[:80]) >= 78
    assert all(r.lang_pred == "und" and not r.lang_accepted for r in rows[80:])
    assert all(0 <= r.lang_score <= 1 for r in rows)
    assert language.train_dictionaries(fresh.limit(0)) == {}


def test_the_whole_running_text_counts(docs_of):
    # The texts are made up; the last language has no blanks between words.
    signs = "山川日月水火木金土人大小中上下"
    made = {"aa": lambda i, n: made_up("aa", i, n), "bb": lambda i, n: made_up("bb", i, n), "cc": lambda i, n: "".join(random.Random(i).choices(["山川", "日月水", "火木", "金土人大", signs], k=n))}
    langs = ["aa", "bb", "cc"] * 12
    model = language.train_dictionaries(docs_of([made[x](i, 60) for i, x in enumerate(langs)], lang=langs))
    few = " ".join(["tora mika solu fena dari"] * 240)  # five different words, many times
    texts = [f"{few} {made_up('bb', 77, 14)}", made["cc"](99, 30), "x" * 10 + " " * 9000 + made_up("bb", 5, 3000), f"{made_up('bb', 78, 14)} {few}"]
    rows = language.identify_language(docs_of([*texts, *texts]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "cc", "bb", "aa"] * 2


def test_dictionaries_cover_every_part_of_long_texts(docs_of):
    text = " ".join(f"word{i:05d}" for i in range(60_000))
    found = language.train_dictionaries(docs_of([text, text, None], lang=["aa", "aa", None]), dictionary_bytes=20_000)["aa"].decode()
    places = [int(w[4:]) for w in found.split() if len(w) == 9 and w.startswith("word")]
    assert min(places) < 1000 and max(places) > 59_000 and max(b - a for a, b in zip(places, places[1:])) < 1000


def test_marginals_equal_enumeration():
    parents, own, leaves, enters = [-1, 0, 0, 1, 1], [0.3, -1.2, 2.0, 0.7, -0.4], -1.5, -3.0
    weight = {}
    for states in itertools.product((0, 1), repeat=5):
        total = sum(o * s for o, s in zip(own, states))
        total += sum({(1, 0): leaves, (0, 1): enters}.get((states[parents[i]], states[i]), 0) for i in range(1, 5))
        weight[states] = math.exp(total)
    belief, _ = maintext.marginals(parents, own, leaves, enters)
    for i, odds in enumerate(belief):
        inside = sum(w for s, w in weight.items() if s[i])
        assert math.isclose(odds, math.log(inside / (sum(weight.values()) - inside)), rel_tol=1e-9, abs_tol=1e-9)


def test_texts_need_no_probabilities_of_edges():
    rng = random.Random(2)
    parents, own = [-1, 0, 0, 1, 1, 4], [rng.uniform(-3, 3) for _ in range(6)]
    belief, mixed = maintext.marginals(parents, own, -1.5, -7.0)
    assert maintext.marginals(parents, own, -1.5, -7.0, edges=False) == (belief, [(0.0, 0.0)] * 6)
    assert all(mixed[i] != (0.0, 0.0) for i in range(1, 6))


def test_pages_with_stray_tags_and_blanks_keep_their_text():
    assert [maintext.main_text(page, maintext.PRIOR) for page in (None, "", " \n ", "</p></div>", "<p><li>")] == [""] * 5
    page = f"</li><article><p>{PROSE}<p> <b>{PROSE}</b></div></p></p><ul><li>{PROSE}<li></ul>{PROSE}"
    assert maintext.main_text(page, maintext.PRIOR) == "\n".join([PROSE] * 4)


PAGE = """<html><head><title>no</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><%s><h1>Title &amp; more</h1><p><b>First
 line,<br>with a long second part of prose, and so on and on and on until it ends.<p>Next.</%s>
<script>var t="</p>";</script><section id="comments"><p>Great, really great, I liked it, and so did everyone else here, truly.</p></section>
<footer>(c) me</footer>"""


def test_article_without_the_rest(spark):
    rows = [(1, PAGE % ("article", "article")), (2, PAGE % ('div class="post"', "div")), (3, None), (4, ""), (5, "<nav>a</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r for r in maintext.extract_main_text(pages, maintext.train_weights(pages)).collect()}
    want = "Title & more\nFirst line, with a long second part of prose, and so on and on and on until it ends.\nNext."
    assert got[1].text == want and got[2].text == want and got[1].n_chars == len(want)
    assert [got[i].text for i in (3, 4, 5)] == ["", "", ""]


def test_articles_of_pages_without_head_end_or_article_element():
    # The pages are made up for this test.
    prose = "The river rose in the night, and by the morning the lower fields were under water, as the old miller had said."
    story = f"<p>{prose}</p>" * 4
    comments = "".join(f'<article class="comment-body"><p>I saw it too, number {i}, and it was quite a sight, believe me, for all of us there.</p></article>' for i in range(3))
    pages = [
        f"<html><head><title>River</title><meta charset=utf-8><body><article>{story}</article></body></html>",
        f"<head><title>River</title><div class=story>{story}</div>",
        f'<html><head></head><body><div class="story">{story}</div><section id="comments">{comments}</section></body></html>',
        f'<html><head></head><body><div class="content-with-sidebar"><article class="post tag-social">{story}</article></div></body></html>',
    ]
    for page in pages:
        assert maintext.main_text(page, maintext.PRIOR) == "\n".join([prose] * 4)


PROSE = "The river rose in the night, and by the morning the lower fields were under water, as the old miller had said."


def test_parts_of_an_article_stay_whatever_their_names():
    # The page is made up for this test.
    parts = ['<header class="entry-header"><h1>River</h1></header>', f"<p>{PROSE}</p>", '<h2 class="header">Law</h2>', f'<p class="legal">{PROSE}</p>']
    sources = "<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>"
    page = f'<body><div class="header">Site</div><article>{"".join(parts)}{sources}<div class="share">Share</div></article><p class="legal">Imprint</p></body>'
    for weights in (maintext.PRIOR, maintext.fit_weights([page, PAGE % ("article", "article")])):
        assert maintext.main_text(page, weights).split("\n") == ["River", PROSE, "Law", PROSE, "First source", "Second source"]


def test_fitted_weights_beat_the_priors_on_pages_without_marks():
    # Pages of an invented site that gives its elements names of its own.
    def page(i, mark):
        return f'<body><div class="zorp"><p>{PROSE} {i}.</p></div><{mark} class="quil"><p>{PROSE} Page {i}.</p></{mark}><div class="zorp"><p>{i}. {PROSE}</p></div></body>'

    weights = maintext.fit_weights([page(i, "article") for i in range(30)])
    fresh = [(page(i, "div"), f"{PROSE} Page {i}.") for i in range(100, 120)]
    right = [sum(maintext.main_text(html, w) == want for html, want in fresh) for w in (maintext.PRIOR, weights)]
    assert right == [0, 20]


def test_broken_pages_take_time_in_step_with_their_length():
    for piece in ("<div>", "<b><i", '<a "', "<a =\"'>", "<li><ul>", "<!", "<p class='"):
        start = time.perf_counter()
        maintext.main_text(f"<article>{PROSE}" + piece * (400_000 // len(piece)), maintext.PRIOR)
        assert time.perf_counter() - start < 20, piece
