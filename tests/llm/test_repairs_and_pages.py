"""Conversation repair, infilling examples and page texts; all turns, texts and pages are made up for the tests."""

import hashlib
import heapq
import os
import random
import re
import subprocess
import sys

import pytest

from merchlink.llm import conversations, infilling, jobs, pages

TURNS = "conv_id long, turn long, role string, text string, position string"


def cheapest_repair(turns):
    """Plain shortest-path search over (turns read, state): cost, audit and repaired turns."""
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    seen, faults = set(), []
    for role, text in turns:
        written = text.strip(" \t\n\v\f\r")
        faults.append("gone" if not written or (role, text) in seen else "" if written[-1] in ".!?" else "cut")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        moves = [(5, "I", i, role, (role, "")) for role in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
            if faults[i] != "gone":
                extra = 5 * (faults[i] == "cut")
                moves.append((extra, "K", i + 1, role, (role, text)))
                moves += [(extra + 1, "R", i + 1, to, (to, text)) for to in ("user", "assistant")]
        for more, edit, at, role, turn in moves:
            if (state, role[:1]) in steps:
                heapq.heappush(heap, (cost + more, audit + edit, at, steps[state, role[:1]], (*out, turn)))


def _repaired(repairs):
    audits = {r.conv_id: r for r in repairs.conversations.collect()}
    turns = {}
    for r in sorted(repairs.turns.collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    return audits, turns


def test_repairs_equal_a_shortest_path_search(spark):
    pick = random.Random(3)
    rows = []
    for conv in range(150):
        for turn in range(pick.randint(1, 9)):
            rows.append((conv, turn, pick.choice(["user", "user", "assistant", "assistant", "system", "tool"]), pick.choice(["Yes.", "Why?", "  ", "cut off", f"Turn {turn}.", "x!"]), "extra"))
    # one long conversation, dealt over many tasks
    rows += [(999, turn, pick.choice(["user", "assistant"]), f"Turn {turn % 700}.", "extra") for turn in range(1500)]
    pick.shuffle(rows)
    audits, turns = _repaired(conversations.repair_conversations(spark.createDataFrame(rows, TURNS)))
    for conv in {r[0] for r in rows}:
        cost, audit, out = cheapest_repair([(r[2], r[3]) for r in sorted(rows) if r[0] == conv])
        assert (audits[conv].cost, audits[conv].audit, turns.get(conv, [])) == (cost, audit, out), conv


def test_repairs_of_odd_turns(spark):
    rows = [
        (1, None, None, None, ""), (1, 0, "user", "Hi.", ""), (1, 0, "user", "Hi.", ""), (1, 0, "user", "Hi.", ""), (1, 5, "assistant", "Yes. \n", ""),
        (2, None, "user", "Only.", ""), (None, 1, "user", "No id.", ""), (None, 2, "assistant", "None.", ""), (3, 1, "user", "", ""),
    ]
    audits, turns = _repaired(conversations.repair_conversations(spark.createDataFrame(rows, TURNS)))
    first = audits[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.audit) == (4, 1, 2, 0, 3, "DKDDK")
    assert turns[1] == [("user", "Hi."), ("assistant", "Yes. \n")]
    assert (audits[2].gaps, audits[2].audit, audits[3].audit) == (0, "D", "D") and 2 not in turns and 3 not in turns
    assert audits[None].audit == "KK" and turns[None][0] == ("user", "No id.")
    nothing = conversations.repair_conversations(spark.createDataFrame([], TURNS))
    assert nothing.conversations.count() == nothing.turns.count() == 0


def test_transcripts_are_hashed_in_order(spark):
    rows = [(c, p, "user" if p % 2 == 0 else "assistant", f"t{p}") for c in (1, 2) for p in range(12)]
    got = conversations.transcript_digests(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, position long, role string, text string"))
    want = hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[:12]).encode()).hexdigest()
    assert {r.conv_id: r.sha256 for r in got.collect()} == {1: want, 2: want}


def test_infilling_is_cut_at_the_drawn_characters_and_restored(spark):
    pick = random.Random(5)
    passage = "".join(pick.choices("abc dé漢😀\n<", k=6000))
    texts = [None, "", "x", "é", "has <S> inside", "aaaa" * 50_000, passage * 60] + [passage[pick.randrange(3000) :] for _ in range(60)]
    rows = [(i, t, "old", "old") for i, t in enumerate(texts)] + [(None, "no id", "old", "old"), (7, texts[7], "old", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, source string")
    out = infilling.fill_in_middle(docs, seed=4)
    assert out.columns == ["doc_id", "text", "source", "n", "form", "prefix_chars", "middle_chars", "infilling"]
    got = out.withColumn("back", infilling.restored()).collect()
    assert len(got) == len(rows)
    forms = set()
    for r in got:
        text = r.text or ""
        digest = hashlib.sha256(f"4:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b, c, d = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
        low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        p, m, s = text[:low], text[low:high], text[high:]
        form = "plain" if not text or "<S>" in text or c % 100 >= 90 else "spm" if d % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.n, r.form, r.infilling, r.back) == (len(text), form, want, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(p), len(m)))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def _texts(spark, rows):
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    return {r.page_id: r.text for r in pages.extract_text(frame).collect()}


def test_markup_decides_within_a_marked_article(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><header>Site</header>"
        "<div class='cookie-notice'>We use cookies</div><div>Loose</div><article><header><h1>Big &amp; new</h1></header>"
        "<p><b>One  <i>wo</i>rd<br>two&nbsp;three<p>Four<script>var t='</p>';</script><form>Mail <input></form>"
        "<div class='ad'>Buy</div><ul><li>five</li></ul><!-- gone --></article><section id=comments><article>Nice!</article></section>"
        "<aside>More</aside><footer>&copy; me</footer></body></html>"
    )
    got = _texts(spark, [(1, "http://a.b/x", page, "old", "h"), (2, None, None, "old", "h"), (3, "", "", "old", "h"), (4, "http://a.b/x", "<nav>menu</nav>", "", ""), (5, "no url", "plain < text &unknown; &lt;", "", "")])
    assert got == {1: "Big & new One word two three Four five", 2: "", 3: "", 4: "", 5: "plain < text &unknown; <"}


def test_lines_of_the_nearest_page_go_where_markup_is_silent(spark):
    def page(name, menu="Home|News|About", end="All rights reserved"):
        links = "".join(f"<div>{m}</div>" for m in menu.split("|"))
        return f"<body>{links}<div>{name} is a long story about {name} and all that came of it, told here at length.</div><p>{name} ends.</p><div>{end}</div></body>"

    story = lambda name: f"{name} is a long story about {name} and all that came of it, told here at length. {name} ends."
    rows = [(i, f"https://Site.example/news/{n}.html?x={i}", page(n), "", "") for i, n in enumerate(("alpha", "beta", "gamma"))]
    rows += [(i, f"https://site.example/news/copy{i}", page("delta"), "", "") for i in range(10, 40)]  # copies are no neighbours
    rows += [(50, "https://site.example/shop/1", page("lamp", "Shop|Cart"), "", ""), (51, "https://site.example/shop/2", page("sofa", "Shop|Cart"), "", "")]
    rows += [(60, "https://other.example/news/alpha", page("alpha"), "", "")]  # alone on its host
    got = _texts(spark, rows)
    assert [got[i] for i in (0, 1, 2, 50, 51)] == [story(n) for n in ("alpha", "beta", "gamma", "lamp", "sofa")]
    assert {got[i] for i in range(10, 40)} == {story("delta")}
    assert got[60] == f"Home News About {story('alpha')} All rights reserved"


def test_menus_that_only_the_neighbour_marks_go(spark):
    """Half of a made-up site has a new layout, whose markup names menu and footer."""
    old = "<div>Home and news</div><p>A long story about the harbour and its boats.</p><div>Printed in Hull</div>"
    new = "<nav>Home and news</nav><article><p>Another story, on trains.</p></article><footer>Printed in Hull</footer>"
    got = _texts(spark, [(1, "http://a.b/news/1", old, "", ""), (2, "http://a.b/news/2", new, "", "")])
    assert got == {1: "A long story about the harbour and its boats.", 2: "Another story, on trains."}


def test_shared_article_text_stays_but_shared_links_go(spark):
    page = lambda x: f"<article><p>{x}</p><p>Released under a licence.</p><p><a>Share</a></p><p>See <a>this</a></p></article>"
    got = _texts(spark, [(i, f"http://a.b/{i}", page("Story " * 9 + str(i)), "", "") for i in range(3)])
    assert got[1] == "Story " * 9 + "1 Released under a licence. See this"


def test_common_lines_are_a_longest_common_subsequence():
    pick = random.Random(8)
    for _ in range(200):
        a, b = (pick.sample(range(12), pick.randint(0, 10)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        left, right = pages.common_lines(a, b)
        mine, yours = [x for x, s in zip(a, left) if s], [y for y, s in zip(b, right) if s]
        assert mine == yours and len(mine) == table[-1][-1]


def test_page_texts_of_a_table(spark, small_dir):
    got = jobs.page_texts(spark, small_dir).collect()
    source = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    assert len(got) == len(source)
    for r in got:
        heading = re.search("<h1>(.*?)</h1>", source[r.page_id])[1].replace("&amp;", "&").replace("&quot;", '"')
        assert r.text.startswith(" ".join(heading.split())) and r.n_chars == len(r.text)


WORKER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from merchlink.session import local_session
from merchlink.llm import jobs
spark = local_session(2)
print("rows", *[getattr(jobs, job)(spark, sys.argv[2]).count() for job in sys.argv[3:]])
"""


@pytest.mark.parametrize("names", [["toxicity_scores", "document_languages", "similar_documents"], ["graded_documents", "nearest_vectors", "infilled_documents"]])
def test_workers_need_no_installed_package(small_dir, tmp_path, names):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith(("SPARK", "PYSPARK"))}
    script = tmp_path / "job.py"
    script.write_text(WORKER_SCRIPT)
    run = subprocess.run([sys.executable, str(script), root, small_dir, *names], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600)
    assert "rows" in run.stdout, run.stderr[-2000:]
