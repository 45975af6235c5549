"""Corpus operators against plain Python on small rows; all texts are made up for the tests."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from merchlink.llm import decontamination, jobs, language, lines, mixing, neighbours, quality, sharding, simhash, surrogates, toxicity
from merchlink.operators.components import connected_components
from merchlink.session import work_root

DOCS = "doc_id long, text string, lang string, source string, shard string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ba", "de", "fi", "go", "pu")]


def _texts(seed, n, length=40):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=length)) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and long texts, null ids, repeated rows."""
    long = " ".join(_texts(5, 1, 30_000))
    rows = [(1, None), (2, ""), (3, " \n\n"), (4, "é"), (None, "ka lo mi"), (5, "same words in this line here"), (5, "same words in this line here"), (6, long), (7, "123 !!")]
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], DOCS).coalesce(2)


def test_shingles_are_ordered_by_their_counts_in_all_documents(spark):
    hashes = [5, 5, 5, 9, 9, 7]
    ranks = lines._bucket_ranks(spark.createDataFrame([([h],) for h in hashes], "shingles array<long>"))
    order = spark.range(1).select(ranks.alias("r")).first().r
    assert sorted(range(len(order)), key=order.__getitem__)[-3:] == [7, 9, 5]


def test_repeated_lines_equal_a_plain_search(spark):
    base = _texts(1, 6, 30)
    changed = [b.rsplit(" ", 1)[0] + " other" for b in base]
    rows = ["\n".join([base[0], "", base[1], "short line"]), base[0], "\n".join([changed[1], "short line", "Short, line!"]), "\n".join(changed[2:]), "\n".join(base[2:])]

    def shingles(line):
        w = re.findall("[0-9a-z]+", line.lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    seen, want = [], {}
    for i, text in enumerate(rows):
        kept = []
        for line in text.split("\n"):
            s = shingles(line)
            if not s or not any(len(s & o) >= 0.8 * len(s | o) for o in seen):
                kept.append(line)
            if s:
                seen.append(s)
        want[i] = "\n".join(kept)
    got = lines.drop_repeated_lines(_documents(spark, rows))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_surrogates_keep_type_identity_and_distinctness(spark):
    rows = [
        "Write to anna.b@mail.com or ANNA.B@mail.com, card 4111 1111 1111 1111.",
        "Call +1 (212) 555-0100; Mrs. Anna Berg met Herr Berg at 10.1.2.3.",
        "anna.b@mail.com again, and Anna Berg.",
        "Nothing personal here. The total was 12.5 in 2020.",
    ]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(_documents(spark, rows), "k").collect()}
    assert got[3].text == rows[3] and got[3].replaced == 0
    mail = re.findall(r"\S+@[a-z.]+\.com", got[0].text, re.I)
    assert len(mail) == 2 and mail[0].lower() == mail[1].lower() != "anna.b@mail.com"
    assert mail[0] in got[2].text
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[0].text)[0].replace(" ", "")
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(card)]
    assert card != "4111111111111111" and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    given, family, again = re.search(r"Mrs\. (\S+) (\S+) met Herr (\S+) at", got[1].text).groups()
    assert family == again != "Berg" and f"{given} {family}" in got[2].text
    assert given in surrogates.GIVEN_NAMES["latin", "f"] and given != "Anna"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4};", got[1].text) and "212" not in got[1].text


def test_names_are_found_without_title_and_wherever_they_stand_again(spark):
    rows = [  # persons made up for the test
        "Anna Berg called. Berg said that Anna's car is red.",
        "Yesterday Robert J. O'Brien wrote to Robert.Miller@mail.com. Then O'Brien left.",
        "The Berg is a hill in New York.",
        "Email Dieter.Kohl@mail.com or Yesterday Mrs. Kohl",
        "Вчера Людмила Петрова пришла. Петрова ушла.",
        "Kaba Lofi " * 10_000 + "KaLo" * 20_000,
    ]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(_documents(spark, rows), "k").collect()}
    given, family, again, first = re.fullmatch(r"(\S+) (\S+) called\. (\S+) said that (\S+)'s car is red\.", got[0].text).groups()
    assert (family, given) == (again, first) and family != "Berg" and given != "Anna" and got[0].replaced == 4
    family, again = re.fullmatch(r"Yesterday \S+ J\. (\S+) wrote to \S+@\S+\.com\. Then (\S+) left\.", got[1].text).groups()
    assert family == again and not re.search("Robert|Brien|Miller", got[1].text)
    assert got[2].text == rows[2] and got[2].replaced == 0
    assert re.fullmatch(r"Email \S+@\S+\.com or Yesterday Mrs\. \S+", got[3].text) and not re.search("Dieter|Kohl", got[3].text)
    assert not re.search("Людмила|Петрова", got[4].text) and got[4].text.startswith("Вчера ")
    assert got[5].text == rows[5]


def test_hexadecimal_secrets_keep_their_case(spark):
    token = "9c0de4f1" * 5  # made up for the test
    rows = [f'TOKEN = "{token.upper()}"', f"token {token}"]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(_documents(spark, rows), "k").collect()}
    upper, lower = re.fullmatch('TOKEN = "([0-9A-F]{40})"', got[0])[1], re.fullmatch("token ([0-9a-f]{40})", got[1])[1]
    assert upper.lower() == lower != token


@pytest.mark.parametrize(
    "text, gone, kept",  # persons, keys and addresses made up for the test
    [
        ("ANNA BERG called", "ANNA|BERG", r"[A-Z-]+ [A-Z]+ called"),
        ("from 2001:db8::ff00:42:8329 at 12:30:45", "8329", r"from [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:\d\d:\d{4} at 12:30:45"),
        ("card 00:1A:2b:3C:4d:5E ok", "1A:2b", r"card \w\w(:\w\w){5} ok"),
        ("to user@münchen.de.", "user|münchen", r"to [a-z]{4}@[a-z]{7}\.de\."),
        ("call 030 1234567 now", "1234567", r"call 0\d\d \d{7} now"),
        ("call +49 30 1234567 now", "30 1234567", r"call \+49 \d\d \d{7} now"),
        ("Пришел Петров Иван", "Петров|Иван", r"Пришел \w+ [\w-]+"),
        ("Вот Иван Петрович Сидоров", "Иван|Петрович|Сидоров", r"Вот [\w-]+ \w+ович \w+ов"),
        ("Ο Γιώργος Παπαδάκης ήρθε", "Γιώργος|Παπαδάκης", r"Ο [\w-]+ \w+ ήρθε"),
        ("昨天王小明先生来了。王小明走了。", "王小明", r"昨天(\w{3})先生来了。\1走了。"),
        ("Then Dr. Okonkwo left", "Okonkwo", r"Then Dr\. \w+ left"),
        ("Then Ludwig van Kaltern left", "Ludwig|Kaltern", r"Then [\w-]+ van \w+ left"),
        ("key sk_live_4eC39HqLyjWDarjt in use", "4eC39HqLyjWDarjt", r"key sk_live_\d[a-z][A-Z]\d\d[A-Z][a-z][A-Z]\w{8} in use"),
        ("key ghp_aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5 in use", "aB3dE5", r"key ghp_([a-z][A-Z]\d)\w{33} in use"),
        ("at Martin Luther King Street", "nothing", "at Martin Luther King Street"),
        ("SET MAX VALUE or MARK AS READ", "nothing", "SET MAX VALUE or MARK AS READ"),
    ],
)
def test_each_kind_of_personal_data_is_replaced_in_its_format(surrogate_texts, text, gone, kept):
    assert not re.search(gone, surrogate_texts[text]) and re.fullmatch(kept, surrogate_texts[text]), surrogate_texts[text]


@pytest.fixture(scope="module")
def surrogate_texts(spark):
    marks = [m for m in test_each_kind_of_personal_data_is_replaced_in_its_format.pytestmark if m.name == "parametrize"]
    texts = [case[0] for case in marks[0].args[1]]
    got = surrogates.replace_personal_data(_documents(spark, texts), "k").collect()
    return {texts[r.doc_id]: r.text for r in got}


def test_no_original_stays_in_the_work_folder(spark):
    mail = "quibblewort.77@mail.com"  # made up for the test
    rows = surrogates.replace_personal_data(_documents(spark, [f"Write to {mail}"]), "k").collect()
    assert mail not in rows[0].text
    for file in Path(work_root(spark)).rglob("part-*"):
        assert b"quibblewort" not in file.read_bytes()


def test_without_a_set_key_each_run_gets_a_random_one(spark):
    keys = {jobs.surrogate_key(spark), jobs.surrogate_key(spark)}
    assert len(keys) == 2 and min(map(len, keys)) == 64


def test_many_values_get_distinct_surrogates(spark):
    values = spark.range(300).select(F.lit("given latin f").alias("kind"), F.concat(F.lit("name"), "id").alias("identity"))
    assert surrogates.choose_surrogates(values, "k").select("surrogate").distinct().count() == 300


def test_classifiers_learn_on_held_out_texts(spark):
    texts = _texts(2, 400)
    toxic = [t if i % 2 else t.replace(" ", " gribble ", 2) for i, t in enumerate(texts)]
    docs = _documents(spark, toxic)
    rated = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("label"))
    model = toxicity.fit(rated.where("doc_id < 300"), docs)
    scores = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert all((r.toxicity > 0.5) == (r.doc_id % 2 == 0) for r in scores)

    graded = _documents(spark, [(t, t.upper().replace(" ", "!! "), " ".join([t[:4]] * 40))[i % 3] for i, t in enumerate(texts)])
    rated = graded.select("doc_id", (2 - F.col("doc_id") % 3).alias("grade"))
    model = quality.fit(rated.where("doc_id < 300"), graded, n_grades=3)
    means = {r.g: r.e for r in quality.grade(graded.where("doc_id >= 300"), model).groupBy((2 - F.col("doc_id") % 3).alias("g")).agg(F.avg("expected_grade").alias("e")).collect()}
    assert means[0] + 0.4 < means[1] < means[2] - 0.4


def test_shards_are_contiguous_and_equal(spark):
    sizes = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("size"))
    got = sorted(sharding.balanced_shards(sizes, 8, ["doc_id"], "size").collect(), key=lambda r: r.doc_id)
    assert [(r.shard, r.slot) for r in got] == sorted((r.shard, r.slot) for r in got)
    totals = [sum(r["size"] for r in got if r.shard == s) for s in range(8)]
    assert max(totals) - min(totals) <= 14
    assert all([r.slot for r in got if r.shard == s] == list(range(sum(r.shard == s for r in got))) for s in range(8))


def test_languages_of_spans(spark):
    a, b = "the quick brown fox jumps over this lazy dog ", "быстрая лиса прыгает через ленивую собаку "
    docs = spark.createDataFrame([(i, t * 5, lang, "s", "x") for i, (t, lang) in enumerate([(a, "en"), (b, "ru")] * 20)], DOCS)
    model = language.fit(docs)
    got = language.identify(_documents(spark, [a + b, "123 !!", ""]), model).orderBy("doc_id").collect()
    assert [(s.start, s.language) for s in got[0].language_spans] == [(0, "en"), (len(a), "ru")]
    assert [r.language for r in got[1:]] == ["und", "und"]


def test_viterbi_equals_dynamic_programming():
    rng = np.random.default_rng(3)
    scores, bounds = rng.normal(size=(60, 3)).astype(np.float32), np.array([0, 0, 25, 26, 60])
    labels = language.viterbi(scores, bounds, 1.5)
    for lo, hi in zip(bounds, bounds[1:]):
        best = np.zeros(3)
        for row in scores[lo:hi]:
            best = np.maximum(best, best.max() - 1.5) + row
        if hi > lo:
            own = labels[lo:hi]
            assert scores[np.arange(lo, hi), own].sum() - 1.5 * (own[1:] != own[:-1]).sum() == pytest.approx(best.max(), abs=1e-3)


def test_benchmark_windows_equal_a_plain_search(spark):
    items = _texts(3, 4, 14) + ["Solo fimi"]
    window = " ".join(items[0].split()[2:12])
    rows = [f"xx {window.upper()}, yy", items[1] + " " + items[1], "a solo-FIMI b", " ".join(items[2].split()[:9]), ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(_documents(spark, rows), bench).collect()}
    assert got == {0: (12, 10, ["0"]), 1: (28, 28, ["1"]), 2: (4, 2, ["4"]), 3: (9, 0, []), 4: (0, 0, [])}


def test_benchmark_items_with_a_greek_sigma_are_found(spark):
    bench = spark.createDataFrame([(1, "Α.Σ. και ένα δύο τρία")], "item_id long, text string")
    got = decontamination.contamination(_documents(spark, ["εδώ Α.Σ. και ένα δύο τρία"]), bench).first()
    assert (got.n_hit, got.item_ids) == (6, ["1"])


def test_mix_meets_targets(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"), (F.col("id") % 50).alias("size"))
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = {None: sizes[None] * 3.0, "s1": sizes["s1"] * 0.3, "s2": sizes["s2"] * 1.7}
    targets = spark.createDataFrame(list(wanted.items()), "source string, target double")
    mix = mixing.fit_mix(docs, targets, 3)
    got = mixing.apply_mix(docs, mix, 3).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("copies").alias("most")).collect()
    assert all(abs(r.n - wanted[r.source]) <= 50 and r.most <= 3 for r in got)


def test_fingerprints_and_components_equal_a_plain_search(spark):
    texts = _texts(4, 30, 60)
    texts += [t + " end" for t in texts[:10]] + ["", " "]

    def plain(text):
        w = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(_documents(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_components_of_a_chain(spark):
    links = spark.range(60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_neighbours_equal_a_full_search_of_one_list(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    for q, found in {r.query_id: None for r in got.collect()}.items():
        scores = x @ x[q]
        want = [int(i) for i in np.argsort(-scores) if i != q][:5]
        assert [r.vec_id for r in got.where(f"query_id = {q}").orderBy("rank").collect()] == want


def test_neighbours_longer_than_any_sampled_vector_are_found(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)) * np.where(np.arange(300) % 30 == 7, 20, 1)[:, None]
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), 3, neighbours.IndexSettings(max_sample=5)).collect()
    for q in range(0, 300, 50):
        want = [int(i) for i in np.argsort(-(x @ x[q])) if i != q][:3]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_odd_rows_and_empty_tables_pass_through(spark, odd):
    rated = spark.createDataFrame([(2, 1), (4, 0), (None, 1), (6, None)], "doc_id long, label int")
    bench = spark.createDataFrame([(1, None), (2, "ka lo mi")], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert lines.drop_repeated_lines(docs).count() == n
        assert surrogates.replace_personal_data(docs, "k").count() == n
        assert toxicity.score(docs, toxicity.fit(rated, docs)).where("toxicity between 0 and 1").count() == n
        ratings = rated.withColumnRenamed("label", "grade")
        assert quality.grade(docs, quality.fit(ratings, docs, 2)).where("expected_grade between 0 and 1").count() == n
        assert language.identify(docs, language.fit(docs)).where("language = 'und'").count() == n
        assert decontamination.contamination(docs, bench).where("n_hit > 0").count() == (1 if n else 0)
        assert simhash.near_duplicates(docs).count() == n
        assert sharding.shard_documents(docs, 4).count() == n
