"""Replacing personal data by surrogates of the same type.

The same value always gets the same surrogate (so references to one person or account
still agree), different values get different ones, and no surrogate is itself a value
that occurs in the texts.  Surrogates depend on a secret key.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.llm.joins import join_few, with_keys
from merchlink.llm.names import KNOWN_GIVEN_NAMES
from merchlink.session import ensure_checkpoint_dir

# Given names by script and gender that replace others.
GIVEN_NAMES = {
    ("latin", "f"): ("Alice", "Anna", "Clara", "Elena", "Emma", "Hannah", "Julia", "Laura", "Lucia", "Maria", "Marie", "Sarah", "Sofia", "Susan"),
    ("latin", "m"): ("Carlos", "Daniel", "David", "Felix", "Hans", "James", "John", "Jose", "Louis", "Martin", "Michael", "Paul", "Peter", "Thomas"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна"),
    ("cyrillic", "m"): ("Алексей", "Борис", "Виктор", "Дмитрий", "Иван", "Николай", "Олег", "Павел"),
    ("greek", "f"): ("Αγγελική", "Άννα", "Βασιλική", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"),
    ("greek", "m"): ("Αντώνης", "Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Παναγιώτης"),
}
FAMILY_STARTS = {
    "latin": ("Ald", "Berg", "Cor", "Dun", "Fair", "Hart", "Kel", "Lind", "Mor", "Nor", "Ros", "Win"),
    "cyrillic": ("Бел", "Волк", "Голуб", "Зим", "Мороз", "Орл", "Сокол", "Тих"),
    "greek": ("Αλεξ", "Γεωργ", "Καρ", "Λαμπ", "Μαυρ", "Νικολ", "Παπ", "Σταμ"),
}
FAMILY_MIDDLES = {
    "latin": ("an", "el", "en", "er", "in", "on", "or", "ul"),
    "cyrillic": ("ан", "ев", "ен", "ин", "ов", "ск"),
    "greek": ("αν", "ελ", "εν", "ιν", "ον", "ορ"),
}
_LATIN_ENDS = ("berg", "dale", "field", "man", "ton", "well")
FAMILY_ENDS = {
    ("latin", "f"): _LATIN_ENDS, ("latin", "m"): _LATIN_ENDS,
    ("cyrillic", "f"): ("ова",), ("cyrillic", "m"): ("ов",),
    ("greek", "f"): ("άκη", "ίδου", "οπούλου"), ("greek", "m"): ("άκης", "ίδης", "όπουλος"),
}
PATRONYMIC_ENDS = {"f": "овна", "m": "ович"}
HAN_FAMILY = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹"
HAN_GIVEN = "伟芳娜敏静丽强磊军洋勇艳杰娟涛明超霞平刚桂英华文玉兰红建国春"
HAN_TITLES = ("先生", "女士", "小姐", "老师", "医生", "教授", "博士")

TITLES = {
    "f": ("Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra.", "госпожа", "г-жа", "κυρία"),
    "m": ("Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "господин", "г-н", "κύριος"),
    "any": ("Dr.", "Prof.", "Professor"),
}
PARTICLES = ("al", "bin", "da", "de", "del", "den", "der", "di", "dos", "la", "van", "von")
# a run of capitalised words that begins or ends so is a place, unless it has a title
PLACE_STARTS = ("Avenida", "Avenue", "Boulevard", "Calle", "Lake", "Mount", "Place", "Plaza", "Port", "Rue", "Via")
PLACE_ENDS = (
    "Airport", "Avenue", "Ave", "Boulevard", "Bridge", "Center", "Church", "College", "Court", "Drive", "Hospital", "Island", "Lane", "Library",
    "Museum", "Park", "Place", "Platz", "Road", "School", "Square", "Station", "Straße", "Street", "Theater", "University", "Weg",
)
# given names that are common words too, and tell no person in a text in capitals
WORDS_IN_CAPITALS = (
    "alma", "amber", "ben", "celeste", "crystal", "dan", "dawn", "dean", "dolores", "frank", "guy", "hazel", "iris", "jack", "jan", "jay", "kim",
    "lee", "leo", "lou", "mark", "max", "mercedes", "mike", "norma", "pia", "ray", "rob", "robin", "sam", "ted", "tim", "violeta",
)

_GIVEN = {g: sorted({n.lower() for names in (GIVEN_NAMES, KNOWN_GIVEN_NAMES) for k in names if k[1] == g for n in names[k]}) for g in ("f", "m")}
_TITLES = [t for titles in TITLES.values() for t in titles]
# possessive repeats: others take stack for each word, and overflow it on long texts in title case
_CAPITALISED = r"\p{Lu}(?:[’']\p{Lu})?+\p{Ll}++(?:-?+\p{Lu}\p{Ll}++)*+"
_IN_CAPITALS = r"(?:\p{Lu}[’'])?+\p{Lu}{3,}+(?:-\p{Lu}{2,}+)*+"  # two letters are seldom a name
_WORD = rf"(?:{_CAPITALISED}|{_IN_CAPITALS})(?!\p{{L}})"
_INITIAL = r"\p{Lu}[.]"
# titles that are not themselves a capitalised word, initials, and words that do not begin an e-mail address
_PART = rf"(?:{'|'.join(t.replace('.', '[.]') for t in _TITLES if t[-1] == '.' or t[0].islower())}|{_INITIAL}|{_WORD}(?![\p{{L}}\p{{N}}._%+-]{{0,64}}+@))"
_PARTICLE = f"(?:{'|'.join(PARTICLES)})"
# how access keys of known services begin
_KEY_START = r"(?:AKIA|ASIA|AIza|eyJ|(?:sk|pk|rk)_(?:live|test)_|sk-(?=[A-Za-z_-]*[0-9])|gh[oprsu]_|github_pat_|glpat-|xox[abeoprs]-)"
# country calling codes: one, two or three digits by their first ones
_COUNTRY_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
_HEX = "[0-9A-Fa-f]"
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}",
    "secret": rf"(?:{_HEX}{{32,128}}|{_KEY_START}[0-9A-Za-z_.-]{{15,}}[0-9A-Za-z])(?![0-9A-Za-z])",
    "mac": rf"{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?![0-9A-Za-z]|[:-][0-9A-Fa-f])",
    "ip": rf"(?<![0-9][.])(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}(?![0-9]|\.[0-9])"
    rf"|(?={_HEX}*:[0-9A-Fa-f:]*[0-9])(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}|{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}}::(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}})?)(?![0-9A-Za-z:])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
    "phone": r"(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,8}){2,5}"
    r"|0[0-9]{1,4}[ /-][0-9]{5,8}|0[0-9](?:[ .-][0-9]{2}){4})(?![0-9A-Za-z])",
    "ssn": r"(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
}
# how all other types begin: most words fail here, at little cost
_NUMBER_START = rf"(?=[0-9(+]|[A-Z]{{2}}[0-9]|[A-Fa-f]{_HEX}{{0,3}}[:-])"
_NUMBERS = "|".join(f"(?:{p})" for kind, p in PATTERNS.items() if kind not in ("email", "secret"))
_VALUES = rf"{PATTERNS['email']}|{PATTERNS['secret']}|{_NUMBER_START}(?:{_NUMBERS})"
PATTERNS["name"] = rf"{_PART}(?:(?: {_PARTICLE})*+ {_PART})++"  # capitalised words in a row: a name may be among them
_START = r"(?<![\p{L}\p{N}])"
ANY = rf"{_START}(?:{_VALUES}|{PATTERNS['name']})"
ANY_WORD = rf"{_START}(?:{_VALUES}|{_WORD})"
HAN_NAME = rf"[{HAN_FAMILY}]\p{{IsHan}}{{1,2}}?(?={'|'.join(HAN_TITLES)})"


def _in_capitals(text: Column) -> Column:
    return (text == F.upper(text)) & (F.length(text) > 1)


def _is_given(word: Column, *genders: str) -> Column:
    """Whether a word, or the first part of a double name, is a known given name."""
    first = F.lower(F.substring_index(word, "-", 1))
    return first.isin(*[n for g in genders for n in _GIVEN[g]]) & ~(_in_capitals(word) & first.isin(*WORDS_IN_CAPITALS))


def _may_be_personal(match: Column) -> Column:
    """False for capitalised words without any title or given name among them, and for places named after persons."""
    words = F.split(match, " ")
    place = F.element_at(words, 1).isin(*PLACE_STARTS) | F.element_at(words, -1).isin(*PLACE_ENDS)
    person = F.exists(words, lambda w: w.isin(*_TITLES)) | (~place & F.exists(words, lambda w: _is_given(w, "f", "m")))
    return match.rlike(r"[0-9@]|^\p{IsHan}") | ~match.contains(" ") | person


def _kind(match: Column) -> Column:
    """The first type whose pattern is the whole match."""
    kind = F.when(match.rlike(r"^\p{IsHan}+$"), "han name")  # the title that told it is not part of the match
    for name, pattern in PATTERNS.items():
        kind = kind.when(match.rlike(f"^(?:{pattern})$"), name)
    return kind


def _roles(words: Column) -> Column:
    """What each of some capitalised words in a row is: title, given, initial (or particle), family, second (family name), or other."""

    def add(roles: Column, word: Column) -> Column:
        before = F.element_at(roles, -1)
        following = F.get(words, F.size(roles))  # the array starts with one role before the first word
        in_name = before.isin("title", "given", "initial")
        family_first = word.rlike("(?:[оеё]ва?|[иы]на?|ий|ая|ко|[ую]к)$") & _is_given(following, "f", "m") & ~_is_given(word, "f", "m")
        role = (
            F.when(word.isin(*_TITLES), "title")
            .when(word.rlike(f"^(?:{_INITIAL}|{_PARTICLE})$"), F.when(in_name, "initial").otherwise("other"))
            .when(~in_name & F.coalesce(family_first, F.lit(False)), "family")
            .when(following.isNotNull() & ((before == "title") | _is_given(word, "f", "m")), "given")
            .when((before == "family") & _is_given(word, "f", "m"), "given")
            .when(in_name, "family")
            .when(before == "family", "second")
            .otherwise("other")
        )
        return F.concat(roles, F.array(role))

    return F.aggregate(words, F.array(F.lit("other")), add)


def _pieces(match: Column) -> Column:
    """What is replaced on its own: given and family names among capitalised words, or all of any other match.

    Each piece has its text, its kind, and the identity that spellings of one value share.
    """
    words = F.split(match, " ")
    title = {g: F.exists(words, lambda w: w.isin(*TITLES[g])) for g in ("f", "m")}
    gender = F.when(title["f"], "f").when(title["m"], "m").when(F.exists(words, lambda w: _is_given(w, "f")), "f").otherwise("m")
    script = F.when(match.rlike(r"\p{IsCyrillic}"), "cyrillic").when(match.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    piece = lambda text, kind, identity: F.struct(text.alias("text"), kind.alias("kind"), identity.alias("identity"))
    family = F.when(script == "latin", "family latin").otherwise(F.concat(F.lit("family "), script, F.lit(" "), gender))
    patronymic = lambda w: F.lower(w).rlike("(?:вич|вна|ична)$")
    family_kind = lambda w: F.when(patronymic(w), F.concat(F.lit("patronymic "), gender)).otherwise(family)
    own_gender = lambda w: F.when(_is_given(w, "f"), "f").when(_is_given(w, "m"), "m").otherwise(gender)
    named = lambda w, role: F.when(role.isin("family", "second"), piece(w, family_kind(w), F.lower(w))).when(
        role == "given", piece(w, F.concat(F.lit("given "), script, F.lit(" "), own_gender(w)), F.lower(w))
    )
    name = F.array_compact(F.zip_with(words, F.slice(_roles(words), 2, F.size(words)), named))
    kind = _kind(match)
    any_case = kind.isin("email", "ip") | ((kind == "secret") & ~match.rlike(f"^{_KEY_START}"))
    plain = (
        F.when(any_case, F.lower(match))
        .when(kind.isin("secret", "han name"), match)
        .when(kind == "mac", F.lower(F.regexp_replace(match, "[:-]", "")))
        .otherwise(F.regexp_replace(match, "[^0-9A-Za-z+]", ""))
    )
    return F.when(kind == "name", name).otherwise(F.array(piece(match, kind, plain)))


def _surrogate(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """Canonical surrogate of a value: a keyed choice of names, digits and letters of the value's own type.

    Kept are an address's top-level domain, a phone number's country code or leading zero, a bank
    account's country and the start that tells an access key's service.
    """
    stream = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, attempt.cast("string")).cast("binary"), 512)
    number = lambda i: F.conv(F.substr(stream, (F.pmod(i, F.lit(42)) * 3 + 1).cast("int"), F.lit(3)), 16, 10).cast("int")
    pick = lambda values, i: F.element_at(F.array(*map(F.lit, values)), F.pmod(number(i if isinstance(i, Column) else F.lit(i)), F.lit(len(values))) + 1)
    head = (
        F.when(kind == "secret", F.regexp_extract(identity, f"^{_KEY_START}", 0))
        .when(kind == "phone", F.regexp_extract(identity, f"^(?:{_COUNTRY_CODE}|0)", 0))
        .when(kind == "iban", F.substr(identity, F.lit(1), F.lit(2)))
        .otherwise("")
    )
    tail = F.when(kind == "email", F.substring_index(identity, ".", -1)).otherwise("")
    body = F.substr(identity, F.length(head) + 1, F.length(identity) - F.length(head) - F.length(tail))
    hexadecimal = kind.isin("mac", "ip") | ((kind == "secret") & (head == ""))
    scrambled_body = F.transform(
        F.split(body, ""),
        lambda c, i: F.when(c.rlike("^[0-9]$"), F.pmod(number(i), F.lit(10)).cast("string"))
        .when(hexadecimal & c.rlike("^[a-f]$"), F.char(97 + F.pmod(number(i), F.lit(6))))
        .when(c.rlike("^[A-Z]$"), F.char(65 + F.pmod(number(i), F.lit(26))))
        .when(c.rlike(r"^\p{L}$"), F.char(97 + F.pmod(number(i), F.lit(26))))
        .otherwise(c),
    )
    scrambled = F.concat(head, F.array_join(scrambled_body, ""), tail)
    # short addresses have few look-alikes: further attempts lengthen the part before the @
    email = F.when(attempt > 2, F.concat(F.substr(stream, F.lit(1), F.least(attempt, F.lit(60))), scrambled)).otherwise(scrambled)
    octet = lambda i: (F.pmod(number(F.lit(i)), F.lit(254)) + 1).cast("string")
    found = F.when(kind == "email", email).when((kind == "ip") & ~identity.contains(":"), F.concat_ws(".", *[octet(i) for i in range(4)]))
    han_given = F.transform(F.sequence(F.lit(1), F.length(identity) + attempt), lambda i: F.when(i > 1, pick(HAN_GIVEN, i)).otherwise(""))
    found = found.when(kind == "han name", F.concat(pick(HAN_FAMILY, 0), F.array_join(han_given, "")))
    for script in FAMILY_STARTS:
        start = pick(FAMILY_STARTS[script], 1)
        middles = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: pick(FAMILY_MIDDLES[script], i + 5)), "")
        for gender in ("f", "m"):
            names = GIVEN_NAMES[script, gender]
            more = F.when(attempt > 0, F.array_join(F.transform(F.sequence(F.lit(1), attempt), lambda i: F.concat(F.lit("-"), pick(names, i + 5))), "")).otherwise("")
            found = found.when(kind == f"given {script} {gender}", F.concat(pick(names, 0), more))
            own = "family latin" if script == "latin" else f"family {script} {gender}"
            found = found.when(kind == own, F.concat(start, middles, pick(FAMILY_ENDS[script, gender], 2)))
            if script == "cyrillic":
                found = found.when(kind == f"patronymic {gender}", F.concat(start, middles, F.lit(PATRONYMIC_ENDS[gender])))
    return found.otherwise(scrambled)


def _card_digits(digits: Column) -> Column:
    """The same digits with the last one replaced by their Luhn check digit."""
    n = F.length(digits)
    body = F.split(F.substr(digits, F.lit(1), n - 1), "")
    doubled = lambda d, i: F.when((n - i) % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))
    total = F.aggregate(F.transform(body, doubled), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substr(digits, F.lit(1), n - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _sealed_checkpoint(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Checkpoint ``rows`` with one text column encrypted, so that the work folder holds no original."""
    secret = F.lit(hashlib.sha256(f"checkpoint {key}".encode()).digest())
    sealed = rows.withColumn(column, F.aes_encrypt(F.col(column).cast("binary"), secret)).checkpoint()
    return sealed.withColumn(column, F.aes_decrypt(column, secret).cast("string"))


def choose_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to distinct (kind, identity) values: distinct within its kind, and no known value.

    Values whose surrogate is taken, by an earlier choice, a smaller value or a real one,
    try again with longer or other surrogates until none is left.
    """
    ensure_checkpoint_dir(values.sparkSession)
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # set: rows this small would be merged into one task
    values = _sealed_checkpoint(values.repartition(tasks, "kind", "identity").distinct(), "identity", key)
    real = values.select("kind", F.lower("identity").alias("taken"))
    chosen = None
    waiting = values.withColumn("attempt", F.lit(0))
    while True:
        made = _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), key)
        tried = waiting.withColumn("surrogate", made).withColumn(
            "surrogate", F.when(F.col("kind") == "card", _card_digits(F.col("surrogate"))).otherwise(F.col("surrogate"))
        )
        taken = real if chosen is None else real.union(chosen.select("kind", F.lower("surrogate")))
        winners = tried.groupBy("kind", F.lower("surrogate").alias("taken")).agg(F.min("identity").alias("winner")).join(taken.distinct(), ["kind", "taken"], "left_anti")
        judged = _sealed_checkpoint(
            tried.withColumn("taken", F.lower("surrogate"))
            .join(winners, ["kind", "taken"], "left")
            .withColumn("won", F.coalesce(F.col("winner") == F.col("identity"), F.lit(False)))
            .select("kind", "identity", "surrogate", "attempt", "won"),
            "identity",
            key,
        )
        new = judged.where("won").select("kind", "identity", "surrogate")
        chosen = new if chosen is None else chosen.union(new)
        waiting = judged.where("not won").select("kind", "identity", (F.col("attempt") + 1).alias("attempt"))
        if not waiting.limit(1).count():
            return chosen


def _in_format_of(text: Column, surrogate: Column, kind: Column) -> Column:
    """Write a surrogate as the original was written: its separators, and capitals where it was all capitals."""
    symbols = F.split(F.regexp_replace(surrogate, "[^0-9A-Za-z]", ""), "")
    spaced = F.aggregate(
        F.split(text, ""),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("used")),
        lambda s, c: F.when(c.rlike("^[0-9A-Za-z]$"), F.struct(F.concat(s["done"], F.coalesce(F.get(symbols, s["used"]), F.lit(""))).alias("done"), (s["used"] + 1).alias("used")))
        .otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["used"].alias("used"))),
        lambda s: s["done"],
    )
    return (
        F.when(_in_capitals(text) & (kind == "mac"), F.upper(spaced))
        .when(kind.isin("card", "phone", "ssn", "iban", "mac"), spaced)
        .when(_in_capitals(text), F.upper(surrogate))
        .otherwise(surrogate)
    )


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, the number of places (each part of a name is one).

    Found are e-mail, IP and hardware addresses, phone, card, bank account and social security
    numbers, access keys, and names after a title or with a known given name.
    Given and family names are replaced one by one, so "Anna Berg" and "Frau Berg" stay
    the same person, and wherever else they stand as words in the same document.  All rows and other
    columns stay; null and empty texts have nothing to replace.  Texts without personal data are not moved.
    Originals reach the work folder only encrypted with ``key``.  The key is part of the query plan: keep event logs secret.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = [c for c in documents.columns if c != "replaced"]
    matches = F.filter(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), _may_be_personal)
    with_han_title = reduce(Column.__or__, [F.contains("text", F.lit(t)) for t in HAN_TITLES])
    matches = F.when(with_han_title, F.concat(matches, F.regexp_extract_all("text", F.lit(HAN_NAME), F.lit(0)))).otherwise(matches)
    found = _sealed_checkpoint(documents.select(with_keys(), F.explode(matches).alias("match")).distinct(), "match", key)
    spelled = found.select("match").distinct().select("match", F.explode(_pieces(F.col("match"))).alias("piece")).select("match", "piece.*")
    spelled = _sealed_checkpoint(spelled.select(F.to_json(F.struct("*")).alias("spelled")), "spelled", key).select(
        F.from_json("spelled", "match string, text string, kind string, identity string").alias("s")
    ).select("s.*")
    values = choose_surrogates(spelled.select("kind", "identity"), key)
    written = spelled.join(values, ["kind", "identity"]).select(
        "match", "text", F.struct("kind", _in_format_of(F.col("text"), F.col("surrogate"), F.col("kind")).alias("new")).alias("change")
    )
    changes = (
        found.join(written, "match")
        .groupBy("doc_key", "text")
        .agg(F.min("change").alias("change"))  # a word that is a given and a family name in one text counts as the latter
        .groupBy("doc_key")
        .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("text", "change.new")))).alias("changes"))
    )
    changes = _sealed_checkpoint(changes, "changes", key).withColumn("changes", F.from_json("changes", "map<string, string>"))
    affected = changes.select("doc_key")
    words = F.regexp_extract_all("text", F.lit(ANY_WORD), F.lit(0))
    between = F.split("text", ANY_WORD, -1)
    rewritten = F.concat(
        F.array_join(F.transform("matches", lambda m, i: F.concat(F.get("between", i), F.coalesce(F.try_element_at("changes", m), m))), ""),
        F.element_at("between", -1),
    )
    # Chinese names are not words between spaces
    han = F.filter(F.map_keys("changes"), lambda name: name.rlike(r"^\p{IsHan}+$"))
    rewritten = F.when(F.size(han) > 0, F.aggregate(han, rewritten, lambda text, name: F.replace(text, name, F.element_at("changes", name)))).otherwise(rewritten)
    han_places = F.aggregate(han, F.lit(0), lambda n, name: n + F.size(F.split(F.col("row")["text"], name)) - 1)
    replaced = F.size(F.filter("matches", lambda m: F.map_contains_key("changes", m))) + han_places
    changed = (
        join_few(documents.select(F.struct(*columns).alias("row"), "text", with_keys()), affected, "doc_key", "left_semi")
        .join(changes, "doc_key")
        .select("row", "changes", words.alias("matches"), between.alias("between"))
        .select(*[rewritten.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns], replaced.alias("replaced"))
    )
    unchanged = join_few(documents.select(F.struct(*columns).alias("row"), with_keys()), affected, "doc_key", "left_anti")
    return unchanged.select("row.*", F.lit(0).alias("replaced")).unionByName(changed)
