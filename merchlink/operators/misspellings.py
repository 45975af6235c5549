"""Dictionary entries that names contain with typing errors, found by a deletion-neighbourhood index.

If two texts are within two edits, deleting at most two characters from each can make them
equal, and the same holds for their first few characters.  So each entry is listed under its
beginning and under every form of it with up to two characters deleted; runs of words of a name are
looked up under their own such forms.  That is a plain equi-join, whatever the errors are, and
only the pairs it finds are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGINNING = 8  # characters that deletions are taken from; more make the lists shorter and the forms more numerous
MAX_EDITS = 2


def deletion_forms(text: Column) -> Column:
    """The first characters of ``text`` with none, one or two of them deleted."""
    start = F.substring(text, 1, BEGINNING)
    gone = BEGINNING + 1  # deleting behind the end changes nothing
    pairs = [(i, j) for i in range(1, gone) for j in range(i + 1, gone + 1)] + [(gone, gone + 1)]
    places = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])

    def without(p: Column) -> Column:
        between = F.substr(start, p["i"] + 1, p["j"] - p["i"] - 1)
        return F.concat(F.substr(start, F.lit(1), p["i"] - 1), between, F.substr(start, p["j"] + 1, F.lit(BEGINNING)))

    return F.array_distinct(F.transform(places, without))


def word_runs(words: Column, sizes: Column) -> Column:
    """Every run of consecutive words, for each of the given numbers of words, joined by one space."""

    def runs(size: Column) -> Column:
        last = F.size(words) - size + 1
        starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(words, at, size), " "))

    return F.array_distinct(F.flatten(F.transform(sizes, runs)))


def misspelled_entries(names: DataFrame, entries: DataFrame, max_share: float = 0.25) -> DataFrame:
    """(name, entry, distance): entries that a name contains with one or two typing errors.

    ``names`` (name) and ``entries`` (entry) hold distinct texts, words separated by white space.  An
    entry of k words is compared with every k consecutive words of a name; the smallest Levenshtein
    distance counts, and may be at most ``max_share`` of the entry's length.  Entries that a name
    contains without error are left out."""
    split = lambda c: F.filter(F.split(c, r"(?U)\s+"), lambda word: word != "")
    known = entries.select(split("entry").alias("words")).where(F.size("words") > 0)
    known = known.select(F.array_join("words", " ").alias("entry"), F.size("words").alias("n_words")).distinct()
    known = known.withColumn("most", F.least(F.floor(F.length("entry") * max_share), F.lit(MAX_EDITS)).cast("int")).where("most > 0")
    numbers = known.agg(F.sort_array(F.collect_set("n_words")).alias("sizes"), F.coalesce(F.max(F.length("entry")), F.lit(0)).alias("longest")).first()
    sizes = F.array(*map(F.lit, numbers.sizes)).cast("array<int>")
    runs = names.select("name", F.explode(word_runs(split("name"), sizes)).alias("run")).where(F.length("run") <= numbers.longest + MAX_EDITS)
    forms = lambda texts, c: texts.withColumn("form", F.explode(deletion_forms(F.col(c))))
    each = forms(runs.select("run").distinct(), "run")
    pairs = each.join(forms(known, "entry"), "form").select("run", "entry", "n_words", "most").distinct()
    near = pairs.where(F.size(F.split("run", " ")) == F.col("n_words")).withColumn("distance", F.levenshtein("run", "entry", MAX_EDITS))
    near = near.where((F.col("distance") >= 0) & (F.col("distance") <= F.col("most")))
    return runs.join(near, "run").groupBy("name", "entry").agg(F.min("distance").alias("distance")).where("distance > 0")
