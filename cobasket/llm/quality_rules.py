"""Quality rules for documents: counts over the whole text, then divergence
from how the document's language usually looks.

Each text is reduced to two histograms: characters by class (lower case, upper
case, digits, white space, ...) and the language's most frequent words. The same
histograms summed over all documents of a language are that language's
reference. A text whose histogram lies far from the reference, by
Jensen-Shannon distance, is not ordinary prose: tables, symbol noise, shouting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.stored import stored
from cobasket.llm.words import WHITE_SPACE, let, shingle_hashes, words_of

#: A word with a letter that makes up this share of a language's words is common there; 200 words can be, at most.
COMMON_SHARE = 0.005

#: Character classes, removed from the text one after the other; what is left counts as "other".
CHAR_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"[\x20\x09-\x0D]+",
    "upper": r"\p{Lu}+",
    "letter": r"[\p{L}\p{M}]+",
    "digit": r"\p{N}+",
    "stop": r"[.,;:'\"()?!-]+",
}
CLASS_NAMES = (*CHAR_CLASSES, "other")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest Jensen-Shannon distances (square root of the divergence in bits) of kept texts.
MAX_CHAR_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.45
#: Histograms of texts with fewer words are noisy: the limit on characters is wider
#: for them, and common words aren't compared.
MIN_WORDS_FOR_DISTANCES = 100
MAX_CHAR_DISTANCE_SHORT = 0.21
#: Fewer documents don't show how a language usually looks; they are compared with
#: all documents together.
MIN_LANGUAGE_DOCUMENTS = 20


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            def repeated(e: Column, k: Column) -> Column:
                beside = (F.get(s, k - 1)["h"] == e["h"], F.get(s, k + 1)["h"] == e["h"])
                return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

            spread = F.transform(F.filter(s, repeated), lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))
            return F.size(F.array_distinct(F.flatten(spread)))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(placed, count))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(shingle_hashes(words, 3), covered))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def with_char_classes(docs: DataFrame, text: str) -> DataFrame:
    """Adds ``_n_<class>``, the number of code points of each character class."""
    out = docs.withColumn("_rest", F.coalesce(F.col(text), F.lit("")))
    for name, pattern in CHAR_CLASSES.items():
        out = out.withColumn("_less", F.regexp_replace("_rest", pattern, "")).select(
            *[c for c in out.columns if c != "_rest"],
            (F.length("_rest") - F.length("_less")).cast("bigint").alias(f"_n_{name}"),
            F.col("_less").alias("_rest"),
        )
    return out.withColumn("_n_other", F.length("_rest").cast("bigint")).drop("_rest")


def _and_all(lang: str) -> Column:
    """One row for the language and one for all documents, which has null."""
    return F.explode(F.array_distinct(F.array(F.col(lang), F.lit(None)))).alias("_lang")


def language_references(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Usual shares of character classes and common words: a row per language, and one with a null ``_lang`` for all documents.

    ``ref_chars`` follows ``CLASS_NAMES`` and is made of the medians of the
    documents' shares, which a minority of odd documents can't move; ``ref_words``
    maps each common word to its share of all words.
    ``n_docs`` counts the documents that aren't empty.
    """
    shares = with_char_classes(docs.select(lang, text).where(F.length(text) > 0), text).select(
        lang, _shares(F.array(*[f"_n_{c}" for c in CLASS_NAMES])).alias("shares")
    )
    medians = [F.percentile_approx(F.get("shares", F.lit(i)), 0.5, 1000) for i in range(len(CLASS_NAMES))]
    chars = (
        shares.select(_and_all(lang), "shares")
        .groupBy("_lang")
        .agg(F.array(*medians).alias("usual"), F.count(F.lit(1)).alias("n_docs"))
        .select("_lang", "n_docs", _shares(F.col("usual")).alias("ref_chars"))
    )
    counts = stored(docs.select(lang, F.explode(words_of(F.lower(text))).alias("word")).groupBy(lang, "word").agg(F.count("word").alias("n")), "word-counts")
    counts = counts.select(_and_all(lang), "word", "n")
    totals = counts.groupBy(F.col("_lang").alias("_words_lang")).agg(F.sum("n").alias("total"))
    words = (
        counts.groupBy("_lang", "word")
        .agg(F.sum("n").alias("n"))
        .join(totals, F.col("_lang").eqNullSafe(F.col("_words_lang")))
        .where((F.col("n") >= COMMON_SHARE * F.col("total")) & F.col("word").rlike(r"\p{L}"))
        .groupBy("_words_lang")
        .agg(F.collect_list(F.struct("word", (F.col("n") / F.col("total")).alias("share"))).alias("common"))
        .select("_words_lang", F.map_from_entries("common").alias("ref_words"))
    )
    return chars.join(words, F.col("_lang").eqNullSafe(F.col("_words_lang")), "left").drop("_words_lang")


def with_references(docs: DataFrame, references: DataFrame, lang: str) -> DataFrame:
    """Adds ``ref_chars`` and ``ref_words`` of the document's language, or of all documents if it has few or none."""
    enough = F.col("_lang").isNotNull() & (F.col("n_docs") >= MIN_LANGUAGE_DOCUMENTS)
    own = references.where(enough).select("_lang", F.struct("ref_chars", "ref_words").alias("_own"))
    together = references.where("_lang IS NULL").select(F.struct("ref_chars", "ref_words").alias("_all"))  # one row
    joined = docs.join(own, F.col(lang) == F.col("_lang"), "left").join(F.broadcast(together), how="left")
    return joined.withColumn("_own", F.coalesce("_own", "_all")).select(*docs.columns, "_own.*")


def _shares(counts: Column) -> Column:
    return let(_sum(counts), lambda t: F.transform(counts, lambda n: F.when(t > 0, n / t).otherwise(0.0)))


def divergence_term(p: Column, q: Column) -> Column:
    """One value's part of the Jensen-Shannon divergence of shares ``p`` and ``q``, in bits."""

    def half(a: Column) -> Column:
        return F.when(a > 0, a / 2 * F.log2(2 * a / (p + q))).otherwise(0.0)

    return half(p) + half(q)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def char_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of a class histogram from the reference shares."""
    divergence = let(_shares(counts), lambda p: _sum(F.zip_with(p, reference, divergence_term)))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def word_distance(words: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of the common words in ``words`` from the reference.

    The sorted hits form runs of equal words, so one pass over the run ends
    gives the counts. A reference word that the text lacks adds half its share.
    """
    hits = F.array_sort(F.filter(words, lambda w: F.map_contains_key(reference, w)))

    def distance(s: Column) -> Column:
        n = F.size(words)
        ends = F.filter(
            F.transform(s, lambda w, i: F.when(F.get(s, i + 1) == w, F.lit(-1)).otherwise(i)), lambda i: i >= 0
        )

        def over_runs(e: Column) -> Column:
            runs = F.transform(
                e,
                lambda i, k: F.struct(
                    ((i - F.coalesce(F.get(e, k - 1), F.lit(-1))) / n).alias("p"),
                    F.element_at(reference, F.get(s, i)).alias("q"),
                ),
            )
            return let(runs, total)

        def total(runs: Column) -> Column:
            present = _sum(F.transform(runs, lambda r: divergence_term(r["p"], r["q"]) - r["q"] / 2))
            rest = 1 - _sum(F.map_values(reference))
            return present + (1 - rest) / 2 + divergence_term((n - F.size(s)) / n, rest)

        return F.sqrt(F.greatest(let(ends, over_runs), F.lit(0.0)))

    return F.when(F.size(words) == 0, F.lit(0.0)).otherwise(let(hits, distance))


def quality_profile(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the counts of the base rules, both distances and the verdict ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``char_distance``, ``word_distance`` and
    ``kept``. A null text counts as empty and fails the base rules; documents of no
    language, or of one with few documents, are compared with all documents. Rows are
    judged one by one, so repeated rows and repeated ids stay as they are.
    """
    added = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed char_distance word_distance kept".split()
    docs = docs.select(*[c for c in docs.columns if c not in added])
    # Stored, so that the size of this table decides how it is joined.
    references = stored(language_references(docs, text, lang), "language-references")
    counted = with_references(with_char_classes(docs, text), references, lang)
    body = F.coalesce(F.col(text), F.lit(""))
    words = let(
        words_of(body),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"),
        ),
    )
    n_chars = F.length(body).cast("bigint")
    judged = counted.select(
        *docs.columns,
        words.alias("_words"),
        (n_chars - F.col("_n_space")).alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        repeated_lines(body).cast("bigint").alias("n_dup_lines"),
        char_distance(F.array(*[f"_n_{c}" for c in CLASS_NAMES]), F.col("ref_chars")).alias("char_distance"),
        let(words_of(F.lower(body)), lambda w: word_distance(w, F.col("ref_words"))).alias("word_distance"),
    )
    n_words, n_repeat = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    long = n_words >= MIN_WORDS_FOR_DISTANCES
    near = (F.col("char_distance") <= F.when(long, MAX_CHAR_DISTANCE).otherwise(MAX_CHAR_DISTANCE_SHORT)) & (
        ~long | (F.col("word_distance") <= MAX_WORD_DISTANCE)
    )
    return judged.select(
        "*",
        n_words.alias("n_words"),
        n_repeat.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & F.coalesce(near, F.lit(True))).alias("kept"),
    ).drop("_words")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict for every row of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return quality_profile(docs).drop("text", "lang")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns as they were."""
    whole = docs.select("text", "lang", F.struct("*").alias("row"))  # no column can clash with the counts
    return quality_profile(whole).where("kept").select("row.*")
