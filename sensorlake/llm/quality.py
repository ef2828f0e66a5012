"""Keep documents that look like prose of a known language.

Base rules count words, repeats and symbols.  Documents that pass them are
compared with language references: the shares of character classes and of
common words in a document against those of ordinary text, by Jensen-Shannon
distance.  Short documents are not compared, since their shares say little.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.expressions import full_text, let, n_matching, words_of


@dataclass(frozen=True)
class LanguageReference:
    """Shares of common words (of all words) in ordinary text of a language."""

    lang: str
    common_words: dict[str, float]

    @property
    def bare_distance(self) -> float:
        """Distance of a text that has none of the common words."""
        rest = 1 - sum(self.common_words.values())
        middle = (1 + rest) / 2
        return math.sqrt((1 - rest - math.log2(middle) + rest * math.log2(rest / middle)) / 2)


#: Rounded shares of the commonest function words in general text.
REFERENCES = (
    LanguageReference(
        "en",
        {"the": 0.062, "of": 0.032, "and": 0.028, "to": 0.026, "in": 0.021, "a": 0.022,
         "is": 0.011, "that": 0.010, "for": 0.009, "it": 0.009, "with": 0.007, "was": 0.009},
    ),
    LanguageReference(
        "de",
        {"der": 0.034, "die": 0.034, "und": 0.027, "in": 0.018, "den": 0.012, "von": 0.010,
         "zu": 0.010, "das": 0.010, "mit": 0.009, "ist": 0.009, "des": 0.007, "nicht": 0.007},
    ),
    LanguageReference(
        "fr",
        {"de": 0.050, "la": 0.028, "le": 0.023, "et": 0.021, "les": 0.019, "des": 0.017,
         "en": 0.013, "un": 0.011, "du": 0.011, "une": 0.010, "est": 0.010, "que": 0.008},
    ),
    LanguageReference(
        "es",
        {"de": 0.061, "la": 0.037, "que": 0.029, "el": 0.028, "en": 0.026, "y": 0.025,
         "a": 0.019, "los": 0.016, "se": 0.012, "del": 0.011, "las": 0.010, "un": 0.010},
    ),
)

#: Shares of character classes in ordinary text of any of the languages.  What
#: no class holds counts as other.
CHARACTER_CLASSES = (
    (r"\p{Ll}", 0.790),
    (r"\s", 0.155),
    (r"\p{Lu}", 0.025),
    (r"[.,;:'\"!?()-]", 0.022),
    (r"\p{Nd}", 0.005),
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the base rules and of the distances (0 alike, 1 disjoint).

    The common words' distance is limited to a share of what a text without any
    of them has in the same language.  Chance moves the shares of short texts
    more, so ``short_word_share`` is added at 50 words, half of it at 200 and so
    on; the sum stays under 1, or such texts would pass.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_share: float = 0.55
    short_word_share: float = 0.4
    min_compared_words: int = 50


DEFAULT_QUALITY = QualityRules()


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first included.

    Each window becomes one number, its hash above its position, so a plain
    sort brings equal windows together; the bits left for the hash shrink only
    with the length of the document.
    """
    n = F.size(hashes)
    zero = F.lit(0).cast("long")
    shift = lambda name, x, bits: F.call_function(name, x, bits)
    windows = let(
        hashes,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(n - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
        ),
    )

    def covered(bits: Column, found: Column) -> Column:
        keys = F.sort_array(
            F.transform(found, lambda w, i: shift("shiftleft", w, bits).bitwiseOR(i.cast("long")))
        )

        def repeated(s: Column) -> Column:
            same = lambda x, j: shift("shiftrightunsigned", x.bitwiseXOR(F.get(s, j)), bits) == 0
            hits = F.filter(s, lambda x, j: F.coalesce(same(x, j + 1), F.lit(False)) | F.coalesce(same(x, j - 1), F.lit(False)))
            mask = shift("shiftleft", F.lit(1).cast("long"), bits) - 1
            return F.sort_array(F.transform(hits, lambda x: x.bitwiseAND(mask)))

        def union_length(at: Column) -> Column:
            steps = F.transform(at, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, j + 1) - x, F.lit(3))))
            return F.aggregate(steps, zero, lambda a, b: a + b)

        return let(let(keys, repeated), union_length)

    bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), let(bits, lambda b: covered(b, w))).otherwise(zero)
    return F.coalesce(let(windows, count), zero)


def base_counts(text: Column, words: Column, hashes: Column) -> dict[str, Column]:
    """The counts that the base rules and reports use."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": n_matching(text, r"[^#*$%&|<>]").cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeat_words(hashes),
    }


def _distance(pairs: list[tuple[Column, float]] | Column) -> Column:
    """Jensen-Shannon distance (base 2, square root) from columns and reference shares.

    The pairs are completed by what is left to 1 on both sides.
    """
    rest = (F.lit(1.0) - sum((p for p, _ in pairs), F.lit(0.0)), 1.0 - sum(q for _, q in pairs))
    total = F.lit(0.0)
    for p, q in [*pairs, rest]:
        p = F.greatest(p, F.lit(0.0))
        m = (p + q) / 2
        total = total + F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
        total = total + (q * F.log2(F.lit(q) / m) if q > 0 else F.lit(0.0))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def class_distance(text: Column) -> Column:
    """Distance of the text's character classes from ordinary text.

    Each class is removed from what the earlier ones left, so that only the
    first pass reads the whole text.
    """

    def lengths(left: Column, classes: tuple) -> Column:
        """Characters left before the first class, after it, after the second and so on."""
        if not classes:
            return F.array(F.length(left))
        rest = F.regexp_replace(left, f"{classes[0][0]}+", "")
        return F.concat(F.array(F.length(left)), let(rest, lambda r: lengths(r, classes[1:])))

    def distance(n: Column) -> Column:
        whole = F.greatest(n[0], F.lit(1))
        return _distance([((n[i] - n[i + 1]) / whole, q) for i, (_, q) in enumerate(CHARACTER_CLASSES)])

    return let(lengths(text, CHARACTER_CLASSES), distance)


def word_distance(hashes: Column, lang: Column, references: tuple[LanguageReference, ...] = REFERENCES) -> Column:
    """Distance of the common words' shares from the document's language, as ``(share, distance)``.

    ``share`` is the distance divided by that of a text without common words.
    Words come as hashes, which compare faster than texts.  A document of an
    unknown language gets the language with the smallest share.
    """
    n = F.greatest(F.size(hashes), F.lit(1))

    def to(r: LanguageReference) -> Column:
        shares = F.array(*((F.size(hashes) - F.size(F.array_remove(hashes, F.xxhash64(F.lit(w))))) / n for w in r.common_words))
        distance = let(shares, lambda p: _distance([(p[i], q) for i, q in enumerate(r.common_words.values())]))
        return let(distance, lambda d: F.struct((d / r.bare_distance).alias("share"), d.alias("distance")))

    known = F.lit(None).cast("struct<share:double,distance:double>")
    for r in references:
        known = F.when(lang == r.lang, to(r)).otherwise(known)
    return F.coalesce(known, F.array_min(F.array(*(to(r) for r in references))))


def judge_quality(docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY) -> DataFrame:
    """Counts, distances and verdict per document of ``docs (doc_id, text, lang)``.

    Returns ``doc_id``, the base counts, ``base_failed``, ``class_distance``,
    ``word_distance`` and ``kept``.  A null or empty text has no words and
    fails the base rules.  Repeated rows are judged each; other columns are
    ignored.  Every document is judged on its own, without a shuffle.
    """
    text = F.col("_text")
    words, hashes = F.col("_words"), F.col("_hashes")
    counted = (
        docs.select("doc_id", F.col("lang").alias("_lang"), full_text().alias("_text"))
        .withColumn("_words", words_of(text))
        .withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    )
    counted = counted.withColumns(base_counts(text, words, hashes))
    failed = (F.col("n_words") < rules.min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent
    )
    judged = counted.withColumns(
        {
            "base_failed": failed,
            "class_distance": class_distance(text),
            "_nearest": word_distance(hashes, F.col("_lang")),
        }
    )
    short = F.sqrt(F.lit(50.0) / F.greatest(F.col("n_words"), F.lit(50)))
    max_share = rules.max_word_share + rules.short_word_share * short
    unlike = (F.col("n_words") >= rules.min_compared_words) & (
        (F.col("class_distance") > rules.max_class_distance) | (F.col("_nearest.share") > max_share)
    )
    verdict = {"word_distance": F.col("_nearest.distance"), "kept": ~F.col("base_failed") & ~unlike}
    return judged.withColumns(verdict).drop("_text", "_words", "_hashes", "_lang", "_nearest")


def keep_good(docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    named = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc_id")
    judged = judge_quality(docs.select(named, "text", "lang"), rules)
    # A filter on the verdict would be moved below the counts, which copies their
    # expressions many times each; one on the output of a generator stays here.
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("doc_id"))).alias("doc"))
    return kept.where("doc is not null").select("doc.*")
