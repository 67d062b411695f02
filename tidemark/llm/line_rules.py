"""Line-first cleaning of documents, in Spark SQL functions only.

Every line is judged alone: lines of navigation, of boilerplate or without a
trace of punctuated prose fail and are removed.  A document goes when the
surviving lines hold too little of its text, or when one of two plain counts
fails: too few words, or too many words inside repeated word windows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import WHITE_SPACE, WHITE_SPACE_RUN, documents, new_name

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document must keep this share of its characters after the line rules.
MIN_KEPT_SHARE = 0.5
# Signs that prose uses rarely; a line with this many of them fails when they make
# up more than this share of it.  A short line may have a few: "Yes!", "### Title".
RARE_SIGNS = "!#$%&*+/<=>@[]^_{|}~"
MIN_RARE_SIGNS = 8
MAX_RARE_SIGNS = 0.08
# Lines longer than this many characters need some sentence punctuation.
MAX_UNPUNCTUATED = 400
# Separators between the links of a menu, a breadcrumb or a pager.
SEPARATORS = "|»›>•·"
MIN_SEPARATORS = 3
MAX_CHARS_PER_LINK = 30
# Phrases of page furniture, as whole words; a short line fails when they make up
# more than this share of it.
RIGHTS_RESERVED = ["all rights reserved", "alle rechte vorbehalten", "tous droits réservés",
                   "todos los derechos reservados"]
FURNITURE = [
    "cookie policy", "privacy policy", "terms of use", "terms of service", "sign in", "log in",
    "subscribe to our newsletter", "skip to content", "enable javascript", "click here", "share this", "back to top",
    "read more",
    "cookie-richtlinie", "datenschutzerklärung", "nutzungsbedingungen", "impressum", "anmelden", "einloggen",
    "newsletter abonnieren", "zum inhalt springen", "hier klicken", "nach oben", "weiterlesen",
    "politique de cookies", "politique de confidentialité", "conditions d'utilisation", "mentions légales",
    "se connecter", "abonnez-vous à notre newsletter", "aller au contenu", "cliquez ici", "retour en haut",
    "lire la suite",
    "política de cookies", "política de privacidad", "condiciones de uso", "aviso legal", "iniciar sesión",
    "suscríbete a nuestro boletín", "saltar al contenido", "haz clic aquí", "volver arriba", "leer más"]
BOILERPLATE = (r"(?iu)(?<![\p{L}\p{N}])(?:(?:(?:copyright|©|\(c\)).*)?(?:" + "|".join(RIGHTS_RESERVED) + ")|"
               + "|".join(FURNITURE) + r")(?![\p{L}\p{N}])")
MAX_BOILERPLATE = 80
BOILERPLATE_SHARE = 0.5
# Scripts that put no space between words; this many of their letters count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
LETTERS_PER_WORD = 2
# Signs that end or divide sentences.  Thai and Lao prose does without them.
PUNCTUATION = r"[.!?:;…。！？।။។؟۔\p{IsThai}\p{IsLao}]"


def _text(column: Column) -> Column:
    return F.coalesce(column, F.lit(""))


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for an empty text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN))


def _count(text: Column, characters: str) -> Column:
    others = "[^" + re.sub(r"([\\\[\]^&-])", r"\\\1", characters) + "]+"
    return F.length(F.regexp_replace(text, others, ""))


def line_passes(line: Column) -> Column:
    """Whether a line may stay: empty lines may, and all that no rule fails."""
    size = F.length(line)
    signs = _count(line, RARE_SIGNS)
    noisy = (signs >= MIN_RARE_SIGNS) & (signs > MAX_RARE_SIGNS * size)
    unpunctuated = (size > MAX_UNPUNCTUATED) & ~line.rlike(PUNCTUATION)
    links = _count(line, SEPARATORS)
    navigation = (links >= MIN_SEPARATORS) & (size <= MAX_CHARS_PER_LINK * links)
    others = F.length(F.regexp_replace(line, BOILERPLATE, ""))
    boilerplate = ((size <= MAX_BOILERPLATE) & line.rlike(BOILERPLATE)
                   & (size - others > BOILERPLATE_SHARE * F.length(F.btrim(line, F.lit(WHITE_SPACE)))))
    return ~(noisy | unpunctuated | navigation | boilerplate)


def _shifted(hashes: Column, by: int, with_: Column) -> Column:
    """Each hash combined with the one ``by`` places further on in ``with_``."""
    return F.zip_with(hashes, F.slice(with_, by + 1, F.size(with_)), lambda x, y: F.xxhash64(x, y))


def window_hashes(hashes: Column) -> Column:
    """A hash of every five words in a row, from a hash per word."""
    fours = bind(_shifted(hashes, 1, hashes), lambda pairs: _shifted(pairs, 2, pairs))
    return F.slice(_shifted(fours, 4, hashes), 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))


def repeated_window_words(windows: Column) -> Column:
    """How many words lie in a window of words that occurs twice or more.

    Window hashes are sorted with their starts; equal neighbours mark
    repeated windows, whose starts are then put in order and their covered
    words added up.  Texts without a repeated window skip the sort.
    """
    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                        | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(same, lambda x: x["start"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda seen, start: F.struct(
                (seen["words"] + F.least(F.lit(WINDOW), start - seen["last"])).alias("words"),
                start.alias("last")),
            lambda seen: seen["words"])

    keyed = F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        bind(F.sort_array(keyed), lambda ordered: bind(repeated(ordered), covered)))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``rules`` of counts, verdict and cleaned text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``cleaned`` (the text
    without failed lines) and ``kept_in_any_script``, which differs from
    ``kept`` in that it also counts words of scripts written without spaces.
    A null text counts as empty and is rejected.  An existing column named
    ``rules`` is replaced.
    """
    source, words, hashes, windows = (new_name(docs, n)
                                      for n in ("_source", "_words", "_hashes", "_windows"))
    body = F.col(source)
    frame = docs.withColumn(source, _text(F.col(f"`{text}`")))
    frame = frame.withColumn(words, words_of(body))
    frame = frame.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    frame = frame.withColumn(windows, window_hashes(F.col(hashes)))
    with_word = bind(F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != ""),
                     lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    cleaned = F.array_join(F.filter(F.split(body, "\n"), line_passes), "\n")
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count(body, SYMBOLS).cast("long").alias("n_symbols"),
        with_word.cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col(windows)).cast("long").alias("n_repeat_words"),
        cleaned.alias("cleaned"))
    counted = new_name(docs, "_counted")
    frame = frame.withColumn(counted, counts)
    value = F.col(counted)
    few = value["n_words"] < MIN_WORDS
    repetitive = 100 * value["n_repeat_words"] > MAX_REPEATED_PERCENT * value["n_words"]
    enough = F.length(value["cleaned"]) >= MIN_KEPT_SHARE * F.length(body)
    unspaced = F.length(F.regexp_replace(body, f"[^{UNSPACED}]+", ""))
    short = few & (value["n_words"] + unspaced / LETTERS_PER_WORD < MIN_WORDS)
    rules = (value.withField("base_failed", few | repetitive).withField("kept", ~(few | repetitive) & enough)
             .withField("kept_in_any_script", ~(short | repetitive) & enough))
    # A one-row generator ends the work: a filter on the verdict stays above
    # it and does not repeat the counts.
    return frame.select(*(f"`{c}`" for c in docs.columns if c.lower() != "rules"),
                        F.explode(F.array(rules)).alias("rules"))


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the cleaning rules for every document."""
    judged = measure(documents(spark, root).select("doc_id", "text"))
    return judged.select("doc_id", *(f"rules.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def clean_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Kept documents with failed lines removed; columns as in ``docs``.

    Prose in a script without spaces, such as Chinese or Thai, is kept too.
    A column named ``n_chars`` is brought up to date with the cleaned text.
    """
    kept = measure(docs, text).filter("rules.kept_in_any_script")
    fresh = {text: F.col("rules.cleaned"), n_chars: F.length("rules.cleaned").cast("long")}
    return kept.select(*(fresh[c].alias(c) if c in fresh else F.col(f"`{c}`") for c in docs.columns))
