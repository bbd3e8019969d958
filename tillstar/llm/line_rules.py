"""Line-first cleaning of web text with column expressions only.

Each line is judged alone: does it end like a sentence, is it a row of menu links, is it page furniture or
shouting? Lines that fail are removed, and documents that lose too much of their text are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\t-\r ]"
#: A line of prose ends with one of these, perhaps within closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？；：][\])}"'”’»]*[\t-\r ]*$"""
#: Characters that set menu entries and breadcrumbs apart.
MENU_MARKS = "|»›•·→"
#: Characters that are rare in prose.
SYMBOLS = "#*$%&|<>"
#: Page furniture in short lines, matched in any case: English, German, French and Spanish.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookies? (policy|settings)|accept (all )?cookies"
    r"|enable javascript|lorem ipsum|click here|sign up|log ?in|subscribe to our newsletter|powered by"
    r"|alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|cookies akzeptieren|hier klicken|newsletter abonnieren"
    r"|tous droits réservés|conditions d'utilisation|politique de confidentialité|accepter les cookies|cliquez ici|s'inscrire"
    r"|todos los derechos reservados|términos de uso|política de privacidad|aceptar (las )?cookies|haga clic aquí|iniciar sesión)\b"
)
#: Characters up to which a line with such a phrase counts as furniture.
SHORT_LINE = 120
#: A document is rejected if less than this part of its characters is left.
LEAST_KEPT = 0.5


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{_SPACE}+"))


def repeated_words(parts: Column) -> Column:
    """Number of words inside any three-word window that the text holds at least twice.

    Windows are compared by a 64-bit hash within one text, in sorted order.
    """

    def windows(hashes: Column) -> Column:
        inner = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(inner, lambda x, i: F.struct(F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("window"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["window"] == x["window"], F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def cover(state: Column, at: Column) -> Column:
        return F.struct((at + 3).alias("end"), (state["words"] + at + 3 - F.greatest(state["end"], at)).alias("words"))

    ordered = F.sort_array(_with(F.transform(parts, lambda x: F.xxhash64(x)), windows))
    places = F.sort_array(F.transform(_with(ordered, repeated), lambda x: x["at"]))
    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), cover, lambda state: state["words"].cast("long"))


def text_counts(text: Column) -> Column:
    """Counts of a whole text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\t-\r ]"))
    return _with(
        words(text),
        lambda parts: F.struct(
            F.size(parts).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, f"{_SPACE}+", "")).cast("long").alias("word_chars"),
            _count(text, SYMBOLS).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(parts).alias("n_repeat_words"),
        ),
    )


def is_prose(line: Column) -> Column:
    """Whether a line passes every rule. Blank lines pass."""
    room = F.length(line)
    menu = _count(line, MENU_MARKS)
    furniture = (room <= SHORT_LINE) & line.rlike(BOILERPLATE)
    shouting = F.length(F.regexp_replace(line, "[^!?]+", ""))
    rules = line.rlike(SENTENCE_END) & ((menu < 3) | (menu * 40 < room)) & (_count(line, SYMBOLS) * 20 <= room) & (shouting * 12 <= room + 24) & ~furniture
    return ~line.rlike(r"[^\t-\r ]") | rules


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``clean_text`` (the lines that pass), the counts, base_failed and kept.

    base_failed: fewer than 50 words, or over half of the words in repeated three-word windows. kept: not
    base_failed, and at least ``LEAST_KEPT`` of the word characters are left after the line rules. Null reads
    as an empty text, which fails. Input columns named like a result are replaced. Rows are judged one by
    one, so repeated rows get equal results and no data moves between tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    clean = F.array_join(F.filter(F.split(text, "\n"), is_prose), "\n")
    # A generated row is computed once, however often later filters and columns name its fields.
    results = F.inline(F.array(F.struct(text_counts(F.col(text_col)).alias("text_counts"), clean.alias("clean_text"))))
    judged = docs.select(*[c for c in docs.columns if c.lower() not in ("text_counts", "clean_text")], results)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judged.withColumns({n: F.col("text_counts")[n] for n in names}).drop("text_counts")
    left = F.length(F.regexp_replace("clean_text", f"{_SPACE}+", ""))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (left >= LEAST_KEPT * F.col("word_chars")))
