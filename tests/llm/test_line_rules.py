"""Line rules and text counts against plain Python."""

import random
import re
from collections import Counter

from tillstar.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def counts(text):
    text = text or ""
    parts = WORD.findall(text)
    seen = Counter(tuple(parts[i : i + 3]) for i in range(len(parts) - 2))
    inside = {i + k for i in range(len(parts) - 2) if seen[tuple(parts[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(parts), sum(map(len, parts)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
        len(parts) < 50 or 100 * len(inside) > 50 * len(parts),
    )


def test_counts(spark):
    rng = random.Random(6)
    vocabulary = ["a", "été", "$x", "b|", "🙂", "\n", "\n\n", " ", "\t", "c", "d.", "\x0b", "\r\n", "e", "f", "g"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 200)))) for i in range(200)]
    rows += [(1, None), (1, None), (2, ""), (3, " \n\t"), (4, "same\nsame\nsame"), (None, "x " * 30_000)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", *COUNTS).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(((k, *counts(t)) for k, t in rows), key=str)


def test_lines(spark):
    rng = random.Random(1)
    prose = "\n".join(" ".join(f"word{rng.randrange(10_000)}" for _ in range(15)) + "." for _ in range(8))
    menu = "Home | Products | About us | Contact | Help."
    junk = [menu, "click here to read on.", "BUY NOW!! CHEAP!! FAST!! GOOD!! NEW!! TODAY!!", "no sentence ends here", "## ** $$ %% && a b."]
    rows = [(1, prose), (2, prose + "\n" + "\n".join(junk)), (3, "\n".join(f"{i} {menu}" for i in range(30)) + "\n" + prose[:100]), (4, prose + "\n\n" + prose[:0])]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert got[1].clean_text == got[2].clean_text == prose
    assert got[4].clean_text == rows[3][1]


def test_columns(spark):
    rows = spark.createDataFrame([("a b", 5, "x")], "text string, n_words int, other string")
    row = clean_lines(rows).collect()[0]
    assert (row.text, row.n_words, row.other, row.kept) == ("a b", 2, "x", False)
    assert clean_lines(rows.limit(0)).count() == 0


def test_no_python_on_the_executors(spark):
    plan = clean_lines(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_page_furniture_in_four_languages(spark):
    """Made-up lines of page furniture among sentences."""
    furniture = ["All rights reserved.", "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.", "Hier klicken!", "Política de privacidad."]
    sentence = "One of many sound sentences that stay, number {}."
    rows = [(i, "\n".join([sentence.format(k) for k in range(8)] + [line])) for i, line in enumerate(furniture)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.clean_text for r in got} == {"\n".join(sentence.format(k) for k in range(8))}
