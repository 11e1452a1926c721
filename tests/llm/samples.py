"""Small invented tables with the odd rows every text operator has to take."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: null and blank texts, ties, repeated texts, symbols and several scripts.
ODD_TEXTS = [
    None, "", " \t\n ", "one", "The cat sat on the mat and the dog sat on the cat. " * 4,
    "The cat sat on the mat and the dog sat on the cat. " * 4, "# | % & *" * 9, "naïve Straße Ünïcödé ελληνικά 漢字 🙂 " * 8,
    "a b c d e f g h i j\n\na b c d e f g h i j\nk l m n o p q r s t\n", "x" * 5000, "MIXED Case wORDS, with 123 numbers & signs!? " * 30,
    "\x00 control\x1f characters\x85and spaces here",
]


def documents(spark, texts=ODD_TEXTS, **extra):
    """Rows numbered from 0; ``extra`` adds string columns, also with names the operators use."""
    names = "".join(f", {name} string" for name in extra)
    rows = [(i, t, "en", None, len(t or ""), *extra.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS + names)
