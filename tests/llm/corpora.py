"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Nulls, empty and blank texts, repeats, non-Latin letters, odd white space
#: and characters beyond the basic plane.
ODD_TEXTS = [None, "", " ", "  two  blanks  ", "\n lines \n\n of\ttabs \r\n", "It's 12 o'clock, we've   won!",
             "naïve café – déjà vu", "Добрый день, мир", "日本語のテキスト 😀 🎉🎉", "a b c\x1cd \x1c e", "x" * 3000,
             "the end <|endoftext|> is text", "It's 12 o'clock, we've   won!", " 'tis 'll' ve", "a\u0000b ​ c"]


def table(spark, texts, first: int = 0, **columns):
    """Documents of ``texts`` with doc_ids from ``first`` on."""
    rows = [(first + i, text, columns.get("lang"), columns.get("source"), None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
