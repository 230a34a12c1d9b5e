"""Small texts shared by the tests; all of them are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, one huge word, repeated lines, many scripts and a very long text."""
    return [None, "", " \n\t ", "word", "x" * 300_000, "a line\na line\n\na line\n", "same text here", "same text here",
            "Ünïcode ñandú 中文 текст   joined by wide spaces", "<|endoftext|> # * $ % & | < >",
            " ".join(f"t{i % 977}" for i in range(40_000))]


def text_table(spark, texts: list[str | None]) -> DataFrame:
    """Texts numbered from 0, among columns whose names clash with the operators' own."""
    rows = [(i, t, "x", 1.5, True, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, score double, word boolean, length bigint")
