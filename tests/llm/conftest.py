"""Small invented documents with the oddities that every operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, host string, language string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and long texts, repeated rows, null keys, and extra columns named like results."""
    prose = "the quick brown fox jumps over the lazy dog while the small cat looks on from the garden wall"
    rows = [
        (1, prose, "en", "a"),
        (2, prose.upper(), "en", "a"),
        (3, None, None, None),
        (4, "", "en", "a"),
        (5, "word " * 30_000, "en", "b"),
        (6, prose + " again", "en", "a"),
        (6, prose + " again", "en", "a"),
        (None, "Ünïcode ßtraße ñandú 漢字", "de", "b"),
        (None, prose, "en", None),
        (9, "!!! ... ???", "en", "b"),
    ]
    return spark.createDataFrame([(*row, len(row[1] or ""), "x", "y", "z") for row in rows], SCHEMA)
