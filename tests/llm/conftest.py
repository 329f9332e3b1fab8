import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, blob string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents made up for the tests: null, empty, repeated, very long, and columns with clashing names."""
    prose = "The river runs past the old mill and the children count boats from the bridge every summer evening. "
    rows = [
        (1, prose, "en"), (2, prose, "en"), (3, None, None), (4, "", "en"), (5, "  \n\t ", "de"), (6, "Ärger mit 日本 🙂", "de"),
        (7, prose.replace("boats", "ships"), None), (8, "word " * 40_000, "en"), (9, prose * 400, "en"), (None, "no id", None), (1, prose, "en"),
    ]
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), "x", None) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
