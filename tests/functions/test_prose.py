from hypothesis import given
from hypothesis import strategies as st

from gleanery.functions import prose
from tests.brute_force import documents as slow
from tests.helpers import assert_column_mapping, text_strategy


def comments(text):
    return prose.extract_sections(text, "Comment:")


def test_extract_sections(spark):
    cases = {
        "Comment:\nA\nB\n\nx": ["A B"],
        "Comment:\nA\n\n": [],
        "Comment:\n\nx": [""],
        "Comment:\na\nComment:\nb\n\nz": ["a Comment: b", "b"],
        "Comment: a\n\nz": [],
    }
    assert_column_mapping(spark, comments, cases)


def test_long_section_is_not_truncated(spark):
    lines = ["word"] * 100_000
    assert_column_mapping(
        spark, comments, {"\n".join(["Comment:", *lines, "", "x"]): [" ".join(lines)]}
    )


@given(
    st.lists(
        text_strategy("Comment:", "a", " ", "\xa0", "\n", "\r\n", "\r", "\x0c"),
        min_size=50,
    )
)
def test_sections_match_reference_implementation(spark, texts):
    assert_column_mapping(
        spark, comments, {text: slow.sections(text) for text in texts}
    )


@given(
    st.lists(text_strategy("'", "s", "S", "é", "1", "_", " ", "-", "’"), min_size=50)
)
def test_tokens_match_reference_implementation(spark, texts):
    assert_column_mapping(
        spark, prose.tokens, {text: slow.tokenize(text) for text in texts}
    )


def test_is_term_rejects_stop_words_and_numbers(spark):
    assert_column_mapping(
        spark, prose.is_term, {"the": False, "2019": False, "١٢": False, "co2": True}
    )
