"""Personal data beyond the fixed forms. All names, numbers and identifiers are made up for the tests."""

import time

import pytest

from cyclefloor.llm import personal_data


def test_values_and_words_around_them():
    text = "Call (ana) now: 12345, or id=QX-7781! soon"
    labelled = personal_data.labelled_values(text, [])
    found = personal_data.values_in_prose(text, [], labelled)
    assert {(p, text[a:b]) for p, _, _, a, b, _ in found if a == 16} == {
        (p, "12345") for p in ("now _", "ana now _", "call ana now _", "_ or")
    }


def test_values_within_a_run_keep_their_own_keys():
    text = "a=x1&b=x1&c: y,. d=...."
    found = personal_data.labelled_values(text, [])
    assert [(p, text[s:e]) for p, _, _, s, e, _ in found] == [("a=", "x1&b=x1&c:"), ("b=", "x1&c:"), ("c:", "y"), ("d=", "")]
    assert all(key == personal_data.value_key(text[s:e]) for _, key, _, s, e, _ in found)


@pytest.mark.parametrize(
    "part", ["a=1&", "12345,", "7", "a=", "a@b.c,", "+1 (", "1.2.3.", "- ", "a: ", "x1 ", "#a", "a.b@"]
)
def test_time_grows_with_the_length_of_a_text(part):
    def seconds(size):
        text = part * (size // len(part))
        start = time.process_time()
        base = personal_data.fixed_spans(text)
        personal_data.values_in_prose(text, base, personal_data.labelled_values(text, base))
        return time.process_time() - start

    assert seconds(400_000) < 8 * seconds(100_000) + 0.5


def test_very_long_numbers_in_addresses():
    zeros = "0" * 6000
    assert personal_data.fixed_spans(f"1.2.3.{zeros}1") == [(1, 0, 6007)]
    assert personal_data.fixed_spans(f"1.2.3.1{zeros} 1.2.3.{zeros}") == [(1, 6008, 12014)]
