"""The field over number-like tokens on texts that have none."""

from orchard.llm.personal_data import added_spans, train


def test_texts_without_numbers_have_no_mentions():
    fitted = train(["call +44 20 7946 0958 or 020 7946 0958"])  # a number reserved for fiction
    assert added_spans(["only words", ""], [[], []], fitted) == [[], []]
    assert added_spans(["only words"], [[]], train(["nothing here"])) == [[]]
