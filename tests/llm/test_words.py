import pyarrow as pa
import pytest

from dimflow.llm.words import split_words


def extract_words(texts):
    words = split_words(pa.array(texts, pa.string()))
    words_by_text = [[] for _ in texts]
    for start, length, text_index in zip(words.starts, words.lengths, words.owners):
        words_by_text[text_index].append(
            words.data[start : start + length].tobytes().decode()
        )
    return words_by_text


@pytest.mark.parametrize(
    "between",
    [" ", "-", "\0", "\xa0", "—", "，", "。", "؟", "।", "×", "€", "→", "\ufeff", "😀"],
)
def test_splits_on_unicode_whitespace_punctuation_and_symbols(between):
    assert extract_words([f"{between}Né{between}SU2{between}"]) == [["né", "su2"]]


def test_unicode_letters_marks_and_digits_form_words_within_each_text():
    texts = ["", "हिन्दी e\u0301té", "Привет", "", "𐐀٣ 言葉", "?"]
    assert extract_words(texts) == [
        [],
        ["हिन्दी", "e\u0301té"],
        ["привет"],
        [],
        ["𐐨٣", "言葉"],
        [],
    ]
    assert extract_words([]) == []


def test_hashes_match_only_for_identical_normalized_words():
    prefixes = ["x" * length for length in range(40)]
    text = " ".join(prefix + suffix for prefix in prefixes for suffix in "ab")
    original_hashes, variant_hashes = (
        split_words(pa.array([text, text.upper().replace(" ", "，")]))
        .hashes()
        .reshape(2, -1)
        .tolist()
    )
    assert original_hashes == variant_hashes
    assert len(set(original_hashes)) == 2 * len(prefixes)
