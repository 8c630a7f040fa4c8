import random
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise
from statistics import mean

import pytest

from bedpulse.llm.queries import texts_without_repeats
from bedpulse.llm.sentence_dedup import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    ascii_words,
    collect_by_id,
    documents_from_texts,
    prose,
    normalize_rows,
    words,
)
from tests.support import read_rows


def split_sentences(text: str) -> list[tuple[bytes, ...]]:
    sentences = []
    for line in text.split("\n"):
        sentences.append(())
        for word in ascii_words(line):
            sentences[-1] += (word,)
            if re.search(rb"""[.!?]["')\]]?$""", word):
                sentences.append(())
    return [sentence for sentence in sentences if sentence]


def find_spans(
    tokens: list[bytes], boundaries: list[int], rule: SpanRule
) -> list[tuple[int, int]]:
    def is_span(start: int, end: int) -> bool:
        word_count = boundaries[end] - boundaries[start]
        has_min_sentences = end - start >= rule.sentences
        return (
            word_count >= rule.ample_words
            or has_min_sentences
            and word_count >= rule.min_words
        )

    spans = set()
    fallback_spans = set()
    window_size = rule.passage_words + 1
    for n in range(len(boundaries)):
        forward = ((n, end) for end in range(n + 1, len(boundaries)))
        backward = ((start, n) for start in range(n - 1, -1, -1))
        for candidates in (forward, backward):
            if shortest := next(
                (candidate for candidate in candidates if is_span(*candidate)), None
            ):
                spans.add((boundaries[shortest[0]], boundaries[shortest[1]]))
    windows_with_span = {
        n for start, end in spans for n in range(end + 1 - window_size, start)
    }
    fallback_size = min(rule.ample_words, window_size)
    for n in set(range(len(tokens) - window_size + 1)) - windows_with_span:
        start = max(
            range(n, n + window_size - fallback_size + 1), key=lambda i: len(tokens[i])
        )
        fallback_spans.add((start, start + fallback_size))
    return sorted(spans | fallback_spans)


def deduplicate_sequentially(
    texts: list[str], rule: SpanRule
) -> Iterator[tuple[list[bytes], list[float]]]:
    """Deduplicate spans in document order, as a reference implementation.

    Yields each text's remaining words and the fraction of words removed from each sentence.
    """
    seen = set()
    for text in texts:
        tokens, removed = text.encode().split(), set()
        boundaries = [0, *accumulate(map(len, split_sentences(text)))]
        for start, end in find_spans(tokens, boundaries, rule):
            if tuple(tokens[start:end]) in seen:
                inner_boundaries = [
                    boundary for boundary in boundaries if start <= boundary <= end
                ] or [start]
                aligned_range = range(inner_boundaries[0], inner_boundaries[-1])
                removed.update(
                    aligned_range
                    if 2 * len(aligned_range) > end - start
                    else range(start, end)
                )
            seen.add(tuple(tokens[start:end]))
        removed_fractions = [
            mean(n in removed for n in range(*sentence))
            for sentence in pairwise(boundaries)
        ]
        yield [
            word for n, word in enumerate(tokens) if n not in removed
        ], removed_fractions


def assert_matches_sequential_dedup(
    rows_by_id: dict, texts: list[str], rule: SpanRule
) -> None:
    assert len(rows_by_id) == len(texts) and any(
        row.removed for row in rows_by_id.values()
    )
    for n, (remaining_words, removed_fractions) in enumerate(
        deduplicate_sequentially(texts, rule)
    ):
        row, remaining_bytes, sentences = (
            rows_by_id[n],
            texts[n].encode(),
            split_sentences(texts[n]),
        )
        assert row.text.encode().split() == remaining_words
        # A partially removed sentence can lose the delimiters needed to split it out again.
        if set(removed_fractions) <= {0, 1}:
            assert split_sentences(row.text) == [
                sentence
                for sentence, removed in zip(sentences, removed_fractions)
                if not removed
            ]
        assert (row.n_sentences, row.removed_sentences) == (
            len(sentences),
            removed_fractions.count(1),
        )
        for start, end in reversed(row.removed):
            remaining_bytes = remaining_bytes[:start] + remaining_bytes[end:]
        assert remaining_bytes == row.text.encode() and len(
            remaining_bytes
        ) + row.removed_bytes == len(texts[n].encode())


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 1, 99), SpanRule(3, 5, 7), SpanRule(4, 9, 12, 6)], ids=str
)
def test_random_corpus_matches_sequential_dedup(spark, rule):
    rng = random.Random(1)
    fragments = [
        "One.",
        "Twö words!",
        '"Three more words?"',
        "a b c d e f g.",
        "no stop",
        "(So.)",
    ]
    separators = [" ", " ", "\n", "  ", " \r\n"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(fragments)
            for _ in range(rng.choice([0, 2, 9, 150]))
        )
        + rng.choice(["", "\n"])
        for _ in range(60)
    ]
    assert_matches_sequential_dedup(
        collect_by_id(remove_repeated_spans(documents_from_texts(spark, texts), rule)),
        texts,
        rule,
    )


def test_sample_corpus_matches_sequential_dedup(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    texts = [row["text"] for row in rows]
    assert_matches_sequential_dedup(
        collect_by_id(texts_without_repeats(spark, sample_dir)), texts, SpanRule()
    )


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = prose(56, "shared")
    long_sentence = prose(51, "single").replace(".", "") + "."
    texts = [
        f"Start {n}. {passage}\nMiddle {n}. {long_sentence} End {n}.\nYes. No. Yes."
        for n in "abc"
    ]
    rows_by_id = collect_by_id(
        remove_repeated_spans(documents_from_texts(spark, texts))
    )
    expected = [
        texts[0],
        *[f"Start {n}.\nMiddle {n}. End {n}.\nYes. No. Yes." for n in "bc"],
    ]
    assert [rows_by_id[n].text for n in range(3)] == expected


@pytest.mark.parametrize("full_stops", [0, 0.02, 0.05, 0.2])
def test_detects_51_word_duplicates_regardless_of_sentence_boundaries(
    spark, full_stops
):
    rng = random.Random(2)

    def punctuate(tokens: list[str]) -> list[str]:
        return [word + "." * (rng.random() < full_stops) for word in tokens]

    passages = [punctuate(words(51, n)) for n in range(100)]
    contexts = [
        punctuate([f"{word}{n}" for word in words(60, f"host {n}")]) for n in range(200)
    ]
    texts = [
        " ".join(context[:30] + passages[n % 100] + context[30:])
        for n, context in enumerate(contexts)
    ]
    rows_by_id = collect_by_id(
        remove_repeated_spans(documents_from_texts(spark, texts))
    )
    assert [rows_by_id[n].text for n in range(100)] == texts[:100]
    assert all(rows_by_id[n].removed for n in range(100, 200))
    for n, context in enumerate(contexts):
        remaining_words = rows_by_id[n].text.split(" ")
        assert remaining_words[:30] + remaining_words[-30:] == context


def test_deduplicates_long_run_of_one_word(spark):
    rows_by_id = collect_by_id(
        remove_repeated_spans(
            documents_from_texts(spark, ["Begin " + "and " * 200 + "stop."])
        )
    )
    remaining_words = rows_by_id[0].text.split()
    assert (remaining_words[0], remaining_words[-1]) == (
        "Begin",
        "stop.",
    ) and 1 <= remaining_words.count("and") <= 50


def test_deduplicates_cjk_text_without_spaces(spark):
    rng = random.Random(3)

    def make_sentence(terminator: str) -> str:
        return "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(12)) + terminator

    passage = "".join(map(make_sentence, "。！？"))
    contexts = [(make_sentence("。"), make_sentence("")) for _ in "ab"]
    rows_by_id = collect_by_id(
        remove_repeated_spans(
            documents_from_texts(spark, [passage.join(context) for context in contexts])
        )
    )
    assert [rows_by_id[0].text, rows_by_id[1].text] == [
        passage.join(contexts[0]),
        "".join(contexts[1]),
    ]
    assert (rows_by_id[1].n_sentences, rows_by_id[1].removed_sentences) == (5, 3)


def test_handles_edge_cases_and_empty_input(odd, empty):
    expected = [
        (n, "" if text == DUPLICATE_TEXT and n != 5 else text or "")
        for n, text in EDGE_CASE_ROWS
    ]
    assert normalize_rows(
        remove_repeated_spans(odd).select("doc_id", "text")
    ) == normalize_rows(expected)
    assert remove_repeated_spans(empty).collect() == []
