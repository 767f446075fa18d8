"""Tests that repeated passage removal matches a brute-force reference implementation."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

from depositlens.llm.jobs import texts_without_repeats
from depositlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    are_similar,
    edited,
    generate_random_words,
    reference_connected_components,
    reference_shingles,
    plain_words,
    table,
    write_corpus,
)
from tests.support.comparing import to_multiset, collect_rows


def reference_passage_removal(texts, min_words):
    """Return each text's words after removing passages that appear in an earlier text in the list."""
    removed = set()
    paragraphs = []
    first_doc_by_ngram = {}
    for doc, text in enumerate(texts):
        start = 0
        for line in map(plain_words, text.split("\n")):
            if line:
                paragraphs.append(
                    (doc, range(start, start + len(line)), reference_shingles(line, 5))
                )
            start += len(line)
        words = plain_words(text)
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + min_words]), doc
                )
                < doc
            ):
                removed.update((doc, pos) for pos in range(start, start + min_words))
    component_ids = reference_connected_components(
        [shingles for *_, shingles in paragraphs], are_similar
    )
    max_lengths = Counter()
    first_doc_by_passage = {}
    repeated = set()
    for (_, positions, _), component_id in zip(paragraphs, component_ids):
        max_lengths[component_id] = max(max_lengths[component_id], len(positions))
    for start, end in combinations(range(len(paragraphs) + 1), 2):
        doc, passage = paragraphs[start][0], tuple(component_ids[start:end])
        if (
            paragraphs[end - 1][0] == doc
            and sum(map(max_lengths.get, passage)) >= min_words
        ):
            if first_doc_by_passage.setdefault(passage, doc) < doc:
                repeated.update(range(start, end))
    flagged = [
        (doc, n in repeated, positions)
        for n, (doc, positions, _) in enumerate(paragraphs)
    ]
    for (doc, is_repeat), run in groupby(flagged, key=lambda paragraph: paragraph[:2]):
        covered = [(doc, pos) for *_, positions in run for pos in positions]
        if is_repeat and len(covered) >= min_words:
            removed.update(covered)
    return [
        [
            word
            for pos, word in enumerate(plain_words(text))
            if (doc, pos) not in removed
        ]
        for doc, text in enumerate(texts)
    ]


def test_removed_spans_match_reference(spark):
    rng = Random(6)
    passages = [
        generate_random_words(rng, count)
        for count in (12, 30, 49, 50, 51, 70, 90, 140, 200)
    ]

    def generate_fragment():
        words = edited(rng, rng.choice(passages), rng.choice([0, 0, 1, 3]))
        words = rng.choice([words, words, words[9:], generate_random_words(rng, 55)])
        return " ".join(words) + rng.choice(["\n", "\n", "\n\n", " "])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(80)
    ]
    actual = sorted(
        collect_rows(
            remove_repeated_passages(table(spark, "documents", enumerate(texts)))
        )
    )
    assert [plain_words(text) for _, text, _ in actual] == reference_passage_removal(
        texts, 50
    )
    assert 30 < sum(bool(spans) for *_, spans in actual) < 75
    for original, (_, text, spans) in zip(texts, actual):
        for span in reversed(spans):
            original = original[: span["start"]] + original[span["end"] :]
        assert text == original


def test_min_length_applies_to_run_of_short_paragraphs(spark):
    rng = Random(8)
    title, body, closing, unique_words = (
        generate_random_words(rng, count) for count in (4, 43, 3, 6)
    )

    def join_paragraphs(*paragraphs):
        return "\n\n".join(map(" ".join, paragraphs))

    texts = [
        join_paragraphs(title, body, closing),
        join_paragraphs(title, ["first", *body[1:]], closing, ["end"]),
        join_paragraphs(title, body[1:], closing),
        join_paragraphs(title, ["second", *body[1:]], unique_words, closing),
    ]
    actual = sorted(
        collect_rows(
            remove_repeated_passages(table(spark, "documents", enumerate(texts)))
        )
    )
    assert [text for _, text, _ in actual] == [texts[0], "end", *texts[2:]]


def test_removes_short_lines_only_if_one_earlier_document_has_same_sequence(spark):
    rng = Random(9)
    votes = "\n".join(rng.choices(["yes", "no"], k=60))
    words = generate_random_words(rng, 60)
    first = " ".join(words[:30])
    second = " ".join(words[30:])
    texts = [
        "Poll\nyes\nno",
        votes,
        first,
        second,
        f"{first}\n{second}",
        f"again\n{votes}",
    ]
    actual = sorted(
        collect_rows(
            remove_repeated_passages(table(spark, "documents", enumerate(texts)))
        )
    )
    assert [text for _, text, _ in actual] == [*texts[:5], "again"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, "documents", [])).count() == 0


def test_edge_case_rows(spark, tmp_path):
    rng = Random(7)
    words = generate_random_words(rng, 80)
    long_text = " ".join(generate_random_words(rng, 100_000))
    passage, short_text, unique_text = map(
        " ".join, (words, words[:49], generate_random_words(rng, 40))
    )
    cases = [
        *[(1, f"{passage}\n{passage}", f"{passage}\n{passage}")] * 2,
        (2, f"before\n{passage}\n\nafter", "before\n\nafter"),
        (
            3,
            f"{unique_text} 😀 {passage} within a line\nend",
            f"{unique_text} 😀 within a line\nend",
        ),
        (4, "edited\n" + " ".join([*words[:40], "other", *words[41:]]), "edited"),
        (5, "\n".join(words) + " last", "last"),
        (6, short_text, short_text),
        (None, f" {passage}\n", ""),
        (7, None, None),
        (8, "", ""),
        (9, " \n", " \n"),
        (10, long_text, long_text),
        (11, f"{long_text}\nits own end", "its own end"),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=[case[:2] for case in cases])
    expected = [
        (doc_id, new, new != old, len(old or "") - len(new or ""))
        for doc_id, old, new in cases
    ]
    assert to_multiset(
        texts_without_repeats(spark, data_dir).drop("removed_spans")
    ) == to_multiset(expected)
