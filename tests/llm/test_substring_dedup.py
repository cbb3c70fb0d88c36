import re
from collections import Counter

import pytest

from rollcall.llm.corpus import WORD
from rollcall.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    component_of,
    make_corpus_df,
    replace_random_words,
    make_numbered_docs,
    edge_case_docs,
    doc_sort_key,
    random_text,
    similar_texts,
    count_by,
    words_of,
)
from tests.support import records


def brute_force_dedup(rows: list[dict]) -> list[str]:
    texts = [row["text"] or "" for row in rows]
    removed_offsets = [set() for _ in rows]

    lines = [
        (doc_idx, line)
        for doc_idx, text in enumerate(texts)
        for line in re.finditer("[^\n]+\n?", text)
        if len(words_of(line[0])) >= 50
    ]
    neighbours = similar_texts([line[0] for _, line in lines])
    sort_keys = [(doc_sort_key(rows[doc_idx]), line.start()) for doc_idx, line in lines]
    for line_idx, (doc_idx, line) in enumerate(lines):
        if sort_keys[line_idx] > min(
            sort_keys[other_idx] for other_idx in component_of(line_idx, neighbours)
        ):
            removed_offsets[doc_idx].update(range(*line.span()))

    first_doc_by_ngram = {}
    for doc_idx in sorted(range(len(rows)), key=lambda i: doc_sort_key(rows[i])):
        words = words_of(texts[doc_idx])
        word_offsets = [
            *(word.start() for word in re.finditer(WORD, texts[doc_idx])),
            len(texts[doc_idx]),
        ]
        for start in range(len(words) - 49):
            if first_doc_by_ngram.setdefault(
                tuple(words[start : start + 50]), doc_sort_key(rows[doc_idx])
            ) < doc_sort_key(rows[doc_idx]):
                removed_offsets[doc_idx].update(
                    range(word_offsets[start], word_offsets[start + 50])
                )
    return [
        "".join(char for offset, char in enumerate(text) if offset not in removed)
        for text, removed in zip(texts, removed_offsets, strict=True)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_passage_deduplication_matches_brute_force(spark):
    paragraph = random_text(1, 120)
    passage = random_text(2, 50)
    too_short = random_text(3, 49)
    near_duplicate = " ".join(
        "changed" if n % 40 == 39 else word for n, word in enumerate(paragraph.split())
    )
    short_lines = "\n".join(random_text(seed, 18) for seed in (4, 5, 6))
    texts = [
        f"{random_text(10, 20)}\n{paragraph}\n{random_text(11, 60)} {passage} {random_text(12, 60)} {too_short}",
        f"before\n{near_duplicate}\nafter",
        f"{random_text(13, 70)} {passage.upper()}  {random_text(14, 70)}",
        f"{random_text(15, 70)} {too_short} {random_text(16, 70)}",
        f"{random_text(17, 55)}\nsaid twice\n{random_text(17, 55)}",
        *(
            f"{random_text(seed, 9)}\n{short_lines}\n{random_text(-seed - 1000, 9)}"
            for seed in range(100, 220)
        ),
        *(
            replace_random_words(random_text(18, 200), seed, seed % 9)
            for seed in range(40)
        ),
    ]
    rows = make_numbered_docs(texts) + edge_case_docs()
    actual = records(remove_repeated_passages(make_corpus_df(spark, rows)))
    expected = zip(rows, brute_force_dedup(rows), strict=True)
    assert count_by(actual, "doc_id", "text", "removed_chars") == Counter(
        (row["doc_id"], text, len(row["text"] or "") - len(text))
        for row, text in expected
    )

    by_id = {row["doc_id"]: row for row in actual}
    assert by_id[0]["text"] == texts[0] and by_id[3]["text"] == texts[3]
    assert by_id[1]["removed_spans"] == [{"start": 7, "end": 8 + len(near_duplicate)}]
    assert by_id[2]["text"] == f"{random_text(13, 70)} {random_text(14, 70)}"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus_df(spark, [])).isEmpty()
