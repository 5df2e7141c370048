import random

import pytest

from starmart.llm.decontamination import drop_contaminated, find_contamination
from tests.frames import make_df
from tests.llm.texts import corpus, random_text, with_clashing_columns, words

ITEMS = "item_id long, text string"


def brute_force(text, items, ngram_size):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for i in range(len(doc_words)):
            if doc_words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_500])
def test_matches_brute_force_on_repetitive_text(spark, as_if_large, block_bytes):
    rng = random.Random(1)
    items = [
        (n % 9 or None, random_text(n, n % 12, vocabulary=4 + 20 * (n < 3)))
        for n in range(24)
    ]
    texts = [random_text(100 + n, rng.randrange(40), vocabulary=5) for n in range(150)]
    docs = with_clashing_columns(corpus(spark, enumerate(texts)))
    rows = find_contamination(
        docs, make_df(spark, items, ITEMS), 5, block_bytes
    ).collect()

    assert len(rows) == len(texts)
    for row in rows:
        covered = [
            position for start, end in row.spans for position in range(start, end)
        ]
        assert (row.n_words, covered, row.item_ids) == brute_force(
            texts[row.doc_id], items, 5
        )
        assert row.n_hit == len(covered)
    assert 0 < sum(row.n_hit for row in rows) < sum(row.n_words for row in rows)


def test_only_ascii_case_and_punctuation_are_ignored(spark):
    texts = [
        "so: ÉTÉ, One_two!",
        "été one two",
        "ÉTÉ one\xa0two",
        "ÉTÉ one",
        "two one ÉTÉ",
        None,
    ]
    benchmark = make_df(spark, [(7, "ÉtÉ one two"), (8, "?!"), (9, None)], ITEMS)
    result = find_contamination(corpus(spark, enumerate(texts)), benchmark).orderBy(
        "doc_id"
    )
    assert [tuple(row)[1:] for row in result.collect()] == [
        (4, [(1, 4)], 3, [7]),
        *[(n_words, [], 0, []) for n_words in (3, 2, 2, 3, 0)],
    ]


def test_keeps_nine_word_overlap_and_drops_trailing_ten_word_overlap(spark):
    item_words = random_text(1, 30).split()
    texts = [
        " ".join(item_words[5:14]),
        f"{random_text(2, 300_000)} {' '.join(item_words[20:])}",
    ]
    benchmark = make_df(spark, [(1, " ".join(item_words))], ITEMS)
    clean_docs = drop_contaminated(corpus(spark, enumerate(texts)), benchmark)
    assert clean_docs.select("doc_id").collect() == [(0,)]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = corpus(spark, [(1, "some words")])
    assert (
        drop_contaminated(docs, make_df(spark, [], ITEMS)).collect() == docs.collect()
    )
