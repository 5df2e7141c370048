import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starmart.operators import bloom
from tests.llm.texts import corpus, with_clashing_columns


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("filter_bytes", [bloom.MAX_FILTER_BYTES, 1])
def test_matches_brute_force_even_with_saturated_bloom_filter(
    spark, as_if_large, filter_bytes
):
    whitespace_variants = (
        "".join(parts)
        for parts in product(["a", " ", "\n", "\v", "\xa0", ""], repeat=4)
    )
    texts = [None, *whitespace_variants, *["hot"] * 700, *map(str, range(300))]
    group_sizes = Counter(map(normal, texts))
    first_ids = {
        normal(text): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    docs = with_clashing_columns(corpus(spark, enumerate(texts)))

    assert sorted(map(tuple, find_exact_duplicates(docs, filter_bytes).collect())) == [
        (
            doc_id,
            first_ids[text],
            group_sizes[text],
            first_ids[text] == doc_id,
            sha256(text.encode()).digest(),
        )
        for doc_id, text in enumerate(map(normal, texts))
    ]
    deduplicated = drop_exact_duplicates(docs, filter_bytes).collect()
    assert sorted(deduplicated) == [
        row for row in sorted(docs.collect()) if row.doc_id in first_ids.values()
    ]


def test_deduplicates_identical_rows_and_prefers_non_null_ids(
    spark, unreliable_executor
):
    docs = corpus(
        spark, [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b"), (5, "c")]
    )
    assert Counter(map(tuple, drop_exact_duplicates(docs).collect())) == Counter(
        [(5, "a"), (None, "b"), (5, "c")]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    absent, possible = bloom.split_by_membership(
        df, F.col("id"), df.filter("id < 4000")
    )
    assert possible.filter("id < 4000").count() == 4_000
    assert possible.count() == 50_000 - absent.count() < 4_400
