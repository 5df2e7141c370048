"""Test the splitter, BPE encoder and token counter against reference libraries."""

import os
import random
from base64 import b64decode
from itertools import accumulate, chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import byte_bpe, splitter
from starmart.llm.arrays import Ragged, binary_to_ragged
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.pair_merging import merge_pairs
from starmart.llm.token_counts import TokenCounter, count_tokens
from starmart.llm.transducers import MergeTransducer, splitter_states
from tests.frames import make_df
from tests.llm.texts import corpus, long_texts, tricky_texts, with_clashing_columns

# The GPT-2 pre-tokenization regex.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS = [None, "", *tricky_texts(3_000), *long_texts()]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(name):
    lines = Path(tokenizer_path(name)).read_text().splitlines()
    ranks = {
        b64decode(token): int(rank)
        for token, rank in (line.split(" ") for line in lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "scan",
    [
        splitter.scan_states,
        splitter_states,
        lambda classes: splitter_states(classes, 1),
    ],
)
def test_splitter_matches_gpt2_regex_on_short_texts(scan):
    texts = ["".join(parts) for parts in product([*" \n'!7ésrel", ""], repeat=5)]
    data = binary_to_ragged(pa.array(texts))
    symbols = splitter.classify_characters(data)
    bounds = symbols.piece_bounds(scan(symbols.classes))
    content = data.values.tobytes()
    pieces = [content[start:end].decode() for start, end in pairwise(bounds)]
    assert pieces == list(
        chain.from_iterable(map(regex.compile(PATTERN).findall, texts))
    )


@pytest.mark.parametrize(
    ("pattern", "names"),
    [(r"\p{L}", "LETTER STMD RV E L"), (r"\p{N}", "NUMBER"), (r"\s", "SPACE BLANK")],
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern, names):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "x", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    classes = splitter.classify_characters(binary_to_ragged(pa.array([text]))).classes
    indices = np.flatnonzero(
        np.isin(classes, [splitter.Symbol[name] for name in names.split()])
    )
    assert (
        "".join(text[i] for i in indices)
        == bytes(matcher.encode_ordinary(text)).decode()
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    reference = load_tiktoken_encoding(name)
    bpe = ByteBpe.load(spark, tokenizer_path(name))
    encoded_df = byte_bpe.encode(
        with_clashing_columns(corpus(spark, enumerate(TEXTS))), bpe
    )
    for row, text in zip(sorted(encoded_df.collect()), TEXTS, strict=True):
        assert row.ids == reference.encode_ordinary(text or "")
        lengths = map(len, reference.decode_tokens_bytes(row.ids))
        assert row.offsets == list(accumulate(lengths, initial=0))[:-1]
    decoded = sorted(byte_bpe.decode(encoded_df, bpe).collect())
    assert [row.decoded for row in decoded] == [(text or "").encode() for text in TEXTS]


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    bpe = ByteBpe({bytes([value]): value for value in range(256)})
    df = make_df(spark, [(1, None), (None, [104, 105])], "doc_id long, ids array<int>")
    assert dict(byte_bpe.decode(df, bpe).collect()) == {1: b"", None: b"hi"}
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.decode(Ragged(np.array([-1]), np.array([0, 1])))


def test_token_counts_match_tokenizers_library(spark):
    reference = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counter = TokenCounter.load(spark, tokenizer_path("byte_bpe_50k.json"))
    counts_df = count_tokens(
        with_clashing_columns(corpus(spark, enumerate(TEXTS))), counter
    )
    texts = [text or "" for text in TEXTS]
    assert sorted(counts_df.collect()) == [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("capacity", "chunk_length"), [(100_000, 1_000), (100_000, 1), (5, 4)]
)
def test_transducer_counts_match_merge_pairs_for_random_merges(capacity, chunk_length):
    rng = random.Random(0)
    for _ in range(30):
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 25:
            pair = (rng.choice(tokens), rng.choice(tokens[:6]))[:: rng.choice([1, -1])]
            if b"".join(pair) not in tokens:
                tokens.append(b"".join(pair))
                merges.append(pair)
        transducer, ranks = MergeTransducer(merges, capacity), dict(
            zip(merges, range(25))
        )
        pieces = [b"".join(rng.choices(tokens, k=size % 12)) for size in range(30)]
        counts = transducer.count(binary_to_ragged(pa.array(pieces)), chunk_length)
        assert list(counts) == [
            len(merge_pairs(p, lambda *pair: ranks.get(pair))) for p in pieces
        ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.load(spark, tokenizer_path("word_bpe_49k.json"))
