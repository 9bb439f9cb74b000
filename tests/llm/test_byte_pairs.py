import random
import sys

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelweave.llm.byte_pairs import (
    RankQueue,
    decode_documents,
    encode_documents,
    merge_bytes,
    read_ranks,
)
from parcelweave.llm.segments import SPLIT_PATTERN, safe_split_mask
from parcelweave.sources.tables import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, table

WHITESPACE_CHARS = regex.findall(r"\s", "".join(map(chr, range(sys.maxunicode + 1))))
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"  \n\n.,.,aZé1'日😀\x00\x1c",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n)) for n in range(300)),
]


@pytest.fixture(scope="module")
def ranks(spark) -> dict[bytes, int]:
    return read_ranks(spark)


def reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "word")]
    encode = reference_encoder(ranks)
    actual = encode_documents(table(spark, rows), ranks, round_trip=True).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_custom_pattern_with_separate_decode_step(spark, ranks):
    pattern = r"[^\n]+|\n"
    encoded = encode_documents(table(spark, enumerate(TEXTS[-50:])), ranks, pattern)
    encode = reference_encoder(ranks, pattern)
    for row in decode_documents(encoded, ranks).collect():
        assert (row.ids, row.decoded) == (encode(row.text), row.text.encode())


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids = [None, [ranks[b"a"], None], [], [-1], [ranks[b"\xff"]], [10**6]]
    encoded = create_local_df(spark, enumerate(token_ids), "doc_id int, ids array<int>")
    decoded = decode_documents(encoded, ranks)
    actual = [row["decoded"] for _, row in sorted(by_id(decoded).items())]
    assert actual == [None, None, b"", None, b"\xff", None]


def test_empty_table(spark, ranks):
    assert (
        decode_documents(encode_documents(table(spark, []), ranks), ranks).collect()
        == []
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_safe_splits_preserve_pre_tokens(text):
    content = np.frombuffer(text.encode(), np.uint8)
    split_points = np.flatnonzero(safe_split_mask(content))
    segments = (part.tobytes().decode() for part in np.split(content, split_points))
    actual = [
        token for segment in segments for token in regex.findall(SPLIT_PATTERN, segment)
    ]
    assert actual == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6),
)
def test_merges_match_brute_force_for_any_rank_order(merges, text):
    ranks = {
        token.encode(): 3001 * rank for rank, token in enumerate(["a", "b", *merges])
    }
    parts = [char.encode() for char in text]
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    queue = RankQueue(max(ranks.values()))
    assert merge_bytes(text.encode(), ranks, queue) == [ranks[part] for part in parts]
    assert not queue.root and not queue.buckets
