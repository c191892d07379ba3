"""Token ids, their way back, and the alignment of two vocabularies, against plain versions."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from tillpoint.llm.byte_tokens import SPLIT_PATTERN, decode_tokens, encode_texts
from tillpoint.llm.token_alignment import OUTPUTS, align_tokens, common_ends, count_links, rate_links


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


RANKS = vocabulary("byte_bpe_50k.tiktoken")
BYTES, PIECES = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


def odd_texts() -> list[str]:
    """Made-up texts that put cuts inside words, runs of spaces, contractions and wide characters."""
    rng = random.Random(3)
    parts = ["a", "ab", " ", "\n", "'", "s", "re", "l", "17", "é", "日", "-", "\t", "=", "the", "😀", "İ", "▁"]
    texts = ["".join(rng.choices(rng.sample(parts, rng.randint(1, 6)), k=size)) for size in (3, 700, 1100, 5000) * 8]
    return [*texts, "<|endoftext|> </s>", "x" * 30000, " " * 70000 + "end", "日本語" * 3000, "\u0000́"]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_encoder_and_decode_to_the_text(spark, reference):
    texts = [*odd_texts(), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "token_ids int, text string").selectExpr("token_ids id", "*")
    encoded = encode_texts(docs, RANKS)
    assert encoded.columns == ["id", "text", "token_ids"]
    rows = decode_tokens(encoded, RANKS, out="text").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.text) == text.encode()


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], "id int, text string")
    assert encode_texts(empty, RANKS).collect() == []
    nothing = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [bytes(row.decoded) for row in decode_tokens(nothing, RANKS).collect()] == [b"", b""]


def test_common_ends_are_all_shared_values():
    rng = np.random.default_rng(5)
    for size in (1, 2, 10, 400):
        for share in (0.05, 0.5, 0.95):
            one, other = (np.append(np.flatnonzero(rng.random(size) < share) + 1, size + 1) for _ in range(2))
            assert common_ends(one, other, np.array([size + 1])).tolist() == sorted(set(one) & set(other))


def plain_alignment(texts):
    """Ids and groups of every text by the vocabularies' own libraries, comparing ends one by one."""
    spaced, pieces = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    spaced.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(byte): byte for byte in shown}
    byte_of |= {chr(256 + at): byte for at, byte in enumerate(sorted(set(range(256)) - set(shown)))}
    result = []
    for text in texts:
        ids = [spaced.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")]
        tokens = [[bytes(byte_of[c] for c in spaced.id_to_token(number)) for number in ids[0]], []]
        for number in ids[1]:
            piece = pieces.id_to_piece(number)
            tokens[1].append(bytes([int(piece[1:-1], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode())
        if not text or any(b"".join(own) != b" " + text.encode() for own in tokens):
            result.append([])
            continue
        groups, left, right = [], 0, 0
        while left < len(ids[0]):
            first, second, size = [], [], [0, 0]
            while not first or size[0] != size[1]:
                behind = int(size[0] > size[1])
                at = right if behind else left
                (second if behind else first).append(ids[behind][at])
                size[behind] += len(tokens[behind][at])
                left, right = left + (not behind), right + behind
            groups.append((first, second))
        result.append(groups)
    return result


def test_alignment_equals_a_walk_over_both_texts(spark):
    texts = [*odd_texts(), "", None, "The same text.", "The same text.", "Prices rose by 12%, didn't they?"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, size int")
    aligned = align_tokens(docs, BYTES, PIECES, list(OUTPUTS)).cache()
    found = {row.doc_id: row for row in rate_links(aligned, count_links(aligned)).collect()}
    want = plain_alignment(texts)
    links = Counter((first[-1], second[-1]) for groups in want for first, second in groups)
    highest = Counter()
    for (_, second), count in links.items():
        highest[second] = max(highest[second], count)
    assert len(found) == len(texts) and sum(map(bool, want)) > 10 and not all(want[:-4])
    for number, groups in enumerate(want):
        row = found[number]
        pairs = [(first[-1], second[-1]) for first, second in groups]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if groups else "")
        assert row.first_ids == [number for first, _ in groups for number in first]
        assert row.second_ids == [number for _, second in groups for number in second]
        assert row.first_sizes == [len(first) for first, _ in groups]
        assert row.second_sizes == [len(second) for _, second in groups]
        assert (row.n_first, row.n_second) == (len(row.first_ids), len(row.second_ids))
        assert row.n_groups == len(groups)
        assert row.n_best == sum(links[pair] == highest[pair[1]] for pair in pairs)
        assert row.count_sum == sum(links[pair] for pair in pairs)


def test_alignment_of_no_texts(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES, ["links"])
    assert rate_links(aligned, count_links(aligned)).collect() == []
