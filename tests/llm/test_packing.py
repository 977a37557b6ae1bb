import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dueline.llm import queries
from dueline.llm.packing import balance_sequences, pack_documents, explode_pieces
from dueline.llm.tokens import make_encoder, id_bytes, tokenizer_path
from tests.llm.corpus import documents, random_text, read_table_rows

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def cost(length: int) -> float:
    return length + length**2 / 50


@pytest.mark.parametrize("name", [WORD_LEVEL_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(9)
    fragments = [*"aJIsT'.,!?#<|>=1 \t\n\x0b\x1c\x85\xa0 ̸̌̇ÉΣİß😀中\0", "'ll", "the"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    encode = make_encoder(tokenizer)
    for batch_size in (0, 1, 2500, 2500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        expected = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        assert encode([text.encode() for text in texts]) == list(
            map(id_bytes, expected)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 250)))
def test_packs_each_token_once_into_fewest_sequences(lengths):
    sequences = balance_sequences(lengths, 100, cost)
    assert len(sequences) == -(-sum(lengths) // 100)
    assert all(0 < sum(piece.length for piece in pieces) <= 100 for pieces in sequences)
    token_positions = [
        (doc_index, start + i)
        for sequence in sequences
        for doc_index, start, n in sequence
        for i in range(n)
    ]
    assert sorted(token_positions) == [
        (doc_index, offset)
        for doc_index, n in enumerate(lengths)
        for offset in range(n)
    ]


def test_assigns_documents_by_sequence_cost_not_token_count():
    # One 50-token document costs 100, while documents of 30 and 25 tokens cost 85.5 in total.
    sequences = balance_sequences([10, 25, 30, 50], 100, cost)
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [50],
        [30, 25, 10],
    ]


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    rng = random.Random(10)
    path = tokenizer_path(WORD_LEVEL_TOKENIZER)
    rows = [(doc_id, random_text(rng, rng.randrange(30))) for doc_id in range(100)]
    rows += [
        (100, None),
        (101, ""),
        (102, random_text(rng, 20_000)),
        (None, "no id"),
        rows[1],
    ]
    sequences_df = pack_documents(
        documents(spark, rows), path, end_id=2, capacity=64, sequences_per_pool=9
    )
    actual = Counter(
        (row.doc_id, row.start + offset, token)
        for row in explode_pieces(sequences_df).collect()
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    )
    tokenizer = Tokenizer.from_file(path)
    assert actual == Counter(
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate([*tokenizer.encode(text or "").ids, 2])
    )
    sequence_ids = [row.sequence_id for row in sequences_df.collect()]
    assert len(set(sequence_ids)) == len(sequence_ids)


def test_empty_table(spark):
    assert queries.standard_pieces(documents(spark, [])).collect() == []


def test_query_on_sample_documents(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_LEVEL_TOKENIZER))
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    pieces_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for row in queries.packed_pieces(spark, small_dir).collect():
        piece_tokens = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens_by_doc[row.doc_id]),
        )
        pieces_by_doc[row.doc_id].append((row.start, row.length))
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))

    def get_contiguous_length(pieces: list[tuple]) -> int:
        starts, lengths = zip(*sorted(pieces), strict=True)
        assert starts == (0, *accumulate(lengths[:-1]))
        return sum(lengths)

    assert all(
        get_contiguous_length(pieces_by_doc[doc_id]) == len(tokens)
        for doc_id, tokens in tokens_by_doc.items()
    )
    sequence_lengths = list(map(get_contiguous_length, pieces_by_sequence.values()))
    assert max(sequence_lengths) == 4096
    assert 4096 * len(sequence_lengths) - sum(sequence_lengths) < 4096
