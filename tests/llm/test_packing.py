import os
import random
import zlib
from bisect import bisect_left, insort
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorloom.llm import queries
from factorloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from factorloom.llm.stages import PACKING_TOKENIZER
from factorloom.llm.tokenizing import TokenizerFile
from factorloom.operators.lookups import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.builders import make_documents_df, read_table_rows

PIECES_SCHEMA = "piece int, length long"


def reference_split_into_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
        pieces += [
            (
                doc_id,
                start // capacity,
                start,
                len(chunk),
                chunk.tobytes(),
                zlib.crc32(chunk),
            )
            for start, chunk in chunks
        ]
    return pieces


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(placements: list, capacity: int) -> int:
    sorted_placements = sorted(
        placements, key=lambda row: (row.sequence_id, row.offset)
    )
    sequences = [
        list(rows)
        for _, rows in groupby(sorted_placements, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    return len(sequences)


RNG = random.Random(0)
LENGTH_CASES = {
    "like documents": [
        min(512, 1 + int(RNG.lognormvariate(4.5, 1))) for _ in range(3000)
    ],
    "one length": [171] * 1001,
    "mostly tiny": [1] * 4000 + [300] * 5 + [2] * 50,
}


@pytest.mark.parametrize("name", LENGTH_CASES)
def test_packing_efficiency_matches_sequential_best_fit(spark, name):
    placements = pack_pieces(
        make_documents_df(spark, enumerate(LENGTH_CASES[name]), PIECES_SCHEMA), 512
    ).collect()
    assert sorted(row[:2] for row in placements) == list(enumerate(LENGTH_CASES[name]))
    assert count_valid_sequences(placements, 512) <= 1.005 * sequential_best_fit(
        LENGTH_CASES[name], 512
    )


def test_best_fit_placement_is_independent_of_partitioning(spark, request):
    pieces_df = create_local_df(
        spark, enumerate([60, 70, 80, 90, 40, 30, 20, 10] * 5), PIECES_SCHEMA
    )
    placements = pack_pieces(pieces_df, 100).collect()
    assert count_valid_sequences(placements, 100) == 20
    request.getfixturevalue("as_if_huge")
    assert_rows_equal(pack_pieces(pieces_df.repartition(3), 100), placements)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (None, "no id"),
        *[(5, "twice")] * 2,
        (6, "x, y" * 999),
    ]
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows), TokenizerFile.read(PACKING_TOKENIZER), 16
    )
    expected = reference_split_into_pieces(rows, 16)
    assert_rows_equal(pieces_df, expected)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(
            pieces_df, pack_pieces(pieces_df.drop("ids"), 16)
        ).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 16])
    ]
    assert_rows_equal(unpacked, [(piece[0], piece[4]) for piece in expected])


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        split_into_pieces(
            make_documents_df(spark, []), TokenizerFile.read(PACKING_TOKENIZER)
        )
    ).isEmpty()
    for length in (None, 0, 17):
        with pytest.raises(Exception, match="between 1 and 16"):
            pack_pieces(create_local_df(spark, [(0, length)], PIECES_SCHEMA), 16)


def test_query_packs_every_token_exactly_once(spark, data_dir):
    placements = queries.packed_sequences(spark, data_dir).collect()
    expected = reference_split_into_pieces(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 2048
    )
    assert_rows_equal(
        [row[:5] for row in placements], [(*piece[:4], piece[5]) for piece in expected]
    )
    assert count_valid_sequences(placements, 2048) <= 1.005 * sequential_best_fit(
        [row.length for row in placements], 2048
    )
