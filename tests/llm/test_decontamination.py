import random
import re

import numpy as np

from factorloom.llm import queries
from factorloom.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakSettings,
    align_pairs,
    find_leaks,
    flag_contaminated,
)
from tests.compare import assert_rows_equal
from tests.llm.builders import (
    make_documents_df,
    apply_random_edits,
    read_table_rows,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_smith_waterman(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            match_score = MATCH if a == b else MISMATCH
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + match_score,
                scores[i - 1, j] + GAP,
                scores[i, j - 1] + GAP,
            )
    return scores.max()


def test_batched_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    items = sorted(
        (rng.integers(0, 4, rng.integers(1, 15)) for _ in range(200)),
        key=len,
        reverse=True,
    )
    passages = [rng.integers(0, 5, rng.integers(1, 25)) for _ in items]
    flattened = [
        array
        for side in (items, passages)
        for array in (np.concatenate(side), np.array([len(x) for x in side]))
    ]
    for item, passage, score, first, last in zip(
        items, passages, *align_pairs(*flattened)
    ):
        assert (
            score
            == reference_smith_waterman(item, passage)
            == reference_smith_waterman(item, passage[first : last + 1])
        )


def test_detects_edited_copies_and_ignores_short_shared_phrases(spark):
    rng = random.Random(1)
    items, texts, expected = (
        [words(rng, rng.randint(20, 60)) for _ in range(40)],
        [],
        [],
    )
    for item_id, item in enumerate(items):
        reworded = [
            words(rng, 1)[0] if position % 4 == 3 else word
            for position, word in enumerate(item)
        ]
        copies = [
            item,
            [f"{word.upper()}," for word in item],
            apply_random_edits(rng, item, len(item) // 6),
            reworded,
            item[3:16],
        ]
        expected += [(len(texts) + i, item_id) for i in range(len(copies))]
        negatives = [item[:5], rng.sample(item, len(item))]
        texts += [
            " ".join(words(rng, 50) + passage + words(rng, 50))
            for passage in copies + negatives
        ]
    corpus_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_documents_df(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    leaks = find_leaks(corpus_df, benchmark_df).collect()
    assert_rows_equal([leak[:2] for leak in leaks], expected)
    for leak in (leak for leak in leaks if leak.doc_id % 7 == 0):
        assert leak.similarity == 1 and texts[leak.doc_id][
            leak.start : leak.end
        ] == " ".join(items[leak.item_id])
    assert_rows_equal(
        find_leaks(corpus_df, benchmark_df, LeakSettings(block_bytes=4000)), leaks
    )


def test_detects_item_leaked_into_most_documents(spark):
    item = words(random.Random(2), 30)
    corpus_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"IF(id % 3 = 0, 'clean', '{' '.join(item[:20])}') AS text"
    )
    assert (
        find_leaks(
            corpus_df, make_documents_df(spark, [(0, " ".join(item))], ITEMS_SCHEMA)
        ).count()
        == 2000
    )


def test_ignores_shared_template_unless_it_is_the_entire_item(spark):
    rng = random.Random(4)
    template = " ".join(words(rng, 15))
    duplicate_item = " ".join(words(rng, 15))
    items = [f"{template} {' '.join(words(rng, 10))}" for _ in range(30)] + [
        duplicate_item
    ] * 30
    corpus_df = make_documents_df(
        spark, enumerate([template, items[7], duplicate_item])
    )
    leaks_df = find_leaks(
        corpus_df, make_documents_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"),
        [(1, 7), *((2, item_id) for item_id in range(30, 60))],
    )


def test_detects_passage_shared_by_many_items(spark):
    rng = random.Random(5)
    passage = words(rng, 200)
    prefix = words(rng, 10)
    suffix = words(rng, 10)
    questions = [passage + words(rng, 10) for _ in range(21)]
    variants = [[*prefix, str(number), *suffix] for number in range(30)]
    texts = [
        passage,
        passage[50:63],
        [*prefix, "99", *suffix],
        passage[:5],
        words(rng, 5000),
    ]
    benchmark_df = make_documents_df(
        spark, enumerate(map(" ".join, questions + variants)), ITEMS_SCHEMA
    )
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "points"),
        [
            (doc_id, item_id, MATCH * num_matches)
            for doc_id, num_matches in enumerate([200, 13])
            for item_id in range(21)
        ]
        + [(2, item_id, 20 * MATCH + MISMATCH) for item_id in range(21, 51)],
    )


def test_filters_templates_after_alignment_and_across_blocks(spark):
    rng = random.Random(6)
    template = words(rng, 15)
    items = [template + words(rng, 10) for _ in range(30)]
    reworded = template + [
        "other" if position % 3 == 0 else word
        for position, word in enumerate(items[7][15:])
    ]
    corpus_df = make_documents_df(spark, enumerate(map(" ".join, [template, reworded])))
    benchmark_df = make_documents_df(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    for settings in (LeakSettings(), LeakSettings(block_bytes=2000)):
        assert_rows_equal(
            find_leaks(corpus_df, benchmark_df, settings).select("doc_id", "item_id"),
            [(1, 7)],
        )


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    item = " ".join(words(rng, 10))
    padding = " ".join(words(rng, 200_000))
    benchmark_df = make_documents_df(
        spark,
        [(1, None), (2, ""), (3, "too short"), *[(5, item)] * 2, (4, item)],
        ITEMS_SCHEMA,
    )
    halves = " ".join(item.split()[:5]), " ".join(item.split()[5:])
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        *enumerate(halves, 4),
        *[(6, f"{item} {item}")] * 2,
        (None, item),
    ]
    corpus_df = make_documents_df(spark, [*rows, (7, f"{padding} {item}")]).coalesce(1)
    assert_rows_equal(
        flag_contaminated(corpus_df, find_leaks(corpus_df, benchmark_df)).drop("end"),
        [(doc_id, False, 0, None, 0.0, None) for doc_id in range(1, 6)]
        + [
            (6, True, 2, 4, 1.0, 0),
            (None, True, 2, 4, 1.0, 0),
            (7, True, 2, 4, 1.0, len(padding) + 1),
        ],
    )
    assert find_leaks(corpus_df, make_documents_df(spark, [], ITEMS_SCHEMA)).isEmpty()
    assert find_leaks(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_query_flags_documents_with_13_gram_overlap(spark, data_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_rows(data_dir, "benchmark", "text")
        )
    )
    documents = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_ngrams(text)))
        for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
