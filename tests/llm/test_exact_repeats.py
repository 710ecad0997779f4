from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import plans
from footfall.llm.arrays import flatten_bytes
from footfall.llm.exact_repeats import remove_exact_repeats
from footfall.llm.phrases import PhraseParser
from tests.llm.support import (
    documents,
    generate_words,
    records,
    get_smallest_sample_dir,
    text,
    with_conflicting_columns,
)


def find_repeats_brute_force(rows, length):
    encoded = [(doc_id, (content or "").encode()) for doc_id, content in rows]
    counts = Counter(
        raw[i : i + length] for _, raw in encoded for i in range(len(raw) - length + 1)
    )
    for doc_id, raw in encoded:
        repeat_mask = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            repeat_mask[start : start + length] |= (
                counts[raw[start : start + length]] > 1
            )
        n_spans = sum(is_repeat for is_repeat, _ in groupby(repeat_mask))
        yield doc_id, len(raw), n_spans, np.frombuffer(raw, np.uint8)[
            ~repeat_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    docs = with_conflicting_columns(documents(spark, rows))
    result = records(remove_exact_repeats(docs, length, **options))
    actual = [
        (row["doc_id"], row["n_bytes"], len(row["spans"]), row["kept"])
        for row in result
    ]
    assert Counter(actual) == Counter(find_repeats_brute_force(rows, length))
    return {row["doc_id"]: row["spans"] for row in result}


def random_strings(seed, alphabet, count, min_len, max_len):
    rng = Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("length", [10, 11, 24, 200])
@pytest.mark.parametrize("alphabet", ["a", "ab", "a\0", "abcdefghij"])
def test_phrase_parser_sorts_suffixes_lexicographically(length, alphabet):
    strings = random_strings(length, alphabet, 60, length, 2 * length)
    data, offsets = flatten_bytes(
        pa.array(strings + [string[:length] for string in strings[:20]])
    )
    positions, matches = PhraseParser(length).sorted_suffixes(data, offsets)
    ends = offsets[np.searchsorted(offsets, positions, "right")]
    suffixes = [data[start:end].tobytes() for start, end in zip(positions, ends)]
    assert suffixes == sorted(suffixes) and set(offsets[:-1]) <= set(positions)
    assert list(matches[1:]) == [
        a[:length] == b[:length] for a, b in zip(suffixes, suffixes[1:])
    ]


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    long, short, split = (
        random_strings(n, "abcdef", 1, n, n)[0] for n in (200, 199, 300)
    )
    rows = [(1, f"1{long}2"), (2, f"33{long}4"), (3, f"5{short}6"), (4, f"7{short}8")]
    rows += [(5, split), (6, split[:150]), (7, split[150:])]
    spans_by_doc = assert_matches_brute_force(spark, rows, 200)
    assert {doc_id: spans for doc_id, spans in spans_by_doc.items() if spans} == {
        1: [{"start": 1, "end": 201}],
        2: [{"start": 2, "end": 202}],
    }


def test_handles_edge_case_rows(spark):
    passage = generate_words(0, 60)
    rows = [(1, None), (2, ""), (3, "a" * 200), (4, "b" * 201), (5, "€" * 5000)]
    rows += [(6, "tiny"), (7, "tiny")]
    rows += [(8, text(generate_words(1, 50)))] * 2 + [
        (8, text(generate_words(2, 50))),
        (None, text(generate_words(3, 50))),
    ]
    rows += [
        (None, text(passage, generate_words(4, 50))),
        (9, text(generate_words(5, 100_000), passage, passage)),
    ]
    rows += [
        (10, "é" + text(generate_words(6, 40)) + "é"),
        (11, "ũ" + text(generate_words(6, 40)) + "è"),
    ]
    assert_matches_brute_force(spark, rows, 200)
    assert assert_matches_brute_force(spark, [], 200) == {}


def test_frequent_trigger_is_matched_across_blocks(strained):
    common = random_strings(2, "abcdef", 1, 190, 190)[0]
    affixes = random_strings(3, "xy", 600, 30, 30)
    rows = [(n, affixes[2 * n] + common + affixes[2 * n + 1]) for n in range(300)]
    assert_matches_brute_force(strained, rows, 200, block_bytes=1 << 18)


@pytest.mark.parametrize("length", [12, 21])
def test_binary_alphabet_matches_brute_force(spark, length):
    rows = list(enumerate(random_strings(4, "ab", 40, 0, 200)))
    assert_matches_brute_force(spark, rows, length, block_bytes=9000)


def test_plan_hashes_deduplicated_bytes(spark, sample_dir):
    folder = get_smallest_sample_dir(sample_dir)
    docs = records(plans.read_corpus_table(spark, folder, "documents"))
    expected = find_repeats_brute_force(
        [(row["doc_id"], row["text"]) for row in docs], 200
    )
    assert {
        tuple(row.values())
        for row in records(plans.summarize_repeated_bytes(spark, folder))
    } == {
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            n_spans,
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, deduplicated in expected
    }
