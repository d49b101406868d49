"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations, permutations
from unittest import mock

import numpy as np
import pytest
import xxhash

from terracut.llm.edit_distance import are_similar
from terracut.llm.groups import connected_groups
from terracut.llm.lines import (
    LineSimilarity,
    _lookup_line_texts,
    drop_duplicate_lines,
    fingerprint_lines,
)
from terracut.llm.ngram_keys import sketch_lines
from terracut.llm.short_lines import SHORT_LINE_CHARS, find_short_line_links
from terracut.operators.joins import MAX_BROADCAST_SETTING, tiled_join
from terracut.session import session_settings, create_local_dataframe
from terracut.sources.scratch import materialize
from tests.llm.support import TextGenerator, reference_components
from tests.support.compare import assert_same_rows, get_executed_plan, to_tuples
from tests.support.metrics import metric_values

pytestmark = pytest.mark.usefixtures("no_python_on_executors")

SCHEMA = "doc_id long, text string, `line.no` int, removed string, lines_removed string"


def normalise_line(line):
    return " ".join(re.findall(r"\w+", line.lower()))


def pigeonhole_keys(line):
    bit_votes = np.zeros((4, 16), int)
    block_sizes = [0] * 4
    for word in set(line.encode().split()):
        word_hash = xxhash.xxh64_intdigest(word, seed=42)
        block = xxhash.xxh64_intdigest(word_hash.to_bytes(8, "little"), seed=42) % 4
        bit_votes[block] += [
            1 if word_hash >> 16 * block + bit & 1 else -1 for bit in range(16)
        ]
        block_sizes[block] += len(word)
    eligible_pairs = (
        pair
        for pair in combinations(range(4), 2)
        if block_sizes[pair[0]] + block_sizes[pair[1]] >= 24
    )
    return {(a, b, (bit_votes[[a, b]] >= 0).tobytes()) for a, b in eligible_pairs}


def is_similar(first, second):
    """Check for at least 80% similarity using the exact bit-parallel edit distance (Myers, 1999)."""
    full_mask = (1 << len(second)) - 1
    char_masks = Counter()
    for pos, char in enumerate(second):
        char_masks[char] |= 1 << pos
    vert_pos, vert_neg = full_mask, 0
    for char in first:
        diag_zero = (
            (((char_masks[char] & vert_pos) + vert_pos) ^ vert_pos)
            | char_masks[char]
            | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return 5 * (len(first) + vert_pos.bit_count() - vert_neg.bit_count()) <= max(
        len(first), len(second)
    )


def similar_pairs(lines):
    """Return all pairs similar by edit distance. Most candidates are pruned, as an edit affects at most three trigrams."""
    trigrams = {line: Counter(zip(line, line[1:], line[2:])) for line in lines}
    pairs = (
        (a, b)
        for a, b in combinations(sorted(lines, key=len), 2)
        if len(b) - len(a) <= len(b) // 5
    )
    pairs = (
        (a, b)
        for a, b in pairs
        if (trigrams[b] - trigrams[a]).total() <= 3 * (len(b) // 5)
    )
    return [pair for pair in pairs if is_similar(*pair)]


def brute_force_solution(texts):
    """Yield each text's lines after deduplication. Texts must be ordered by document ID."""
    lines = {normalise_line(line) for text in texts for line in text.split("\n")} - {""}
    edges = similar_pairs(lines)
    components = reference_components(lines, edges)
    first_seen = {}
    assert len(edges) > 200
    for doc_index, text in enumerate(texts):
        indexed_lines = (
            (line, components.get(normalise_line(line)), (doc_index, n))
            for n, line in enumerate(text.split("\n"))
        )
        yield [
            line
            for line, component, pos in indexed_lines
            if component is None or first_seen.setdefault(component, pos) == pos
        ]


def test_keeps_one_line_per_connected_component(spark):
    generator = TextGenerator(1)
    base = generator.text(70)
    chain = [generator.text(80)]
    # Reordering the words preserves the fingerprint but fails the edit distance check.
    reordered = " ".join(generator.sample(base.split(), 70))
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 1))
    lines = [
        *chain,
        *[base] * 9,
        *(generator.edited(line, 1) for line in [base, reordered] * 40),
    ]
    lines += map(generator.text, range(40))
    lines += ["Accept all cookies!", "accept  ALL cookies\r", "* * *", ""] * 25
    generator.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    texts += [
        generator.text(80_000),
        "",
        base,
        "twice\ntwice",
        "accept all cookies\nonly here",
    ]
    ids = [*range(len(texts) - 1), None]

    rows = [*zip(ids, texts), (0, texts[0]), (-1, None)]
    retained_lines = dict(zip(ids, brute_force_solution(texts)))
    expected = [(-1, None, 1, "x", 0)] + [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            1,
            "x",
            text.count("\n") + 1 - len(retained_lines[doc_id]),
        )
        for doc_id, text in rows[:-1]
    ]
    assert_same_rows(
        drop_duplicate_lines(
            create_local_dataframe(spark, [(*row, 1, "x", "y") for row in rows], SCHEMA)
        ),
        expected,
    )


def test_removes_long_near_duplicates_with_many_word_edits(spark):
    generator = TextGenerator(6)
    lines = [generator.text(generator.randint(50, 150)) for _ in range(100)]
    near_duplicates = [
        generator.edited(line, generator.randint(2, len(line.split()) // 10))
        for line in lines
    ]
    assert all(map(is_similar, lines, near_duplicates))
    documents = create_local_dataframe(
        spark,
        enumerate(map("\n".join, [lines, near_duplicates])),
        "doc_id long, text string",
    )
    assert_same_rows(
        drop_duplicate_lines(documents), [(0, "\n".join(lines), 0), (1, "", 100)]
    )


def test_line_pairs_sharing_a_passage_are_not_shuffled(spark):
    generator = TextGenerator(9)
    passage = generator.text(10)
    lines = [f"{generator.text(4)} {passage} {generator.text(4)}" for _ in range(300)]
    documents = create_local_dataframe(
        spark, enumerate(lines), "doc_id long, text string"
    )
    with mock.patch(
        "terracut.llm.lines.connected_groups", wraps=connected_groups
    ) as groups_spy:
        retained_count = (
            drop_duplicate_lines(documents).filter("lines_removed = 0").count()
        )
    assert retained_count == len(
        set(reference_components(lines, similar_pairs(lines)).values())
    )
    assert max(
        metric_values(groups_spy.call_args.args[0], "SortMergeJoin", "numOutputRows")
    ) < len(lines)


def test_lines_are_not_reshuffled_per_shared_key(spark):
    generator = TextGenerator(13)
    passages = [generator.text(40) for _ in range(4)]
    # All permutations produce nearly the same keys, but only a line and its edited copy are similar.
    lines = [
        generator.edited(" ".join(order), num_edits)
        for order in permutations(passages)
        for num_edits in (0, 1)
    ]
    documents = create_local_dataframe(
        spark, enumerate(lines), "doc_id long, text string"
    )
    with mock.patch("terracut.llm.lines.tiled_join", wraps=tiled_join) as join_spy:
        retained_df = (
            drop_duplicate_lines(documents).filter("lines_removed = 0").select("text")
        )
    assert_same_rows(retained_df, [(line,) for line in lines[::2]])
    assert max(side.count() for side in join_spy.call_args.args[:2]) < 8 * len(lines)


def test_texts_are_shuffled_once_when_duplicates_exceed_broadcast_limit(spark):
    generator = TextGenerator(15)
    expected_texts = [
        f"{generator.text(1000)}\n{generator.text(12)}" for _ in range(300)
    ]
    texts = [f"{text}\n{text.splitlines()[-1]}" for text in expected_texts]
    documents = create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)
    with session_settings(
        spark,
        {MAX_BROADCAST_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with mock.patch(
            "terracut.llm.lines.materialize", wraps=materialize
        ) as materialize_spy:
            assert_same_rows(
                drop_duplicate_lines(documents),
                [(*row, 1) for row in enumerate(expected_texts)],
            )
        shuffle_bytes = sum(
            sum(metric_values(call.args[0], "Exchange", "dataSize"))
            for call in materialize_spy.call_args_list
        )
    assert shuffle_bytes < 1.5 * sum(len(text.encode()) for text in texts)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_text_lookup_at_byte_bucket_and_partition_boundaries(spark, broadcast_bytes):
    numbers = spark.range(70_000).union(spark.range(2**33, 2**33 + 10))
    lookup_keys = [0, 1, 8, 9, 9, 32_767, 32_768, 32_769, 65_537, 2**33, 2**33 + 2]
    line_keys = create_local_dataframe(spark, zip(lookup_keys), "line_key long")
    with session_settings(spark, {MAX_BROADCAST_SETTING: broadcast_bytes}):
        texts = _lookup_line_texts(
            numbers.selectExpr("id AS number", "string(id) AS line"), line_keys
        )
    assert_same_rows(texts, [(number, str(number)) for number in set(lookup_keys)])


def test_word_separators_normalise_to_single_space(spark):
    equivalent_lines = [
        "é_1 b",
        "É_1  B",
        "é_1\tb",
        "é_1 ,b",
        "é_1, b",
        "é_1\u00a0b",
        "é_1😀b",
        " é_1 b ",
        "- é_1-b!\r",
    ]
    lines = [*equivalent_lines, "é_1b", "é 1 b", "", " ", "* *", None]
    fingerprints = fingerprint_lines(
        create_local_dataframe(spark, enumerate(lines), "n int, line string"),
        LineSimilarity(),
    )
    keys = [key for (key,) in to_tuples(fingerprints.orderBy("n").select("line_key"))]
    assert list(Counter(keys).values()) == [len(equivalent_lines), 1, 1]


def test_removes_short_near_duplicates_with_typos(spark):
    # Synthetic boilerplate and typos.
    lines = [
        "login",
        "sign in",
        "read more",
        "back to top",
        "all rights reserved",
        "we use cookies on this site",
    ]
    near_duplicates = [
        "logon",
        "sign it",
        "red more",
        "bak to tip",
        "al rigts reservd",
        "we usd cookis on thes sitte",
    ]
    documents = create_local_dataframe(
        spark,
        enumerate(map("\n".join, [lines, [*near_duplicates, "logout"]])),
        "doc_id long, text string",
    )
    assert_same_rows(
        drop_duplicate_lines(documents), [(0, "\n".join(lines), 0), (1, "logout", 6)]
    )


def test_finds_all_similar_short_line_pairs(spark):
    generator, lines = TextGenerator(8), set()
    for length in [*range(1, SHORT_LINE_CHARS + 1)] * 2:
        line = "".join(generator.choices("abcdeé字𠀀", k=length))
        for _ in range(length // 4 + 3):
            lines.add(line)
            pos, (num_deleted, inserted) = generator.randint(
                0, len(line)
            ), generator.choice([(1, "x"), (0, "y"), (1, "")])
            line = (line[:pos] + inserted + line[pos + num_deleted :])[
                :SHORT_LINE_CHARS
            ]
    lines_df = create_local_dataframe(
        spark,
        [(line, line, len(line)) for line in lines],
        "line_key string, line string, length int",
    )
    expected = set(map(frozenset, similar_pairs(lines)))
    assert (
        len(expected) > 1000
        and set(map(frozenset, to_tuples(find_short_line_links(lines_df, 80))))
        == expected
    )


def test_short_line_bigram_filter_runs_before_edit_distance(spark):
    lines = ["back to the top", "back to the tip", "back of my hand"]
    lines_df = create_local_dataframe(
        spark,
        [(n, line, 15) for n, line in enumerate(lines)],
        "line_key int, line string, length int",
    )
    edges = find_short_line_links(lines_df, 80)
    assert to_tuples(edges) == [(0, 1)] and re.search(
        "bit_count.* AND .*levenshtein", get_executed_plan(edges)
    )


def test_shared_keys_match_reference_simhash(spark):
    generator = TextGenerator(7)
    similarity = LineSimilarity()
    lines = [
        generator.edited(line, num_edits)
        for line in map(generator.text, range(4, 40))
        for num_edits in range(3)
    ]
    fingerprints = fingerprint_lines(
        create_local_dataframe(spark, enumerate(lines), "n int, line string"),
        similarity,
    ).orderBy("n")
    actual = combinations(
        (
            set(row) - {None}
            for row in to_tuples(fingerprints.select(similarity.keys()))
        ),
        2,
    )
    assert [len(a & b) for a, b in actual] == [
        len(a & b) for a, b in combinations(map(pigeonhole_keys, lines), 2)
    ]


def test_fast_paths_match_exact_edit_distance(spark):
    generator = TextGenerator(2)
    lines = [
        " ".join(
            generator.choices(["a", "ab", "é", "abcd"], k=generator.randint(4, 25))
        )
        for _ in range(600)
    ]
    variants = (
        [generator.edited(line, generator.randint(1, 3)), f"{line} a", f"a {line}"]
        for line in lines
    )
    pairs = list(zip(lines, map(generator.choice, variants)))
    result = create_local_dataframe(spark, pairs, "a string, b string").withColumn(
        "holds", are_similar("a", "b", 80)
    )
    assert_same_rows(result, [(*pair, is_similar(*pair)) for pair in pairs])


@pytest.mark.parametrize("likely", [True, False])
def test_prefix_and_suffix_edits_at_similarity_threshold(spark, likely):
    generator, pairs = TextGenerator(10), []
    for line in map(generator.text, [*range(2, 40), 400]):
        for num_edits in range(len(line) // 5, len(line) // 5 + 2):
            half = num_edits // 2
            pairs += [
                (line, "字" * num_inserted + line[num_deleted:])
                for num_inserted, num_deleted in [
                    (num_edits, num_edits),
                    (0, num_edits),
                ]
            ]
            pairs += [(line, "𠀀" * (num_edits - half) + line[: len(line) - half])]
    pairs = [
        (a[::step], b.strip()[::step]) for a, b in pairs if a != b for step in (1, -1)
    ]
    result = create_local_dataframe(spark, pairs, "a string, b string").withColumn(
        "holds", are_similar("a", "b", 80, likely)
    )
    assert_same_rows(result, [(*pair, is_similar(*pair)) for pair in pairs])


def test_rejects_dissimilar_prefix_or_suffix_without_full_edit_distance(spark):
    generator = TextGenerator(11)
    passage = generator.text(60)
    lines = [f"{passage} {generator.text(100)[:400]}x" for _ in range(6)]
    pairs = [
        (a[::step], b[::step]) for a, b in combinations(lines, 2) for step in (1, -1)
    ]
    with mock.patch("terracut.llm.edit_distance._distance_within", return_value="true"):
        assert (
            create_local_dataframe(spark, pairs, "a string, b string")
            .filter(are_similar("a", "b", 80))
            .isEmpty()
        )


@pytest.mark.parametrize("likely", [True, False])
def test_accepts_typos_and_added_prefix_without_full_edit_distance(spark, likely):
    generator, pairs = TextGenerator(14), []
    for words in map(generator.words, range(100, 110)):
        # Add a synthetic typo to every third word.
        misspelt = [
            f"{word}字" if pos % 3 == 0 else word for pos, word in enumerate(words)
        ]
        pairs += [
            (" ".join(words), " ".join(variant))
            for variant in (misspelt, generator.words(15) + words)
        ]
    assert all(is_similar(*pair) for pair in pairs)
    with mock.patch(
        "terracut.llm.edit_distance._distance_within", return_value="false"
    ):
        predicate = are_similar("a", "b", 80, likely)
    assert_same_rows(
        create_local_dataframe(spark, pairs, "a string, b string").filter(predicate),
        pairs,
    )


def test_sketches_select_first_hash_after_each_offset_without_sorting(spark):
    def reference_sketch(line):
        ngrams = (
            line[start : start + 8].encode("utf-16-be")
            for start in range(max(len(line) - 7, 1))
        )
        hashes = [xxhash.xxh64_intdigest(ngram, seed=42) for ngram in ngrams]
        min_hashes = (
            min(hashes, key=lambda h: (h + 2**63 - bucket * 2**59) % 2**64)
            for bucket in range(32)
        )
        return (
            np.array([min_hash >> 1 & 65535 for min_hash in min_hashes], "<u2")
            .view("<i8")
            .tolist()
        )

    lines = ["a", *map(TextGenerator(12).text, range(1, 60))]
    sketches = sketch_lines(
        create_local_dataframe(spark, enumerate(lines), "number int, line string")
    )
    assert dict(sketches.collect()) == dict(
        enumerate(map(reference_sketch, lines))
    ) and "sort_array" not in get_executed_plan(sketches)


def test_accepts_scattered_edits_in_very_long_line_without_full_edit_distance(spark):
    generator = TextGenerator(5)
    line = generator.text(200_000)
    pair = create_local_dataframe(
        spark, [(line, generator.edited(line, 2000))], "a string, b string"
    )
    assert pair.select(are_similar("a", "b", 80)).first()[0]


@pytest.mark.parametrize(("max_distance", "blocks"), [(2, 4), (3, 6)])
def test_fingerprints_within_hamming_distance_share_a_key(spark, max_distance, blocks):
    generator = TextGenerator(3)
    neighbours = [
        (-12345 ^ sum(1 << bit for bit in generator.sample(range(63), max_distance)),)
        for _ in range(300)
    ]
    fingerprints = create_local_dataframe(
        spark, [(-12345,), *neighbours], "simhash long"
    ).selectExpr("*", "-1L AS voters")
    base_keys, *neighbour_keys = to_tuples(
        fingerprints.select(LineSimilarity(80, max_distance, blocks).keys())
    )
    assert len(set(base_keys)) == len(base_keys) and all(
        set(base_keys) & set(keys) for keys in neighbour_keys
    )


@pytest.mark.parametrize("blocks", [4, 6])
def test_lines_differing_by_one_word_share_a_key(spark, blocks):
    generator = TextGenerator(4)
    similarity = LineSimilarity(blocks=blocks)
    suffixes = [generator.text(generator.randint(20, 200)) for _ in range(300)]
    rows = [
        (pair_id, f"{generator.word()} {suffix}")
        for pair_id, suffix in enumerate(suffixes)
        for _ in range(2)
    ]
    fingerprints = fingerprint_lines(
        create_local_dataframe(spark, rows, "pair int, line string"), similarity
    ).orderBy("pair")
    keys = [
        set(row) - {None} for row in to_tuples(fingerprints.select(similarity.keys()))
    ]
    assert (
        sum(bool(first & second) for first, second in zip(keys[::2], keys[1::2])) >= 297
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(60)),
        *((100, leaf) for leaf in range(101, 200)),
        (7, 7),
        (300, 300),
    ]
    components = to_tuples(
        connected_groups(create_local_dataframe(spark, edges, "a long, b long"))
    )
    assert (
        len(components) == 161 and len({component for _, component in components}) == 2
    )
    assert all((node < 100) == (component < 100) for node, component in components)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(create_local_dataframe(spark, [], SCHEMA)).count() == 0
