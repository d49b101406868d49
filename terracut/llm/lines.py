"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

Each normalised line gets a SimHash of its distinct words, split into blocks. Two fingerprints that
differ in at most ``max_distance`` bits match on all but that many blocks, so each such combination of
blocks is a join key (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
Lines that share a key are linked if their edit similarity meets the threshold.

In text as short as a line, one word would flip bits throughout the fingerprint. Each word therefore
contributes to only one block, so the pigeonhole argument holds for words as well as bits. This covers
a fixed number of edits, but a long line may have many edits and still be similar, so every line also
gets keys from its character n-grams (see ``ngram_keys``). Short lines have too few words and n-grams
for either method and use an exact similarity join (see ``short_lines``).

To avoid comparing all pairs, the lines that share a key are first compared with its most frequent line,
the leader. This connects most of a cluster of variants, and only lines outside the leader's cluster are
compared with the rest. Those pairs are verified during the join and are never materialized. When many
distinct lines quote one long passage, the number of comparisons is still quadratic, but disk usage is not.

All texts are shuffled once to find the distinct lines. After that, a line is identified by the ID of a
materialized occurrence, and the texts to compare are read from storage using a bitmap of those IDs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    collect_set,
    count,
    explode,
    explode_outer,
    isnull,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from terracut.llm.edit_distance import are_similar
from terracut.llm.groups import connected_groups, map_to_groups, materialize_lookup
from terracut.llm.ngram_keys import sketch_keys, sketch_lines
from terracut.llm.rows import column, original, unwrap_rows, wrap_rows
from terracut.llm.short_lines import SHORT_LINE_CHARS, find_short_line_links
from terracut.operators.joins import prepare_lookup_table, null_safe_join, tiled_join
from terracut.session import session_settings
from terracut.sources.scratch import materialize

# Matches anything other than identifier characters, such as letters, marks, digits and the underscore.
_NON_WORD_CHAR = r"\P{javaUnicodeIdentifierPart}"
# Skip single spaces, which already separate most words and need no replacement.
_IRREGULAR_SEPARATOR = f"{_NON_WORD_CHAR}(?:{_NON_WORD_CHAR}+|(?<! ))"

# SimHash votes for four bits are summed at once in the 16-bit lanes of a long. Votes mostly cancel out,
# so a lane can hold the net sum for tens of millions of distinct words.
_LANE_BITS = 16
_LANE_ONES = 0x0001_0001_0001_0001
_LOWER_LANE_SIGNS = 0x0000_8000_8000_8000

# Few keys are shared. Finding them in several passes keeps each shuffle and each shared-key lookup small.
_KEYS_PER_PASS = 6
# Keys with up to this many lines select their leader with a window. Hot keys use a lookup join to avoid skew.
_MAX_COLLECTED_LINES = 100
_DOCUMENT_KEYS = ["doc_id", "text_hash"]

# Every step materializes its result, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for linking two distinct normalised lines as near duplicates.

    The lines must share a key and have an edit similarity of at least ``percent``, relative to the longer
    line. A key consists of ``blocks - max_distance`` blocks, so at least one is unchanged after adding or
    removing ``max_distance`` words, and usually more words in long lines. A key is valid only if the words
    contributing to it total at least ``key_bytes`` bytes; less is not evidence of similarity. The defaults
    give 6 keys of 32 bits. Beyond a few hundred million distinct lines, increase ``blocks`` and
    ``key_bytes`` to limit random collisions: 6 blocks give 15 keys of 43 bits.

    A shared character n-gram key also qualifies. Lines share one 96% of the time when their 8-grams have a
    Jaccard similarity of 0.5, and 53% of the time at 0.3, which corresponds to a typo every tenth character.
    Two lines of at most ``SHORT_LINE_CHARS`` need no shared key: they link whenever they meet the threshold.
    """

    percent: int = 80
    max_distance: int = 2
    blocks: int = 4
    key_bytes: int = 24

    def __post_init__(self) -> None:
        if not (0 < self.max_distance < self.blocks <= 8 and self.key_bytes < 256):
            raise ValueError(
                "0 < max_distance < blocks <= 8 and key_bytes < 256 are required"
            )

    def spans(self) -> list[range]:
        """Return the bit range of each block."""
        return [
            range(*bounds)
            for bounds in pairwise(
                64 * block // self.blocks for block in range(self.blocks + 1)
            )
        ]

    def keys(self) -> list[Column]:
        """Return a join key for each combination of ``simhash`` blocks, prefixed with the combination's index.

        A key is null if its contributing words total fewer than ``key_bytes`` bytes.
        """
        keys = []
        for key_idx, key_blocks in enumerate(
            combinations(enumerate(self.spans()), self.blocks - self.max_distance)
        ):
            key_sql = f"{key_idx}L"
            for _, bits in key_blocks:
                key_sql = f"shiftleft({key_sql}, {len(bits)}) | (shiftright(simhash, {bits.start}) & {2 ** len(bits) - 1})"
            word_bytes_sql = " + ".join(
                f"(shiftright(voters, {8 * block}) & 255)" for block, _ in key_blocks
            )
            keys.append(
                F.expr(f"IF({word_bytes_sql} >= {self.key_bytes}, {key_sql}, NULL)")
            )
        return keys


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Normalise each ``line`` to lowercase words separated by single spaces."""
    return lines.withColumn(
        "line", trim(regexp_replace(lower("line"), _IRREGULAR_SEPARATOR, " "))
    )


def fingerprint_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace each ``line`` with the hash (``line_key``) and ``simhash`` of its words, dropping lines without words.

    ``voters`` packs one byte per block: the total size of the block's contributing words, capped at ``key_bytes``.
    """
    word_columns = {
        "line_key": xxhash64("line"),
        "words": array_remove(split("line", " "), ""),
    }
    return _fingerprint_words(
        _normalise_lines(lines).withColumns(word_columns).drop("line"), similarity
    )


def _fingerprint_words(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute ``simhash`` and ``voters`` as in ``fingerprint_lines``, for lines already split into ``words``."""
    group_columns = [name for name in lines.columns if name != "words"]
    masks = ", ".join(
        f"shiftleft({2 ** len(bits) - 1}L, {bits.start})" for bits in similarity.spans()
    )
    votes = (
        lines.select(
            *group_columns, explode_outer(array_distinct("words")).alias("word")
        )
        .filter("word IS NOT NULL")
        .withColumn("hash", xxhash64("word"))
        .withColumn("block", F.expr(f"int(pmod(xxhash64(hash), {similarity.blocks}))"))
        .withColumn("mask", F.expr(f"array({masks})[block]"))
        .selectExpr(
            *group_columns,
            "block",
            "octet_length(word) AS size",
            "mask & hash AS ayes",
            "mask & ~hash AS noes",
        )
    )
    vote_sum_template = (
        "sum((shiftright(ayes, {bit}) & {ones}) - (shiftright(noes, {bit}) & {ones}))"
    )
    vote_sums = (
        vote_sum_template.format(bit=bit, ones=_LANE_ONES) for bit in range(_LANE_BITS)
    )
    signs = (
        f"shiftright({vote_sum} + {_LOWER_LANE_SIGNS}, {_LANE_BITS - 1}) & {_LANE_ONES}"
        for vote_sum in vote_sums
    )
    simhash_sql = " | ".join(
        f"shiftleft({sign}, {bit})" for bit, sign in enumerate(signs)
    )
    sizes = (f"sum(IF(block = {block}, size, 0))" for block in range(similarity.blocks))
    word_bytes_sql = " | ".join(
        f"shiftleft(least({size}, {similarity.key_bytes}), {8 * n})"
        for n, size in enumerate(sizes)
    )
    return votes.groupBy(*group_columns).agg(
        F.expr(simhash_sql).alias("simhash"), F.expr(word_bytes_sql).alias("voters")
    )


def _extract_line_occurrences(documents: DataFrame) -> DataFrame:
    """Return each non-empty normalised ``line`` with its document keys, ``line_no``, ``line_hash`` and a unique ``number``."""
    lines = documents.select(
        *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    id_columns = {
        "line_hash": F.expr("IF(line != '', xxhash64(line), NULL)"),
        "number": monotonically_increasing_id(),
    }
    return materialize(_normalise_lines(lines).withColumns(id_columns)).filter(
        "line_hash IS NOT NULL"
    )


def _lookup_line_texts(occurrences: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the ``line`` for each ``line_key`` in a single-column DataFrame.

    The bitmap filter uses one bit per occurrence, so it can still be broadcast when a key list would be far too large.
    """
    bucket = bitmap_bucket_number("number")
    bit = bitmap_bit_position("number")
    # Repartition first so that every task does not build a partial bitmap for every bucket.
    requested_keys = (
        line_keys.toDF("number")
        .distinct()
        .withColumn("bucket", bucket)
        .repartition("bucket")
    )
    bitmaps = materialize_lookup(
        requested_keys.groupBy("bucket").agg(bitmap_construct_agg(bit).alias("bitmap"))
    )
    is_requested = "getbit(int(conv(hex(substring(bitmap, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1"
    matches = (
        occurrences.withColumns({"bucket": bucket, "bit": bit})
        .join(bitmaps, "bucket")
        .filter(is_requested)
    )
    return matches.selectExpr("number AS line_key", "line")


def _aggregate_distinct_lines(
    occurrences: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each ``line_hash`` with its ``count``, ``length``, fingerprint, n-gram sketch and, if short, its ``line``.

    ``line_key`` is the ``number`` of one of the line's occurrences.
    """
    lines = occurrences.select("line_hash", "line").dropDuplicates(["line_hash"])
    # Use an empty string for long lines because null grouping keys slow down aggregation.
    short_line_sql = f"IF(length(line) <= {SHORT_LINE_CHARS}, line, '') AS short"
    words = lines.selectExpr(
        "line_hash",
        "length(line) AS length",
        short_line_sql,
        "split(line, ' ') AS words",
    )
    line_features = _fingerprint_words(words, similarity).withColumnRenamed(
        "short", "line"
    )
    counts = occurrences.groupBy("line_hash").agg(
        count("*").alias("count"), F.min("number").alias("line_key")
    )
    for extra_features in (sketch_lines(lines), counts):
        line_features = line_features.join(extra_features.hint("merge"), "line_hash")
    return materialize(line_features)


def _find_shared_key_members(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return a row per shared ``key`` and ``line_key``, with ``count``, ``length`` and the key's line count (``sharers``)."""
    pass_results = []
    for keys in batched([*similarity.keys(), *sketch_keys()], _KEYS_PER_PASS):
        keyed_lines = lines.select(
            explode(array(*keys)).alias("key"), "line_key", "count", "length"
        )
        shared_keys = (
            keyed_lines.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(count("*").alias("sharers"))
            .filter("sharers > 1")
        )
        pass_results.append(
            materialize(keyed_lines.join(materialize_lookup(shared_keys), "key"))
        )
    return reduce(DataFrame.union, pass_results)


def _length_filter_sql(percent: int) -> str:
    return f"100L * least(length, other_length) >= {percent}L * greatest(length, other_length)"


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Pair each ``line_key`` with each ``leader`` it shares keys with, listing in ``keys`` those shared by three or more lines."""
    # The hash breaks ties between counts. Unlike a struct, a numeric rank avoids a sort-based aggregation.
    rank = F.expr(f"count + xxhash64(line_key) / {2**65}D")
    leader_aggs = {
        "leader": max_by("line_key", rank),
        "other_length": max_by("length", rank),
    }
    regular_rows, hot_key_rows = (
        members.filter(f"sharers {comparison} {_MAX_COLLECTED_LINES}")
        for comparison in ("<=", ">")
    )
    regular_rows = regular_rows.withColumns(
        {
            name: expr.over(Window.partitionBy("key"))
            for name, expr in leader_aggs.items()
        }
    )
    leaders = hot_key_rows.groupBy("key").agg(
        *(expr.alias(name) for name, expr in leader_aggs.items())
    )
    followers = regular_rows.unionByName(
        hot_key_rows.join(materialize_lookup(leaders), "key")
    ).filter("line_key != leader")
    keys = F.expr("collect_list(IF(sharers > 2, key, NULL)) AS keys")
    return materialize(
        followers.groupBy("line_key", "leader", "length", "other_length").agg(keys)
    )


def _find_cross_cluster_links(
    followers: DataFrame, occurrences: DataFrame, percent: int
) -> DataFrame:
    """Return the cluster pairs (``crowd``, ``other_crowd``) that contain similar lines with a shared key.

    ``is_inside`` marks lines already in their leader's cluster. Lines with a common passage share many keys
    but fewer leaders, so joining on the leader shuffles each text once per leader rather than once per key.
    """
    length_bounds = F.min("length").alias("shortest"), F.max("length").alias("longest")
    unmatched = followers.filter("NOT is_inside").selectExpr(
        "leader", "length", "explode(keys) AS key"
    )
    unresolved_keys = materialize_lookup(
        unmatched.groupBy("leader").agg(
            *length_bounds, collect_set("key").alias("unsettled")
        )
    )
    in_length_range = f"100L * length >= {percent}L * shortest AND 100L * longest >= {percent}L * length"
    lines = followers.join(unresolved_keys, "leader").filter(
        f"{in_length_range} AND arrays_overlap(keys, unsettled)"
    )
    memberships_agg = F.expr(
        "collect_list(struct(leader, array_intersect(keys, unsettled) AS keys, is_inside)) AS seats"
    )
    texts = _lookup_line_texts(occurrences, lines.select("line_key"))
    lines = materialize(
        lines.groupBy("line_key", "length", "crowd")
        .agg(memberships_agg)
        .join(texts, "line_key")
    )
    memberships = lines.selectExpr(
        "inline(seats)", "line", "length", "crowd", "seats AS lesser"
    )
    memberships = memberships.withColumn(
        "lesser", F.expr("flatten(filter(lesser, seat -> seat.leader < leader).keys)")
    )

    line_columns = "keys", "line", "length", "crowd", "lesser"
    other_memberships = memberships.withColumnsRenamed(
        {name: f"other_{name}" for name in line_columns}
    )
    pairs = tiled_join(
        memberships.filter("NOT is_inside").drop("is_inside"),
        other_memberships,
        ["leader"],
    )
    # Lines that share keys under several leaders are compared only under the leader with the smallest ID.
    is_first_shared_leader = (
        "arrays_overlap(keys, other_keys) AND NOT arrays_overlap(lesser, other_lesser)"
    )
    should_compare = f"(is_inside OR crowd < other_crowd) AND {_length_filter_sql(percent)} AND {is_first_shared_leader}"
    is_similar = are_similar("line", "other_line", percent, likely=False)
    return pairs.filter(when(F.expr(should_compare), is_similar)).select(
        "crowd", "other_crowd"
    )


def _build_group_mappings(
    members: DataFrame, occurrences: DataFrame, known_links: DataFrame, percent: int
) -> list[DataFrame]:
    """Return two mappings that, applied in order, give all lines in a connected component the same ID.

    ``known_links`` holds pairs that have already been verified.
    """
    followers = _assign_leaders(members)
    pairs = followers.filter(_length_filter_sql(percent)).select("line_key", "leader")
    texts, leader_texts = (
        _lookup_line_texts(occurrences, pairs.select(side)) for side in pairs.columns
    )
    pairs = pairs.join(texts, "line_key").join(
        leader_texts.toDF("leader", "other_line"), "leader"
    )
    verified_pairs = pairs.filter(are_similar("line", "other_line", percent))
    clusters = connected_groups(
        verified_pairs.select("line_key", "leader").union(known_links)
    )

    candidates = followers.filter("size(keys) > 0").selectExpr(
        "*", "line_key AS crowd", "leader AS other_crowd"
    )
    candidates = map_to_groups(
        map_to_groups(candidates, "crowd", clusters), "other_crowd", clusters
    )
    candidates = candidates.selectExpr(
        "leader",
        "keys",
        "line_key",
        "length",
        "crowd",
        "crowd = other_crowd AS is_inside",
    )
    return [
        clusters,
        connected_groups(
            _find_cross_cluster_links(materialize(candidates), occurrences, percent)
        ),
    ]


def _find_duplicate_occurrences(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the document keys and ``line_no`` of every occurrence except the first in each duplicate group."""
    occurrences = _extract_line_occurrences(documents)
    lines = _aggregate_distinct_lines(occurrences, similarity)
    members = _find_shared_key_members(lines, similarity)
    short_line_links = materialize(find_short_line_links(lines, similarity.percent))
    group_mappings = _build_group_mappings(
        members, occurrences, short_line_links, similarity.percent
    )

    exact_duplicates = lines.filter("count > 1").select("line_key")
    duplicate_lines = reduce(
        DataFrame.union,
        (mapping.select("node") for mapping in group_mappings),
        exact_duplicates,
    )
    duplicate_lines = lines.join(
        materialize_lookup(duplicate_lines), "line_key", "semi"
    ).selectExpr("line_hash", "line_key AS group")
    for mapping in group_mappings:
        duplicate_lines = map_to_groups(duplicate_lines, "group", mapping)
    position = struct(
        isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEYS, "line_no"
    ).alias("place")
    group_occurrences = occurrences.join(
        materialize_lookup(duplicate_lines), "line_hash"
    ).select("group", position)
    first_occurrences = prepare_lookup_table(
        group_occurrences.groupBy("group").agg(F.min("place").alias("first"))
    )
    return (
        group_occurrences.join(first_occurrences, "group")
        .filter("place != first")
        .select("place.*")
    )


def drop_duplicate_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "lines_removed",
) -> DataFrame:
    """Keep only the first occurrence, by document ID and line number, of each connected group of duplicate lines.

    Text is split on line feeds, and lines are compared by a 64-bit hash of their lowercased words. Returns
    every input row, with duplicate lines removed from its text and the number removed in ``count_column``.

    Lines without words are always kept. Null text stays null, and a text with all its lines removed
    becomes empty. Null IDs sort last. Rows with the same ID and text are treated as one document and
    get the same result. Other columns pass through, but an existing ``count_column`` is overwritten.
    Empty input produces empty output.
    """
    rows = wrap_rows(
        documents, doc_id=column(id_column), text_hash=xxhash64(column(text_column))
    )
    text = original(text_column).cast("string")
    with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicates = _find_duplicate_occurrences(
            rows.withColumn("text", text), similarity
        )
        duplicates = prepare_lookup_table(
            duplicates.groupBy(*_DOCUMENT_KEYS).agg(
                collect_set("line_no").alias("removed")
            )
        )
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    deduplicated_text_sql = rf"IF(removed IS NULL, text, concat_ws('\n', transform(array(split(text, '\n')), lines -> {retained_lines_sql})[0]))"
    output_columns = {
        text_column: F.expr(deduplicated_text_sql),
        count_column: zeroifnull(array_size("removed")),
    }
    return unwrap_rows(
        null_safe_join(rows, duplicates, _DOCUMENT_KEYS, "left").withColumn(
            "text", text
        ),
        output_columns,
    )
