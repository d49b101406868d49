"""Assign each entity a keyed surrogate with the same type, script and format.

Surrogates are seeded by an HMAC of the entity, so they are consistent across occurrences and can't be
traced back without the key. A candidate that collides with a real entity in the corpus or with another
entity's surrogate is rejected and regenerated.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    element_at,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from terracut.llm.pii.entities import NUMBER_TYPES
from terracut.llm.pii.names import SURNAME_SUFFIXES, NameLists
from terracut.sources.scratch import materialize, store_with_metrics

# Characters are replaced within their own alphabet: digits, or the vowels or consonants of a script.
_ALPHABETS = (
    digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуя",
    "бвгдзклмнпрстфхчш",
    "αεηιουω",
    "βγδζθκλμνπρτφχ",
)
_SECRET_ALPHABETS = (digits, "abcdef", "ghijklmnopqrstuvwxyz")

# Common letters of each script, used as a fallback for letters outside the alphabets above.
_SCRIPT_LETTERS = {
    "Arabic": "بتجحدرسشعفقكلمنهوي",
    "Armenian": "աբգդեիլկհմնոսվտր",
    "Cyrillic": _ALPHABETS[4],
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Greek": _ALPHABETS[6],
    "Han": "王李张刘陈杨黄赵周吴徐孙林高山田",
    "Hangul": "강김민박서수영윤이정조지최현",
    "Hebrew": "אבגדהוזחטילמנסעפקרשת",
    "Hiragana": "あいうえおかきくさしたなまみらり",
    "Katakana": "アイウエオカキクサシタナマミラリ",
    "Thai": "กขคงจชดตทนบปพมยรลวส",
}

# Lengthen the surrogate after this many collisions, since the values of its format are nearly exhausted.
_ATTEMPTS_PER_LENGTH = 8
_MAX_ATTEMPTS = 64


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) as a hex string."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _seeded_index(position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64("seed", position), num_choices).cast("int")


def _scramble_text(text: Column, alphabets: tuple[str, ...] = _ALPHABETS) -> Column:
    """Replace each letter and digit with a pseudorandom one from its alphabet, falling back to its script."""

    def replace_char(char: Column, position: Column) -> Column:
        alphabet = coalesce(
            *(when(lit(chars).contains(char), chars) for chars in alphabets),
            when(~char.rlike(r"[\p{L}\p{N}]"), char),
            *(
                when(char.rlike(rf"\p{{Is{script}}}"), letters)
                for script, letters in _SCRIPT_LETTERS.items()
            ),
            lit(_ALPHABETS[2]),
        )
        return substr(alphabet, _seeded_index(position, length(alphabet)) + 1, lit(1))

    return concat_ws("", transform(_split_characters(text), replace_char))


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _scramble_before_suffix(
    suffix_pattern: str, entity: Column, padding: Column
) -> Column:
    stem = regexp_replace(entity, suffix_pattern, "")
    return concat(
        _scramble_text(concat(stem, padding)), regexp_extract(entity, suffix_pattern, 0)
    )


def _card_surrogate(entity: Column) -> Column:
    """Generate a card number with the same leading digit (the card network) and a valid Luhn check digit."""

    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    body = concat(
        left(entity, lit(1)), _scramble_text(substr(entity, lit(3)), (digits,))
    )
    total = aggregate(
        transform(_split_characters(reverse(body)), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(body, pmod(-total, lit(10)).cast("string"))


def _iban_surrogate(entity: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(entity, lit(2))
    account = _scramble_text(substr(entity, lit(5)), _SECRET_ALPHABETS)
    check_digits = 98 - aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _ip_address_surrogate(entity: Column, any_width: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _seeded_index(position, lit(256))
        low, high = (
            element_at(lit(bounds), length(octet))
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return low + _seeded_index(position, high - low)

    return concat_ws(
        ".", transform(split(entity, r"\."), replace_octet).cast("array<string>")
    )


def _candidate_surrogate(attempt: int) -> Column:
    """Generate a candidate surrogate from the ``entity``, ``type`` and ``seed`` columns."""
    entity = col("entity")
    entity_type = col("type")
    pad_count = attempt // _ATTEMPTS_PER_LENGTH
    padding = lit("an" * pad_count)
    return (
        when(
            entity_type == "email",
            _scramble_before_suffix(r"\.[^.]+$", entity, padding),
        )
        .when(
            entity_type == "surname",
            _scramble_before_suffix(
                f"(?<=..)(?:{'|'.join(SURNAME_SUFFIXES)})$", entity, padding
            ),
        )
        .when(entity_type == "card", _card_surrogate(entity))
        .when(entity_type == "iban", _iban_surrogate(entity))
        .when(
            entity_type == "ip_address",
            _ip_address_surrogate(entity, any_width=pad_count > 0),
        )
        .otherwise(
            _scramble_text(concat(entity, lit("0" * pad_count)), _SECRET_ALPHABETS)
        )
    )


def _build_given_name_map(key: bytes, given_names: NameLists) -> Column:
    """Build a keyed cyclic permutation of each name list, so the map is one-to-one and no name maps to itself."""
    name_map: dict[str, str] = {}
    for names in given_names.values():
        unmapped = {name.lower() for name in names} - name_map.keys()
        if len(unmapped) < 2:
            raise ValueError(
                "each list of given names needs at least two that no earlier list has"
            )
        cycle = sorted(
            unmapped, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        name_map |= zip(cycle, [*cycle[1:], cycle[0]])
    return str_to_map(
        lit(",".join(f"{name}:{surrogate}" for name, surrogate in name_map.items()))
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, given_names: NameLists
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct pair of ``type`` and canonical ``entity``."""
    entities = materialize(entities.select("type", "entity").distinct())
    is_given_name = col("type") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key, given_names)[col("entity")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = entities.toDF("type", "surrogate")
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", lit(str(attempt)), "type", "entity"))
        candidates = pending.withColumn("seed", seed).select(
            "type", _candidate_surrogate(attempt).alias("surrogate"), "entity"
        )
        # Resolve collisions by keeping the smallest entity. Reserved values use "" so they are never assigned.
        combined = candidates.union(reserved.withColumn("entity", lit("")))
        accepted = (
            combined.groupBy("type", "surrogate")
            .agg(F.min("entity").alias("entity"))
            .filter("entity != ''")
        )
        result = pending.join(accepted, ["type", "entity"], "left")
        result, metrics = store_with_metrics(
            materialize, result, rejected=count_if(isnull("surrogate"))
        )
        assigned.append(result.filter("surrogate IS NOT NULL"))
        if not metrics["rejected"]:
            return reduce(DataFrame.union, assigned)
        pending = result.filter("surrogate IS NULL").drop("surrogate")
        reserved = reserved.union(assigned[-1].drop("entity"))
    raise RuntimeError(f"no surrogates are left for {metrics['rejected']} entities")


def match_mention_format(
    entity_type: Column, value: Column, surrogate: Column
) -> Column:
    """Apply a mention's casing to a surrogate, along with its spaces and punctuation for ``NUMBER_TYPES``."""

    def format_char(slot: Column, char: Column) -> Column:
        old_char = right(slot, lit(1))
        new_char = when(old_char != lower(old_char), upper(char)).otherwise(char)
        return concat_ws("", left(slot, length(slot) - 1), new_char)

    slots = when(
        entity_type.isin(*NUMBER_TYPES), regexp_extract_all(value, lit(r"\W*\w"), 0)
    )
    return concat_ws(
        "",
        zip_with(
            slots.otherwise(_split_characters(value)),
            _split_characters(surrogate),
            format_char,
        ),
    )
